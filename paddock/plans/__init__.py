"""Racing plans: silver and gold table specs, questions, analytics, quality
reports, maintenance and models, each a function of DataFrames."""
