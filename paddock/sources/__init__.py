"""Reading raw source files and managing stored tables."""
