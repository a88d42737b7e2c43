"""Motor-racing lakehouse jobs on Apache Spark.

Raw source tables are loaded into typed silver tables, denormalised into gold
tables and analysed with DataFrame plans; see :mod:`paddock.jobs` for one
runnable job per question.
"""
