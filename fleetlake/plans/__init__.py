"""Query plans: each module builds the fleet reports and jobs from DataFrames.

Every public job has two forms: a function of DataFrames (the plan itself) and
a function of ``(spark, data_dir)`` that reads the fleet tables from a folder
of Parquet files and runs the plan.
"""
