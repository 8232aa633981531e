"""fleetlake: fleet data loading, keyed event tables and reports on Spark.

Every public function takes and returns Spark DataFrames (or writes Parquet
tables through the session catalog).  Paths, table names, keys and values are
parameters; the caller supplies the SparkSession.
"""

__version__ = "0.1.0"
