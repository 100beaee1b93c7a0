"""Runnable jobs.  Each takes a SparkSession and the root folder of the tables
(``<root>/<table>.parquet``) and returns its result as a DataFrame; jobs that
publish tables write them under the session's shared folder and return what
they read back."""
