"""Named jobs. Each takes a SparkSession and a folder of ``<table>.parquet`` tables and returns a DataFrame."""
