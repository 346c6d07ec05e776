"""Complete jobs over a folder of input tables.

Each job takes a SparkSession and ``tables``, the folder that holds the
input tables as ``<name>.parquet``, and returns a lazy DataFrame (jobs that
write a sink or run a stream do that first and return what they stored).
"""
