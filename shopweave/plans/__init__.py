"""Runnable jobs. Each takes a SparkSession and an input folder, and returns a DataFrame.

Jobs that write tables also take an output ``location``. If it is omitted, they write to a new
scratch folder under ``spark.checkpoint.dir`` that lasts for the lifetime of the process.
"""
