"""Batch jobs. Each takes a SparkSession and its inputs, such as a directory, and returns a DataFrame.

Jobs that write tables also take ``warehouse_dir``. Pass the same directory again to resume from
the stored state, or omit it for a trial run in a new directory under ``spark.checkpoint.dir``.
"""
