"""Batch jobs that read validated inputs, commit their results atomically and publish metrics.

Each entry point takes a SparkSession, an input directory, an output directory and ``Options``,
and returns its main result as written. If no output directory is given, it writes to a new
directory under ``spark.checkpoint.dir``.
"""
