"""Batch jobs.

Most take a SparkSession and a data directory (see :mod:`hazardcast.sources.tables`) and return a
DataFrame. Jobs that write results also take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
