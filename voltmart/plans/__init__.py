"""Batch jobs.

Each module contains transformations, which take and return DataFrames, and jobs, which take
``(spark, data_dir)`` and apply the transformations to the input tables in that directory. Jobs that
write tables also take ``out_dir``, which defaults to a new directory in shared storage.
"""
