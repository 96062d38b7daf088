"""Data lake jobs and reports.

Each subpackage contains DataFrame transformations, the jobs that publish their results, and a `queries` module
whose functions take `(spark, data_dir)` and run the transformations on a directory of input tables.
"""
