"""Built-in jobs and reports.

Each job takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that write output, or can
read an earlier job's output, also take ``warehouse_dir``, which defaults to a new directory in the cluster's shared
scratch space. Each module lists its jobs in ``JOBS``, and the matching ``_sql`` module defines their expected results.
"""
