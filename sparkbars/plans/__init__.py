"""Named queries. Each takes `(spark, data_dir)`, reads the input tables in `data_dir` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`. To customize the paths or settings, call
the underlying job or operator directly.
"""
