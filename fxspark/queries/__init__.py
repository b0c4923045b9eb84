"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`; see `inputs`. Queries that run a job
write its outputs to a new directory under `spark.checkpoint.dir`. To set the output paths, call
the job in `fxspark.plans` or `fxspark.streaming` directly.

A `<query>.sql` file next to a query holds its reference SQL definition; see `definitions`.
"""
