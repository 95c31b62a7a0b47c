"""Built-in jobs that run on a directory of Parquet tables, described in `sources.tables`.

Every job is a function `(spark, tables)` that returns a DataFrame. Jobs that write data also take an
`output` directory, which defaults to a new directory under `spark.checkpoint.dir`.

Where a job's result can be expressed in plain SQL, a constant next to the job holds a DuckDB reference
query, and the tests check that the two results match.
"""
