"""Every job and report, exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` is a read-only archive: a directory with one `<table>.parquet` for each input table.
Jobs that write data use an isolated trial lakehouse under `spark.checkpoint.dir`, and
return the output read back from it.

Queries that can be expressed in SQL have a reference file in the same package, named after the function.
It is written for DuckDB, independently of the Spark code, and the tests compare the two results.
"""
