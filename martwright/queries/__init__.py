"""Entry points that run each analysis on a directory of Parquet exports: `query(spark, data_dir)`.

No existing warehouse is required. A query that runs a job builds the job's inputs first, and
writes only to new directories under `spark.checkpoint.dir`. Amounts are summed exactly and
returned as doubles.

Each `*_sql` module holds DuckDB SQL reference implementations that the tests compare against.
"""
