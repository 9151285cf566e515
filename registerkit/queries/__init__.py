"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified. A query that runs
a job creates a new store in the shared folder and returns the job's output from that store.

Each module has a matching ``*_sql`` module with the equivalent DuckDB SQL, used by the tests.
"""
