"""Job entry points. Each takes a Spark session, a source directory and optional ``Settings``.

Every job returns a DataFrame. Jobs that write tables also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Each module has a matching ``_sql`` module with DuckDB
reference queries, which the tests use to verify the job results.
"""
