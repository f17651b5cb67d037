"""Preconfigured runs of every job and report over a directory of Parquet tables.

Each is a function of `(spark, data_dir)` that calls the library code with the parameters from `year_end` and
returns the result as a single DataFrame. The input directory is never modified: jobs write to a new store
under the session's checkpoint directory.

Where a result can be expressed in SQL, a `.sql` file of the same name is stored alongside the function. It is an
independent reference implementation in DuckDB's dialect, and the tests compare the two.
"""
