"""Runnable jobs: each function takes a session and a folder of Parquet
tables and returns a DataFrame. Oracle SQL constants beside them state the
same results in DuckDB's dialect, for tests."""
