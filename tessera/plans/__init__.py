"""Whole jobs over a folder of tables: each function takes a session and the
folder and returns the job's result as a DataFrame. Reference SQL (DuckDB
dialect, over the same tables as views) sits beside the jobs it describes."""
