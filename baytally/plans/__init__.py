"""Named queries. Each takes a session and a warehouse or directory of Parquet extracts, and returns a DataFrame.

Most have a companion ``.sql`` file with an equivalent DuckDB query, which the tests use as a reference
implementation.
"""
