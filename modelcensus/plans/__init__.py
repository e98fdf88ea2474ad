"""The jobs, grouped by subject. Each takes a session and an export and returns a DataFrame.

A ``.sql`` file beside a job states the same result for DuckDB, and the tests compare the two.
"""
