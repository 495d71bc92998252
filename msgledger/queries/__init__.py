"""Built-in queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that write data use a new working directory, so the input tables are never modified. Each
query module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests compare
results against.
"""
