"""Named queries: each takes a session and a data folder and returns a DataFrame.

A query binds input tables to operators or jobs; its keyword arguments are its parameters. Queries
that publish tables take an ``output`` folder, and without one write to a folder that lasts until
the application exits. Beside each module, a ``*_sql`` module states the same results in plain SQL
for DuckDB, which the tests compare the queries with.
"""
