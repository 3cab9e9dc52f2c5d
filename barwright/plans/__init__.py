"""Ready-made queries and jobs, each a function of a session and the place of its input.

Where SQL can state a query's result, the statement stands beside the query as a constant, in
DuckDB's dialect. It is the query's definition, and the tests hold the query to it.
"""
