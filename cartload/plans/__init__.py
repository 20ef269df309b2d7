"""Named queries over a recorded dataset, each a function of a session and the dataset's folder.

A query that needs files, stored tables or a catalog first lays the dataset out in a fresh sandbox
and runs the real job there, so it doubles as a rehearsal of that job. The ``_sql`` module beside
each topic states its results independently in DuckDB's SQL, and the tests compare the two.
"""
