"""Jobs and queries, composed from the sources, operators and models.

A *job* takes its input and output paths as arguments and can be run from the command line. A *query* takes a
session and a data directory and returns a DataFrame; if it has to write, it uses a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent check.
"""
