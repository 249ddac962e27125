"""Predefined queries over the tables in a data directory.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that also write files
take ``output``, a directory that defaults to a new one under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, a ``*_SQL`` constant next to it holds the DuckDB equivalent.
The tests compare the two results.
"""
