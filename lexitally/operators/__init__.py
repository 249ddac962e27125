"""DataFrame-to-DataFrame transformations.

They share three column names: ``text`` for a line, ``word`` for a token and ``cnt`` for a count.
A *count table* has ``word``, ``cnt`` and any number of key columns, with one row per key and word.
"""
