"""Built-in jobs for the course catalog and the venue Markov chains.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of
``<table>.parquet`` tables, or ``None`` for the session catalog. Jobs that write tables also take
an ``output`` directory. If it is omitted, they log and use a new directory under
``spark.edgeloom.results.dir``, falling back to ``spark.checkpoint.dir``.

The ``*_sql`` modules contain the DuckDB reference queries that the tests compare results against.
"""
