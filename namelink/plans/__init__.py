"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that persist data also accept a ``store``, which defaults to an empty scratch store.
"""
