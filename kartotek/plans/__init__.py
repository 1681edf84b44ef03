"""Jobs and queries over the landed tables.

Every query is a function of ``(spark, data_dir)`` that reads the tables in
``data_dir`` and returns a DataFrame; jobs that store tables write them under
a new run folder in the session's ``spark.checkpoint.dir``.  SQL constants
named after a query state its result for DuckDB over the same tables.
"""
