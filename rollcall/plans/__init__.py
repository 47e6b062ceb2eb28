"""Census batch jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a reference implementation of the corresponding job module in plain DuckDB
SQL, not optimized for scale. The tests compare the results of the two.
"""
