"""Named queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain equivalent DuckDB SQL, which the tests use as the reference for each query's results.
"""
