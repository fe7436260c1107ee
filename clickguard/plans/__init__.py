"""Queries over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file per table (``<name>.parquet``). Queries that
also write tables put them in a fresh folder below the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
