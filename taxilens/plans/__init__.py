"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` is the folder holding the stored tables as ``<name>.parquet``.
Jobs that persist stages, models or reports write below the session's
``spark.checkpoint.dir``.
"""
