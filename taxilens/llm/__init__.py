"""Training-data preparation for language models: quality, duplicates, leaks, secrets, mixing and chat formatting.

Each module holds one operator over DataFrames and one job ``(spark, data_dir)`` that runs it over a
whole table.  Operators need the key column named in their docstring; other columns pass through.
"""
