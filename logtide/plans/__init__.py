"""Jobs: each reads its input tables from a folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` plus optional parameters, where
``tables_dir`` holds one Parquet table per name (``<tables_dir>/<name>.parquet``).
"""
