"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and returns the DataFrame the job
produces; whole jobs also write their tables to a store.
"""
