"""Jobs: each reads the landed tables from a folder and returns one result table.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one
``<table>.parquet`` per landed table, composes sources and operators, and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""
