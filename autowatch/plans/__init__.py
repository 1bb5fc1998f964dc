"""Jobs over a folder of stored tables: each takes ``(spark, root)``.

``root`` is the folder that holds the stored tables as ``<name>.parquet``.
Each job returns a DataFrame; jobs that must persist something (a new store
snapshot, a tracker, a CSV export) write it and return what they wrote.
"""
