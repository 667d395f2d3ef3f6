"""Batch jobs over stored tables; each takes ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Jobs that
publish a table write it below the output root (see ``chronoline.settings``)
and return it read back; the others return a lazy DataFrame.
"""
