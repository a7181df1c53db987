"""Named jobs over the standard tables.

Each job takes ``(spark, data_dir)`` -- a folder holding the tables as
``<name>.parquet`` -- and returns a DataFrame.  Jobs that must keep a written
result (de-duplicated tables, ledgers, models, quarantine) write it under a
fresh folder inside the session's shared checkpoint folder and return the
written table.
"""
