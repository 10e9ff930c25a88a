"""End-to-end jobs. Each job is a function ``(spark, data_dir) -> DataFrame``
over the Parquet tables stored in ``data_dir``; streaming jobs run to the end
of their available input and return what their sink holds."""
