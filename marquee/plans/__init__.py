"""End-to-end jobs.  Each job function takes ``(spark, root)``, where ``root``
is the folder holding the inputs as ``<name>.parquet``, and returns its result
as a DataFrame; jobs that store a table write it first and return the table."""
