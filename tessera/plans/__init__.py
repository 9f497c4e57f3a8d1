"""Jobs and reports over the shop, registry, event and ledger tables.

Every public job takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the
tables as ``<table>.parquet``, and returns a DataFrame.  Jobs that store data
also take an output location and return what they wrote, read back.  Where a
result can be stated in SQL, the module keeps that SQL next to the job as a
``*_SQL`` constant; the test suite runs it in DuckDB and compares.
"""
