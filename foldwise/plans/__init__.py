"""Jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per input table.  Where a job's result can be stated in
SQL, the module keeps that SQL beside it as a ``*_SQL`` constant; the tests
run it in DuckDB over the same files and compare.
"""
