"""Jobs: reporting queries, accuracy, ingest, forecasting and SQL entry points.

Each job comes in two forms: a function of DataFrames (for composing and
testing) and a ``*_job(spark, tables_dir, ...)`` function that reads the
stored tables from a folder and returns the result DataFrame.
"""
