"""End-to-end jobs.

Each module holds the DataFrame-level jobs of one domain and, for each, a
``<name>_job(spark, tables_dir, ...)`` function that reads the Parquet tables
of ``tables_dir`` and runs it with its default parameters.
"""
