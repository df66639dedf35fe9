"""loomkit: keyed summaries, text statistics, item-to-item recommendations,
graph traversal and web-log analytics as composable Spark DataFrame jobs.

Every job is a plain function from DataFrames to a DataFrame, so Catalyst sees
the whole plan; the ``*_job(spark, tables_dir)`` wrappers in ``loomkit.plans``
read the Parquet tables of one folder and run a job over them.
"""

__version__ = "0.1.0"
