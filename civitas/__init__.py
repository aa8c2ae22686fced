"""civitas: Spark jobs for studying local businesses, their reviews and reviewers
alongside city demographics and state tax rankings.

Every job is a lazy ``DataFrame -> DataFrame`` function. Each also has a
``run_*(spark, root)`` form that reads the source tables from a folder of
Parquet files, so that a scheduler or a notebook can call it directly.
"""

__version__ = "0.1.0"
