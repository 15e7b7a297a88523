"""Predefined queries that take a SparkSession and an input folder and return a DataFrame.

Each query runs operators, jobs or streams on the folder's tables with default policies. Queries
that publish tables write to a new folder under ``spark.checkpoint.dir`` unless given a
``target``. Where a query can be expressed in SQL, an independent reference implementation is
stored alongside it; see ``seatwise.plans.definitions``.
"""
