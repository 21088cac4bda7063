"""orderlens: order-data quality, reconciliation, revenue and retention analytics on Spark.

Every analysis is a lazy function from DataFrames to a DataFrame. ``orderlens.jobs`` binds
each analysis to a folder of Parquet tables so it can be run by name.
"""

__all__ = ["jobs"]
