"""Market-data analytics on Spark.

Everything here is a plain ``DataFrame -> DataFrame`` transform built from
Spark column expressions, so Catalyst can push filters into the Parquet
scans, prune columns and plan partial aggregation.  ``marketspark.jobs``
binds the transforms to the stored tables, one function per job.
"""

__all__ = ["jobs"]
