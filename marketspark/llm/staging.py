"""Keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketspark.session import fresh_path


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    This cuts the lineage: what follows reads files that every executor can
    reach, so a lost executor repeats no earlier stage, and values made up
    during the write, such as shard numbers, stay as they are.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
