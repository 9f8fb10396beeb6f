"""Reading the stored market tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.schemas import TABLES
from marketspark.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name from the folder ``root``.

    The declared schema is applied, so a file that lost a column still reads
    with the expected types and no schema inference pass is needed.
    """
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def once_per_identity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each stored row once when replays copied it whole.

    Rows sharing an identity ``keys`` are copies that agree on every column,
    so a distinct over the whole row (which holds the identity) keeps exactly
    one per identity.  Spark plans it as a hash aggregation with a partial
    step, so copies within one input split collapse before the shuffle.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"identity columns {missing} are not selected")
    return df.distinct()
