"""Last-write-wins over append logs.

A keyed store keeps, per key, the row written last.  In the logs "last" is
the greatest ``(batch_id, seq)``; ``max_by`` over a struct makes that order
explicit, is null-safe on the key (nulls group together) and is planned as a
partial aggregation, so each input split sends at most one row per key to
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ("batch_id", "seq")
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``, values as they are."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = F.max_by(F.struct(*values), order_col).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
