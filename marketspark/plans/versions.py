"""Tables that one run after another changes, each change published as a whole.

A version lists the folders that make up each table.  A run writes new folders
and then one new version naming them; until then readers see the old state, and
what a stopped run left behind belongs to no version.  Keyed tables with a time
are cut by UTC date, and a merge rewrites only the dates it touches.  Runs must
follow each other: of two at once, the later would lose the other's changes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.session import list_files, list_folders, read_text, write_text


def part_of(schema: T.StructType) -> Column:
    """The part that a row belongs to: its UTC date, or the whole table if it has no ``timestamp``."""
    if "timestamp" not in schema.fieldNames():
        return F.lit("all")
    return F.coalesce(F.date_format("timestamp", "yyyy-MM-dd"), F.lit("none"))


class Store:
    """The tables under one folder, as of their newest version, and the changes of one run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        versions = sorted(n for n in list_files(spark, f"{self.path}/versions") if n.endswith(".json"))
        self.number = int(versions[-1].removesuffix(".json")) if versions else -1
        listed = json.loads(read_text(spark, f"{self.path}/versions/{versions[-1]}")) if versions else []
        self.folders = {(table, part): folder for table, part, folder in listed}

    def read(self, table: str, schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts."""
        wanted = None if parts is None else set(parts)
        folders = [f for (t, p), f in sorted(self.folders.items()) if t == table and (wanted is None or p in wanted)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{f}" for f in folders))

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to a log."""
        folder = f"{table}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        self.folders[table, folder] = folder

    def merge(self, table: str, updates: DataFrame, schema: T.StructType, combine: Callable[[DataFrame, DataFrame], DataFrame],
              touched: list[str] | None = None) -> None:
        """Replace the parts that ``updates`` touches by ``combine(stored, updates)``.

        Unless the caller names the parts, ``updates`` is read twice, so it should be stored rows.
        """
        if touched is None:
            touched = [r.part for r in updates.select(part_of(schema).alias("part")).distinct().collect()]
        if not touched:
            return
        merged = combine(self.read(table, schema, touched), updates).select(*schema.fieldNames())
        self.replace(table, merged)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the parts that they fall into."""
        folder = f"{table}/{uuid.uuid4().hex}"
        order = [c for c in ("_part", "symbol", "timestamp") if c == "_part" or c in rows.columns]
        cut = rows.withColumn("_part", part_of(rows.schema)).hint("rebalance", "_part").sortWithinPartitions(*order)
        cut.write.partitionBy("_part").parquet(f"{self.path}/{folder}")
        for name in list_folders(self.spark, f"{self.path}/{folder}"):
            if name.startswith("_part="):
                self.folders[table, name.partition("=")[2]] = f"{folder}/{name}"

    def commit(self) -> None:
        """Publish the run's changes to all tables at once."""
        rows = [(*key, folder) for key, folder in sorted(self.folders.items())]
        self.number += 1
        write_text(self.spark, f"{self.path}/versions/{self.number:010d}.json", json.dumps(rows))
