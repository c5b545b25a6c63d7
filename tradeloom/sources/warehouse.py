"""A warehouse of Parquet tables with batch-level replacement and log appends.

A load writes only its own rows, the names of the batches they replace, and a
commit (see ``sources.tables``); no stored row is copied or rewritten.  A warehouse
may start from a read-only ``snapshot`` folder and keep just its changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.sources.tables import BATCH, changes_path, read_commits, read_table


class Warehouse:
    """Named tables below ``root``, whose first rows may lie in ``snapshot``."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot.rstrip("/") if snapshot else None
        # Each table is listed once, and again only after this warehouse writes it.
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The current rows of table ``name``."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name, self.snapshot)
        return self._tables[name]

    def append(self, name: str, df: DataFrame, key: str | None = None) -> None:
        """Append rows to table ``name``, which need not exist yet; a ``key`` that was committed before adds nothing."""
        self._write(name, df, key=key)

    def replace_batches(self, name: str, rows: DataFrame, batches: DataFrame, key: str | None = None) -> DataFrame:
        """Replace every batch listed in ``batches`` by its rows in ``rows``.

        Batches not listed keep their rows; a listed batch without rows is left
        empty.  Rerunning with the same input stores the same rows, and rerunning
        with the same ``key`` writes nothing.
        """
        # AQE splits a batch of many rows over several tasks and merges small ones.
        self._write(name, rows.hint("rebalance", BATCH), batches.select(BATCH).distinct(), key)
        return self.table(name)

    def merge_changes(self, name: str) -> DataFrame:
        """Store table ``name`` anew with all changes merged in, so that later reads find none to apply.

        The table stays readable throughout: until the new rows are committed, readers see the old ones
        with their changes.
        """
        commits = read_commits(self.spark, self.root, name)
        if commits and not commits[-1].whole:
            self._write(name, self.table(name).hint("rebalance"), whole=True)
        return self.table(name)

    def _write(self, name: str, rows: DataFrame, replaced: DataFrame | None = None, key: str | None = None, whole: bool = False) -> None:
        """Write one change and commit it; its commit is a single file, so it shows whole or not at all."""
        changes, change = changes_path(self.root, name), f"c{uuid.uuid4().hex}"
        commits = read_commits(self.spark, self.root, name)
        if key is not None and any(commit.key == key for commit in commits):
            return
        rows.write.parquet(f"{changes}/rows/change={change}")
        if replaced is not None:
            replaced.write.parquet(f"{changes}/replaced/change={change}")
        load = commits[-1].load + 1 if commits else 1
        commit = [F.lit(load).cast("bigint"), F.lit(change), F.lit(replaced is not None), F.lit(whole), F.lit(key).cast("string")]
        self.spark.range(0, 1, 1, 1).select(*commit).toDF("load", "change", "replaces", "whole", "key").write.mode("append").parquet(
            f"{changes}/commits"
        )
        self._tables.pop(name, None)


def dense_index(df: DataFrame) -> DataFrame:
    """Add ``_index``: 0, 1, 2, ... over the rows, computed without a global sort.

    Each row's position in its task comes from ``monotonically_increasing_id``
    (task number in the high bits, position in the low bits); per-task row
    counts, one row per task, give each task its offset.  The input must read
    the same rows in the same order on every evaluation, as a scan of a
    written table does.
    """
    tagged = df.withColumn("_task", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    counts = tagged.groupBy("_task").agg(F.count("*").alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(F.lit(0)).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(counts, "_task")
        .withColumn("_index", F.col("_offset") + F.col("_seq") - F.col("_first"))
        .drop("_task", "_seq", "_n", "_first", "_offset")
    )


def next_ids(df: DataFrame, start: int) -> DataFrame:
    """Number rows ``start + 1``, ``start + 2``, ... as a new unique id column."""
    return dense_index(df).withColumn("id", F.lit(start).cast("bigint") + 1 + F.col("_index")).drop("_index")
