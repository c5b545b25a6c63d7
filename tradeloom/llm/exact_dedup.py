"""Exact de-duplication of new documents against immutable snapshots of older ones.

Texts are equal when they are identical without white space.  A snapshot keeps
one row per distinct text, dealt by its digest into buckets, and a static
binary-fuse filter per bucket.  New digests are grouped among themselves first,
then screened by the filters.  Only those that may be known join the exact
buckets, where all bytes of the digest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import WHITE_SPACE, hash_fraction, stored
from tradeloom.llm.fuse import FuseFilter, build_filter

DIGESTS_PER_BUCKET = 1 << 15


class Snapshot(NamedTuple):
    """``groups`` has one row per distinct text, ``filters`` one per bucket; both are written tables."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars of the original text and the SHA-256 of the text without white space; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.char_length(text).alias("n_chars"), F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256")
    )


def preferred() -> Column:
    """Orders the rows of equal texts: the longest original first, then the smallest doc_id, rows without doc_id last."""
    return F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("keep_id"))


def equal_texts(digests: DataFrame) -> DataFrame:
    """One row per distinct text: text_sha256, group_size and the row that stays as ``best``."""
    return digests.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min(preferred()).alias("best"))


def in_buckets(groups: DataFrame, buckets: int) -> DataFrame:
    """Adds the 64-bit ``key`` that the filters hold and its bucket."""
    return groups.withColumn("key", F.xxhash64("text_sha256")).withColumn("bucket", F.pmod("key", F.lit(buckets)))


def take_snapshot(digests: DataFrame) -> Snapshot:
    """Write the distinct texts of ``digests`` in buckets, with a filter for each bucket."""
    buckets = 1 + digests.count() // DIGESTS_PER_BUCKET
    groups = stored(in_buckets(equal_texts(digests), buckets), "snapshot-groups")

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        keys = rows.column("key").to_numpy().astype(np.int64).view(np.uint64)
        return pa.table({"bucket": [key[0].as_py()], "filter": pa.array([build_filter(keys).to_bytes()], pa.binary())})

    filters = groups.select("bucket", "key").groupBy("bucket").applyInArrow(build, "bucket bigint, filter binary")
    return Snapshot(groups, stored(filters, "snapshot-filters"), buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The groups whose text may be in the snapshot, by its filters; a text of the snapshot always passes.

    A delivery that is large for the snapshot is dealt into parts of each bucket, and every part gets the bucket's filter.
    """
    parts = 1 + groups.count() // (snapshot.buckets * DIGESTS_PER_BUCKET)

    def check(known: pa.Table, new: pa.Table) -> pa.Table:
        if not known.num_rows or not new.num_rows:
            return new.slice(0, 0)
        keys = new.column("key").to_numpy().astype(np.int64).view(np.uint64)
        return new.filter(pa.array(FuseFilter.from_bytes(known.column("filter")[0].as_py()).contains(keys)))

    part = F.pmod(F.shiftright("key", 24), F.lit(parts)).alias("part")
    keyed = in_buckets(groups, snapshot.buckets).select("bucket", part, "key", "text_sha256")
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return filters.groupBy("bucket", "part").cogroup(keyed.groupBy("bucket", "part")).applyInArrow(check, keyed.schema)


def add_documents(snapshots: list[Snapshot], digests: DataFrame) -> DataFrame:
    """Groups of equal texts over the snapshots and the new ``digests``, one row per distinct text.

    The digests are grouped among themselves; each snapshot's filters then say which groups to look up in it.
    """
    new = stored(equal_texts(digests), "new-groups")
    parts = [new]
    for snapshot in snapshots:
        positives = screen(new, snapshot)
        matches = snapshot.groups.join(positives, ["bucket", "key", "text_sha256"]).select("text_sha256", "group_size", "best")
        parts.append(matches)
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("text_sha256").agg(F.sum("group_size").alias("group_size"), F.min("best").alias("best"))


def deduplicate(older: DataFrame, newer: DataFrame) -> DataFrame:
    """A verdict on every document of an older and a newer delivery (doc_id, text).

    Returns doc_id, keep_id (the row of its group that stays), group_size, kept and text_sha256.  The longest
    original text stays, then the smallest doc_id.  Null texts count as empty and equal each other.  Rows
    without doc_id are counted, and stay only if the whole group has none.  Rows that repeat a doc_id and its
    text are one document: they are kept or dropped together.  Other columns are ignored.
    """
    old = stored(text_digests(older), "older-digests")
    new = stored(text_digests(newer), "newer-digests")
    snapshot = take_snapshot(old)
    touched = stored(add_documents([snapshot], new), "touched-groups")
    untouched = snapshot.groups.join(touched, "text_sha256", "left_anti").select("text_sha256", "group_size", "best")
    groups = stored(touched.unionByName(untouched).select("text_sha256", "group_size", "best.keep_id"), "groups")
    return old.unionByName(new).join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def in_two_deliveries(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a corpus that came at once: half of it, by the hash of doc_id, stands for what was there before."""
    early = hash_fraction(F.col("doc_id"), seed=6) < 0.5
    return docs.where(early), docs.where(~early)
