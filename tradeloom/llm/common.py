"""Helpers shared by the corpus operators: bounded Arrow slices, written steps, hash samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.session import new_run_dir

#: What counts as white space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Text bytes that a task turns into Python objects at a time.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``limit`` bytes.

    A single longer text is a slice of its own, so memory follows the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step below the shared checkpoint folder and read it back.

    Later steps then survive lost executors, see fixed rows and know the table's real size.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_fraction(*keys: Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the keys and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def bounded_sample(df: DataFrame, rows: int, *keys: Column, seed: int = 0) -> DataFrame:
    """About ``rows`` rows chosen by the hash of their keys; all rows if there are no more."""
    total = df.count()
    return df if total <= rows else df.where(hash_fraction(*keys, seed=seed) < rows / total)
