"""Nearest-in-time join: each left row gets the closest right row of its key.

Spark has no as-of join, and a join on the key alone compares every trade with
every price of its coin (four coins, so four huge groups).  Instead time is cut
into buckets twice the tolerance wide.  Each right row is copied into the (at
most two) buckets its +/- tolerance range touches, and the right rows of one
(key, bucket) are gathered into a small candidate array.  Left rows keep their
one bucket and meet the arrays in an ordinary equi-join on (key, bucket); the
nearest candidate is then picked per row with array functions.  The large side
is shuffled at most once, and not at all when the arrays are broadcast.

The join also compares a hash of its keys.  The arrays, grouped by the keys
alone, then need a shuffle of their own, and with a plain shuffle on both sides
adaptive execution can split a bucket that holds many left rows.

A candidate array holds the right rows of one key within two tolerances of
time, so its size is bounded by how densely the right side is sampled in
time, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.time import MICROS_PER_SECOND, epoch_micros

DISTANCE = "_distance_us"


def candidate_buckets(
    right: DataFrame, by: Sequence[str], right_on: str, tol: int, width: int, fields: Sequence[str]
) -> DataFrame:
    """Right rows gathered per (key, bucket) into arrays of candidate structs."""
    us = epoch_micros(right_on)
    spread = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in by],
        F.struct(us.alias("us"), F.col(right_on).alias("time"), *[F.col(c).alias(c) for c in fields]).alias("_cand"),
        F.explode(
            F.array_distinct(
                F.array(F.floor((us - F.lit(tol)) / F.lit(width)), F.floor((us + F.lit(tol)) / F.lit(width)))
            )
        ).alias("_r_bucket"),
    )
    return spread.groupBy(*[f"_r_{c}" for c in by], "_r_bucket").agg(F.collect_list("_cand").alias("_cands"))


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    tolerance_seconds: float,
    right_cols: Sequence[str],
    right_tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Left as-of join, nearest in either direction within an inclusive tolerance.

    Returns every left row once, with ``right_cols`` of its match (NULL when no
    right row of the same ``by`` key lies within the tolerance), the matched
    ``right_on`` as ``_match_time`` and the absolute distance in microseconds as
    ``_distance_us``.  Equal distances go to the earlier right time, then to the
    smallest ``right_tiebreak`` values, then to the smallest ``right_cols``.
    """
    tol = int(round(tolerance_seconds * MICROS_PER_SECOND))
    width = 2 * tol if tol > 0 else 1
    by = list(by)
    right_cols = list(right_cols)
    extra = [c for c in right_tiebreak if c not in right_cols]
    cands = candidate_buckets(right, by, right_on, tol, width, [*extra, *right_cols])

    lft = left.withColumn("_left_us", epoch_micros(left_on)).withColumn(
        "_bucket", F.floor(F.col("_left_us") / F.lit(width))
    )
    cond = [F.col(c) == F.col(f"_r_{c}") for c in by]
    cond.append(F.col("_bucket") == F.col("_r_bucket"))
    cond.append(F.xxhash64(*by, "_bucket") == F.xxhash64(*[f"_r_{c}" for c in by], "_r_bucket"))
    joined = lft.join(cands, on=cond, how="left")

    order = [*right_tiebreak, *[c for c in right_cols if c not in right_tiebreak]]

    def ranked(c):
        # Out-of-range candidates become NULL, which array_min skips.
        d = F.abs(c["us"] - F.col("_left_us"))
        ranked_c = F.struct(d.alias("d"), c["us"].alias("us"), c["time"].alias("time"), *[c[f].alias(f) for f in order])
        return F.when(d <= F.lit(tol), ranked_c)

    best = F.array_min(F.transform("_cands", ranked))
    return joined.select(
        *left.columns,
        *[best[c].alias(c) for c in right_cols],
        best["time"].alias("_match_time"),
        best["d"].alias(DISTANCE),
    )
