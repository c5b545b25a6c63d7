"""Batch quality checks over raw trades.

Every check groups by the batch (``source_file``).  Grouping keys are wide and
aggregates are partial, so a batch or key holding a large share of the rows is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.numeric import ratio, round_half_even
from tradeloom.functions.time import MICROS_PER_SECOND, epoch_micros

BATCH = "source_file"
# Raw business key of a trade: untrimmed text, case kept, NULLs equal.
BUSINESS_KEY = ("user_id", "coin", "side", "quantity", "trade_time")

DUPLICATE_FAIL_ABOVE = 0.05
VOLUME_FAIL_BELOW = 0.2
VOLUME_WARN_BELOW = 0.5
VOLUME_WINDOW_DAYS = 7
DAY_MICROS = 86_400 * MICROS_PER_SECOND


def key_groups(raw: DataFrame, keys: Sequence[str] = BUSINESS_KEY, batch: str = BATCH) -> DataFrame:
    """Rows per (batch, key) with the group's size and lowest id."""
    return raw.groupBy(batch, *keys).agg(F.count("*").alias("cnt"), F.min("id").alias("min_id"))


def duplicate_groups(raw: DataFrame, keys: Sequence[str] = BUSINESS_KEY, batch: str = BATCH) -> DataFrame:
    """Groups of two or more rows of one batch sharing the raw business key."""
    return key_groups(raw, keys, batch).where(F.col("cnt") > 1).select(batch, *keys, "cnt", "min_id")


def duplicate_status(groups: Column, rows: Column, fail_above: float = DUPLICATE_FAIL_ABOVE) -> Column:
    """fail above the ratio, warning for any duplicate group, else pass."""
    r = ratio(groups, F.greatest(rows, F.lit(1)))
    return F.when(r > fail_above, "fail").when(groups > 0, "warning").otherwise("pass")


def duplicate_rows(raw: DataFrame, keys: Sequence[str] = BUSINESS_KEY, batch: str = BATCH) -> DataFrame:
    """Per batch: rows, duplicate groups, their rounded ratio and a status."""
    per_batch = key_groups(raw, keys, batch).groupBy(batch).agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.count_if(F.col("cnt") > 1).cast("bigint").alias("duplicate_groups"),
    )
    return per_batch.select(
        batch,
        "rows",
        "duplicate_groups",
        round_half_even(ratio(F.col("duplicate_groups"), F.greatest("rows", F.lit(1))), 4).alias("ratio"),
        duplicate_status(F.col("duplicate_groups"), F.col("rows")).alias("status"),
    )


def unparsed_quantity(quantity: str = "quantity", raw_quantity: str = "raw_quantity") -> Column:
    """A quantity whose text was present but could not be parsed."""
    return F.col(quantity).isNull() & F.col(raw_quantity).isNotNull()


def quantity_type_error(raw: DataFrame, batch: str = BATCH) -> DataFrame:
    """Per batch: rows with unparseable quantity text; fail when there is any."""
    return (
        raw.groupBy(batch)
        .agg(F.count_if(unparsed_quantity()).cast("bigint").alias("bad_rows"))
        .withColumn("status", F.when(F.col("bad_rows") > 0, "fail").otherwise("pass"))
    )


def batch_loads(raw: DataFrame, batch: str = BATCH) -> DataFrame:
    """Per batch: its row count and load time (latest ingested_at)."""
    return raw.groupBy(batch).agg(
        F.count("*").alias("rows"), F.max("ingested_at").alias("load_time")
    )


def volume_baseline(loads: DataFrame, days: int = VOLUME_WINDOW_DAYS, batch: str = BATCH) -> DataFrame:
    """Per batch: peers loaded in the ``days`` up to its own load, and their mean rows.

    A window's total is the running total at its end less that at its start, and a
    batch's peers are that total less the batch itself.  Running totals are kept
    within each day and over whole days, so no batch is ever paired with another.
    Batches without a name or load time have no peers and are nobody's peer.
    """
    span = F.lit(days * DAY_MICROS)
    named = loads.where(F.col(batch).isNotNull() & F.col("load_time").isNotNull())
    at = named.groupBy("load_time").agg(F.count("*").alias("_n"), F.sum("rows").alias("_rows"))
    us, none = epoch_micros("load_time"), F.lit(0).cast("bigint")

    def point(when: Column, order: int, n: Column, rows: Column) -> Column:
        return F.struct(when.alias("_us"), F.lit(order).alias("_order"), n.alias("_n"), rows.alias("_rows"))

    # At equal times a window starts before the loads of that time count, and ends after them.
    points = at.select(
        "load_time",
        F.inline(F.array(point(us - span, 0, none, none), point(us, 1, F.col("_n"), F.col("_rows")), point(us, 2, none, none))),
    ).withColumn("_day", F.floor(F.col("_us") / DAY_MICROS))
    whole_days = Window.partitionBy(F.lit(0)).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = points.groupBy("_day").agg(F.sum("_n").alias("_day_n"), F.sum("_rows").alias("_day_rows")).select(
        "_day", *[F.coalesce(F.sum(c).over(whole_days), none).alias(c) for c in ("_day_n", "_day_rows")]
    )
    same_day = Window.partitionBy("_day").orderBy("_us", "_order")
    running = points.select(
        "load_time", "_day", "_order", F.sum("_n").over(same_day).alias("_n"), F.sum("_rows").over(same_day).alias("_rows")
    ).join(before, "_day")
    sign = F.when(F.col("_order") == 2, 1).when(F.col("_order") == 0, -1).otherwise(0)
    totals = running.groupBy(F.col("load_time").alias("_at")).agg(
        F.sum(sign * (F.col("_n") + F.col("_day_n"))).alias("_n"),
        F.sum(sign * (F.col("_rows") + F.col("_day_rows"))).alias("_total"),
    )
    peers = F.when(F.col(batch).isNotNull() & F.col("_n").isNotNull(), F.col("_n") - 1).otherwise(0)
    return loads.join(totals, F.col("load_time") == F.col("_at"), "left").select(
        batch,
        "rows",
        "load_time",
        peers.cast("bigint").alias("peers"),
        F.when(peers > 0, (F.col("_total") - F.col("rows")) / peers).cast("double").alias("baseline"),
    )


def volume_status(today: Column, avg: Column) -> Column:
    """fail below 0.2 of the mean, warning below 0.5, else pass; no mean passes."""
    r = ratio(today, avg)
    return (
        F.when(avg.isNull() | (avg <= 0), "pass")
        .when(r < VOLUME_FAIL_BELOW, "fail")
        .when(r < VOLUME_WARN_BELOW, "warning")
        .otherwise("pass")
    )


def volume_anomaly(raw: DataFrame, batch: str = BATCH) -> DataFrame:
    """Flag batches far below the mean of the other batches of the last 7 days."""
    base = volume_baseline(batch_loads(raw, batch), batch=batch)
    avg = F.col("baseline")
    history = avg.isNotNull() & (avg > 0)
    return base.select(
        batch,
        F.col("rows").cast("bigint").alias("today"),
        F.when(history, round_half_even(avg, 1)).alias("avg_7day"),
        F.when(history, round_half_even(ratio(F.col("rows"), avg), 4)).alias("ratio"),
        volume_status(F.col("rows"), avg).alias("status"),
        F.when(~history, F.lit("insufficient history")).alias("note"),
    )


def cross_batch_duplicates(raw: DataFrame, keys: Sequence[str] = BUSINESS_KEY, batch: str = BATCH) -> DataFrame:
    """Keys present in two or more named batches, with the batches, rows and lowest id.

    Rows without a batch name count in ``n_rows`` and ``min_id`` but are not a batch.
    """
    per_batch = key_groups(raw, keys, batch)
    return (
        per_batch.groupBy(*keys)
        .agg(
            F.array_sort(F.collect_list(batch)).alias("batches"),
            F.sum("cnt").cast("bigint").alias("n_rows"),
            F.min("min_id").alias("min_id"),
        )
        .withColumn("n_batches", F.size("batches").cast("bigint"))
        .where(F.col("n_batches") >= 2)
        .select("min_id", *keys, "batches", "n_batches", "n_rows")
    )


DUPLICATE_GROUPS_SQL = """
SELECT source_file, user_id, coin, side, quantity, trade_time, count(*) AS cnt, min(id) AS min_id
FROM raw_trades GROUP BY source_file, user_id, coin, side, quantity, trade_time HAVING count(*) > 1
"""

DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT source_file, count(*) AS cnt FROM raw_trades
           GROUP BY source_file, user_id, coin, side, quantity, trade_time),
b AS (SELECT source_file, sum(cnt)::BIGINT AS rows, count(*) FILTER (WHERE cnt > 1) AS duplicate_groups
      FROM g GROUP BY source_file)
SELECT source_file, rows, duplicate_groups,
       round_even(CAST(format('{:.30f}', duplicate_groups / greatest(rows, 1)) AS DECIMAL(38,30)), 4)::DOUBLE AS ratio,
       CASE WHEN duplicate_groups / greatest(rows, 1) > 0.05 THEN 'fail'
            WHEN duplicate_groups > 0 THEN 'warning' ELSE 'pass' END AS status
FROM b
"""

QUANTITY_TYPE_ERROR_SQL = """
SELECT source_file, count(*) FILTER (WHERE quantity IS NULL AND raw_quantity IS NOT NULL) AS bad_rows,
       CASE WHEN count(*) FILTER (WHERE quantity IS NULL AND raw_quantity IS NOT NULL) > 0
            THEN 'fail' ELSE 'pass' END AS status
FROM raw_trades GROUP BY source_file
"""

VOLUME_BASELINE_SQL = """
WITH b AS (SELECT source_file, count(*) AS rows, max(ingested_at) AS load_time FROM raw_trades GROUP BY source_file)
SELECT b.source_file, b.rows, b.load_time, count(p.source_file) AS peers, avg(p.rows)::DOUBLE AS baseline
FROM b LEFT JOIN b p ON p.source_file <> b.source_file
  AND p.load_time BETWEEN b.load_time - INTERVAL 7 DAY AND b.load_time
GROUP BY b.source_file, b.rows, b.load_time
"""

VOLUME_ANOMALY_SQL = f"""
WITH v AS ({VOLUME_BASELINE_SQL})
SELECT source_file, rows AS today,
       CASE WHEN baseline > 0 THEN round_even(CAST(format('{{:.30f}}', baseline) AS DECIMAL(38,30)), 1)::DOUBLE END AS avg_7day,
       CASE WHEN baseline > 0 THEN round_even(CAST(format('{{:.30f}}', rows / baseline) AS DECIMAL(38,30)), 4)::DOUBLE END AS ratio,
       CASE WHEN baseline IS NULL OR baseline <= 0 THEN 'pass'
            WHEN rows / baseline < 0.2 THEN 'fail'
            WHEN rows / baseline < 0.5 THEN 'warning' ELSE 'pass' END AS status,
       CASE WHEN baseline IS NULL OR baseline <= 0 THEN 'insufficient history' END AS note
FROM v
"""

CROSS_BATCH_DUPLICATES_SQL = """
WITH g AS (SELECT user_id, coin, side, quantity, trade_time, source_file, count(*) AS cnt, min(id) AS min_id
           FROM raw_trades GROUP BY ALL)
SELECT min(min_id) AS min_id, user_id, coin, side, quantity, trade_time,
       list_sort(list(source_file) FILTER (WHERE source_file IS NOT NULL)) AS batches,
       count(source_file) AS n_batches, sum(cnt)::BIGINT AS n_rows
FROM g GROUP BY user_id, coin, side, quantity, trade_time HAVING count(source_file) >= 2
"""
