"""Price coverage and valuation monitoring: gaps, unpriced shares, lag quantiles, active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.time import day_of, hour_start, ntz

ONE_HOUR = "INTERVAL 1 HOUR"
# Relative standard deviation of the distinct-user sketch (HyperLogLog++).
USERS_RSD = 0.005
# Rank accuracy of the lag quantile sketch: rank error at most n / accuracy.
LAG_ACCURACY = 1_000


def _hours(start, stop):
    """Clock hours from ``start`` to ``stop`` inclusive; empty when start > stop."""
    return F.when(start <= stop, F.sequence(start, stop, F.expr(ONE_HOUR))).otherwise(
        F.array().cast("array<timestamp_ntz>")
    )


def price_hour_gaps(raw_prices: DataFrame, coin_ids: DataFrame) -> DataFrame:
    """(coin, hour_start) for every clock hour in which a known coin has no valid price.

    The hour range spans all valid prices of all coins.  Gaps come from each
    coin's consecutive priced hours (a window per coin over at most one row per
    hour), so no coin x hour grid is ever built.
    """
    symbols = coin_ids.select(F.col("symbol").alias("coin")).distinct()
    valid = raw_prices.where(F.col("price_usd") > 0).select(
        F.upper(F.trim("coin")).alias("coin"), hour_start("fetched_at").alias("hour")
    ).join(symbols, "coin", "left_semi")
    present = valid.distinct()
    bounds = present.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if bounds["lo"] is None:
        return present.select("coin", F.col("hour").alias("hour_start")).limit(0)
    lo = ntz(bounds["lo"])
    hi = ntz(bounds["hi"])

    w = Window.partitionBy("coin").orderBy("hour")
    step = F.expr(ONE_HOUR)
    spans = present.select(
        "coin",
        "hour",
        F.lag("hour").over(w).alias("_prev"),
        F.lead("hour").over(w).alias("_next"),
    )
    between = spans.select(
        "coin",
        F.explode(_hours(F.col("hour") + step, F.coalesce(F.col("_next") - step, hi))).alias("hour_start"),
    )
    leading = spans.where(F.col("_prev").isNull()).select(
        "coin", F.explode(_hours(lo, F.col("hour") - step)).alias("hour_start")
    )
    unpriced = symbols.join(present.select("coin").distinct(), "coin", "left_anti").select(
        "coin", F.explode(_hours(lo, hi)).alias("hour_start")
    )
    return between.unionByName(leading).unionByName(unpriced)


def unpriced_trade_share(valued: DataFrame) -> DataFrame:
    """Per (coin, trade date): trades, trades without a price, and their share."""
    return (
        valued.groupBy("coin", day_of("trade_time").alias("trade_date"))
        .agg(F.count("*").alias("trades"), F.count_if(F.col("price_usd").isNull()).alias("unpriced"))
        .withColumn("share", F.col("unpriced").cast("double") / F.col("trades").cast("double"))
    )


def approx_lag_quantiles(valued: DataFrame, accuracy: int = LAG_ACCURACY) -> DataFrame:
    """Per coin: exact count of priced trades and approximate lag quantiles.

    ``percentile_approx`` is a mergeable sketch, so each task summarises its
    rows and only the sketches are shuffled; every quantile is an actual lag.
    """
    lag = F.col("price_lag_seconds").cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        valued.where(F.col("price_usd").isNotNull())
        .groupBy("coin")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("coin", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_daily_active_users(staged: DataFrame, rsd: float = USERS_RSD) -> DataFrame:
    """Per trade date: exact trade count and a HyperLogLog estimate of distinct users."""
    return staged.groupBy(day_of("trade_time").alias("trade_date")).agg(
        F.count("*").alias("trades"), F.approx_count_distinct("user_id", rsd).alias("users")
    )


PRICE_HOUR_GAPS_SQL = """
WITH v AS (SELECT DISTINCT upper(trim(p.coin, ' ')) AS coin, date_trunc('hour', fetched_at) AS h
           FROM raw_prices p WHERE price_usd > 0 AND upper(trim(p.coin, ' ')) IN (SELECT symbol FROM coin_ids)),
r AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM v),
s AS (SELECT DISTINCT symbol AS coin FROM coin_ids)
SELECT s.coin, r.hour_start FROM s, r
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.coin = s.coin AND v.h = r.hour_start)
"""

UNPRICED_TRADE_SHARE_SQL = """
SELECT coin, CAST(trade_time AS DATE) AS trade_date, count(*) AS trades,
       count(*) FILTER (WHERE price_usd IS NULL) AS unpriced,
       (count(*) FILTER (WHERE price_usd IS NULL))::DOUBLE / count(*) AS share
FROM ({valued}) GROUP BY ALL
"""
