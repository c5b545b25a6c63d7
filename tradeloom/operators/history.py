"""Histories over time: portfolio values by day and the life of data-quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.numeric import exact_product
from tradeloom.functions.time import day_of
from tradeloom.operators.valuation import signed_by_side


def closing_prices(staged_prices: DataFrame, last_day: DataFrame) -> DataFrame:
    """Each coin's latest price at the end of every day, from its first price to ``last_day`` (one row, one date)."""
    daily = staged_prices.groupBy("coin", day_of("fetched_at").alias("date")).agg(F.max_by("price_usd", "fetched_at").alias("price_usd"))
    following = F.lead("date").over(Window.partitionBy("coin").orderBy("date"))
    known = daily.withColumn("_until", F.date_sub(following, 1)).withColumn("_last", last_day.scalar())
    # A coin's newest price, which has no following one, holds until the last day.
    known = known.where("date <= _last").withColumn("_until", F.least("_until", "_last"))
    return known.select("coin", "price_usd", F.explode(F.sequence("date", "_until")).alias("date"))


def portfolio_history(staged_trades: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """What each user's holdings were worth at the end of every day since the user's first trade.

    The last day is that of the latest trade of any user.  A coin counts at its latest price until then,
    however old; ``value_usd`` is NULL if no coin has one, and ``unpriced_coins`` counts holdings without.
    Trades are summed per user, coin and day before anything is sorted or repeated.
    """
    last_day = staged_trades.agg(F.max(day_of("trade_time")))
    moves = staged_trades.groupBy("user_id", "coin", day_of("trade_time").alias("date")).agg(
        F.sum(signed_by_side(F.col("side"), F.col("quantity"))).alias("_moved")
    )
    by_day = Window.partitionBy("user_id", "coin").orderBy("date")
    held = moves.select(
        "user_id", "coin", "date", F.sum("_moved").over(by_day).cast("decimal(34,8)").alias("quantity"),
        F.date_sub(F.lead("date").over(by_day), 1).alias("_until"),
    ).withColumn("_until", F.coalesce("_until", last_day.scalar()))
    daily = held.select("user_id", "coin", "quantity", F.explode(F.sequence("date", "_until")).alias("date"))
    priced = daily.join(closing_prices(staged_prices, last_day), ["coin", "date"], "left")
    return priced.groupBy("user_id", "date").agg(
        F.sum(exact_product(F.col("quantity"), F.col("price_usd"))).cast("decimal(38,16)").alias("value_usd"),
        F.count_if((F.col("quantity") != 0) & F.col("price_usd").isNull()).alias("unpriced_coins"),
    )


def issue_episodes(results: DataFrame, actions: DataFrame) -> DataFrame:
    """Each run of results of one check on one batch that did not pass, and the repair decisions made meanwhile.

    An episode opens with its first failure or warning and is resolved by the next pass.  Results without a
    time, a check name or a known status are left out.
    """
    series = ["table_name", "source_file", "check_name"]
    passed = F.col("status") == "pass"
    earlier = Window.partitionBy(*series).orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, -1)
    known = results.where("timestamp is not null and check_name is not null and status in ('pass', 'warning', 'fail')")
    # The rows after one pass up to the next, itself included, are one episode if any of them did not pass.
    runs = known.withColumn("_run", F.coalesce(F.count_if(passed).over(earlier), F.lit(0))).groupBy(*series, "_run").agg(
        F.min(F.when(~passed, F.struct("timestamp", "id"))).alias("_first"),
        F.max(F.when(passed, F.col("timestamp"))).alias("resolved_at"),
        F.count_if(~passed).alias("results"),
        F.count_if(F.col("status") == "fail").alias("fails"),
    )
    episodes = runs.where("results > 0").select(
        F.col("_first.id").alias("first_id"), *series, F.col("_first.timestamp").alias("opened_at"), "resolved_at", "results", "fails", "_run"
    )
    made = actions.select(F.col("source_file").alias("_batch"), F.col("timestamp").alias("_at"), "decision").dropna().distinct()
    meanwhile = (F.col("source_file") == F.col("_batch")) & (F.col("_at") >= F.col("opened_at")) & (
        F.col("resolved_at").isNull() | (F.col("_at") < F.col("resolved_at"))
    )
    return (
        episodes.join(made, meanwhile, "left").groupBy(*episodes.columns)
        .agg(F.array_sort(F.collect_set("decision")).alias("decisions")).drop("_run")
    )
