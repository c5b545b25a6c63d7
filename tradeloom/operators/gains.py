"""Realised gains: sales matched with purchases, first in, first out.

The quantities a user bought of a coin stand in line by time, and so do those sold.
A unit sold is matched with the unit bought at the same place in line.  Each trade
covers a stretch of its line, from the running total before it to the one after it,
so matches are overlaps of stretches.  No trade is compared with another: all ends
are sorted together, and between two ends lies one purchase and one sale.

A user with very many trades is no single group.  Running totals are summed per hour
and over whole hours, and long lines are cut into sections of about ``SECTION_TRADES``,
which are dealt to tasks one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.numeric import exact_product
from tradeloom.functions.time import hour_start

SECTION_TRADES = 100_000
LINE = ["user_id", "coin", "side"]
#: Running totals; narrow enough for sums and differences to keep all 8 decimal places.
TOTAL = "decimal(34,8)"


def hours_in_line(trades: DataFrame, section_trades: int) -> DataFrame:
    """Per line and hour the quantity before it, with the length that both lines of the coin share and its sections.

    Everything that concerns a whole line is found here, on at most one row an hour, so that no trade has to meet
    all others of its user.  Coins that a user only bought or only sold are left out.
    """
    hours = trades.groupBy(*LINE, "_hour").agg(F.sum("quantity").alias("_size"), F.count("*").alias("_n"))
    both = Window.partitionBy("user_id", "coin")
    total = lambda side: F.sum(F.when(F.col("side") == side, F.col("_size"))).over(both).cast(TOTAL)
    hours = hours.select("*", total("buy").alias("_b"), total("sell").alias("_s"), F.sum("_n").over(both).alias("_all"))
    earlier = Window.partitionBy(*LINE).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    matched, parts = F.least("_b", "_s"), F.ceil(F.col("_all") / section_trades)
    # Rounded up, so that the sections always cover the line.
    width = (matched / parts).cast("decimal(25,8)") + F.lit(1e-8).cast("decimal(8,8)")
    return hours.where("_b IS NOT NULL AND _s IS NOT NULL").select(
        *LINE, "_hour", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).cast(TOTAL).alias("_before"),
        matched.alias("_matched"), width.cast("decimal(26,8)").alias("_width"),
    )


def in_sections(valued: DataFrame, section_trades: int) -> DataFrame:
    """Purchases and sales, once per section of their line that they touch, with the running total after them there.

    They are cut off where nothing is left to match.
    """
    trades = valued.where(F.col("side").isin("buy", "sell")).select(
        *LINE, "trade_id", "trade_time", "price_usd", "quantity", hour_start("trade_time").alias("_hour")
    )
    line = Window.partitionBy(*LINE, "_hour").orderBy("trade_time", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = trades.withColumn("_running", F.sum("quantity").over(line)).join(hours_in_line(trades, section_trades), [*LINE, "_hour"])
    placed = placed.withColumn("_end", (F.col("_before") + F.col("_running")).cast(TOTAL))
    placed = placed.withColumn("_start", (F.col("_end") - F.col("quantity")).cast(TOTAL))
    cut = placed.where("_start < _matched").withColumn("_end", F.least("_end", "_matched"))
    last = F.expr("_end div _width - if(_end % _width = 0, 1, 0)")
    cut = cut.withColumn("_section", F.explode(F.sequence(F.expr("_start div _width"), last)))
    begin = (F.col("_section").cast("decimal(9,0)") * F.col("_width")).cast(TOTAL)
    cut = cut.withColumn("_begin", begin).withColumn("_end", F.least("_end", (F.col("_begin") + F.col("_width")).cast(TOTAL)))
    # Dealt by section, since Spark may leave a whole line in one task where it lies together already.
    return cut.select(*LINE, "trade_id", "trade_time", "price_usd", "_section", "_begin", "_end").repartition("user_id", "coin", "_section")


def realized_gains(valued: DataFrame, section_trades: int = SECTION_TRADES) -> DataFrame:
    """One row per purchase and sale that share matched quantity, with the exact gain; NULL if either has no price.

    ``valued`` is the trade value mart.  A later purchase closes an earlier short sale.  Quantity that is left
    over gives no row, and neither do trades that are neither purchase nor sale.
    """
    ends = Window.partitionBy("user_id", "coin", "_section").orderBy(F.col("_end").desc())

    def covering(side: str) -> Column:
        # Of the trades of one side that end here or later, the one that ends first.
        return F.last(F.when(F.col("side") == side, F.struct("trade_id", "trade_time", "price_usd")), ignorenulls=True).over(ends)

    pieces = in_sections(valued, section_trades).select(
        "user_id", "coin", covering("buy").alias("_buy"), covering("sell").alias("_sell"),
        (F.col("_end") - F.coalesce(F.lead("_end").over(ends), F.col("_begin"))).alias("_piece"),
    )
    matches = pieces.where("_piece > 0").groupBy(
        "user_id", "coin", F.col("_buy.trade_id").alias("buy_id"), F.col("_sell.trade_id").alias("sell_id"),
        F.greatest("_buy.trade_time", "_sell.trade_time").alias("closed_at"), (F.col("_sell.price_usd") - F.col("_buy.price_usd")).alias("_rise"),
    ).agg(F.sum("_piece").cast("decimal(24,8)").alias("quantity"))
    return matches.select("user_id", "coin", "buy_id", "sell_id", "quantity", "closed_at", exact_product(F.col("quantity"), F.col("_rise")).alias("gain_usd"))
