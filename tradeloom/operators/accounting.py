"""Accounts of the valued trades: what became of each landed line, which positions rest on doubtful batches, daily turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import strict_timestamp
from tradeloom.operators import staging, valuation
from tradeloom.operators.checks import BATCH
from tradeloom.operators.incidents import latest_check_status


def reconcile_files(grades: DataFrame, conformed: DataFrame, prices: DataFrame) -> DataFrame:
    """Per landed file, its data lines by what became of them, and the value of those that were priced.

    ``grades`` has one row per file and ``conformed`` one per data line.  All lines of a rejected file count as
    rejected.  The others are unparsed or nonpositive by their quantity, unpriced, or valued.
    """
    loaded = conformed.join(grades.where("accepted").select("path"), "path", "left_semi")
    unusable = loaded.groupBy("path").agg(
        F.count_if(F.col("quantity").isNull()).alias("unparsed"), F.count_if(F.col("quantity") <= 0).alias("nonpositive")
    )
    # Files in different folders may share a name, so trades go by the whole path here.
    trades = loaded.select(
        F.col("line_no").alias("id"), "user_id", "coin", "side", "quantity", strict_timestamp("trade_time").alias("trade_time"),
        F.col("path").alias(BATCH), F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
    priced = F.col("price_usd").isNotNull()
    valued = valuation.trades_usd_value(staging.stage_trades(trades), prices, keep=[BATCH]).groupBy(F.col(BATCH).alias("path")).agg(
        F.count_if(~priced).alias("unpriced"), F.count_if(priced).alias("valued"), F.sum("trade_value_usd").cast("decimal(38,16)").alias("value_usd")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return grades.join(unusable, "path", "left").join(valued, "path", "left").select(
        "path", BATCH, F.col("data_rows").alias("data_lines"), F.when(F.col("accepted"), 0).otherwise(F.col("data_rows")).cast("bigint").alias("rejected"),
        *map(count, ("unparsed", "nonpositive", "unpriced", "valued")), "value_usd",
    )


def suspect_positions(valued: DataFrame, check_results: DataFrame) -> DataFrame:
    """Per user and coin, how much of the position comes from batches with a check that fails now.

    ``valued`` holds the valued trades with their batch.  Trades are first summed per position and batch, so the
    join with the failing batches doesn't move single trades.
    """
    failing = latest_check_status(check_results).where(f"status = 'fail' AND {BATCH} IS NOT NULL").groupBy(BATCH).agg(
        F.collect_set("check_name").alias("_failed")
    )
    parts = valued.groupBy("user_id", "coin", BATCH).agg(
        F.count("*").alias("_trades"),
        F.sum(valuation.signed_by_side(F.col("side"), F.col("quantity"))).alias("_quantity"),
        F.sum("trade_value_usd").alias("_value"),
    )
    suspect = F.col("_failed").isNotNull()
    of_suspects = lambda name: F.coalesce(F.sum(F.when(suspect, F.col(name))), F.lit(0))
    return parts.join(failing, BATCH, "left").groupBy("user_id", "coin").agg(
        F.sum("_trades").alias("trades"),
        of_suspects("_trades").cast("bigint").alias("suspect_trades"),
        F.sum("_quantity").cast("decimal(34,8)").alias("net_quantity"),
        of_suspects("_quantity").cast("decimal(34,8)").alias("suspect_quantity"),
        F.sum(F.when(suspect, F.col("_value"))).cast("decimal(38,16)").alias("suspect_value_usd"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_failed")))).alias("failed_checks"),
    )


def daily_turnover(valued: DataFrame) -> DataFrame:
    """Trades, users and traded value per day and coin, and per day for all coins together (NULL coin)."""
    day = valued.withColumn("trade_date", F.to_date("trade_time"))
    value_of = lambda side: F.sum(F.when(F.col("side") == side, F.col("trade_value_usd"))).cast("decimal(38,16)")
    return day.groupingSets([["trade_date", "coin"], ["trade_date"]], "trade_date", "coin").agg(
        F.count("*").alias("trades"),
        F.count_distinct("user_id").alias("users"),
        value_of("buy").alias("bought_usd"),
        value_of("sell").alias("sold_usd"),
        F.count_if(F.col("price_usd").isNull()).alias("unpriced"),
    )


SUSPECT_POSITIONS_SQL = """
WITH now AS (
  SELECT source_file, check_name, status FROM check_results WHERE source_file IS NOT NULL AND check_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, check_name ORDER BY timestamp DESC NULLS LAST, id DESC) = 1
),
failing AS (SELECT source_file, check_name FROM now WHERE status = 'fail'),
trades AS (
  SELECT v.*, r.source_file, r.source_file IN (SELECT source_file FROM failing) IS TRUE AS suspect,
         CASE v.side WHEN 'buy' THEN v.quantity WHEN 'sell' THEN -v.quantity ELSE 0 END AS signed
  FROM ({valued}) v JOIN raw_trades r ON r.id = v.trade_id
),
names AS (
  SELECT user_id, coin, list_sort(list(DISTINCT check_name)) AS failed FROM trades JOIN failing USING (source_file) GROUP BY user_id, coin
)
SELECT user_id, coin, count(*) AS trades, count(*) FILTER (suspect) AS suspect_trades,
       CAST(sum(signed) AS DECIMAL(34,8)) AS net_quantity,
       CAST(coalesce(sum(signed) FILTER (suspect), 0) AS DECIMAL(34,8)) AS suspect_quantity,
       CAST(sum(trade_value_usd) FILTER (suspect) AS DECIMAL(38,16)) AS suspect_value_usd,
       coalesce(any_value(failed), []) AS failed_checks
FROM trades LEFT JOIN names USING (user_id, coin) GROUP BY user_id, coin
"""

DAILY_TURNOVER_SQL = """
WITH days AS (SELECT *, CAST(trade_time AS DATE) AS trade_date FROM ({valued})),
doubled AS (SELECT * FROM days UNION ALL SELECT * REPLACE (NULL AS coin) FROM days)
SELECT trade_date, coin, count(*) AS trades, count(DISTINCT user_id) AS users,
       CAST(sum(trade_value_usd) FILTER (side = 'buy') AS DECIMAL(38,16)) AS bought_usd,
       CAST(sum(trade_value_usd) FILTER (side = 'sell') AS DECIMAL(38,16)) AS sold_usd,
       count(*) FILTER (price_usd IS NULL) AS unpriced
FROM doubled GROUP BY trade_date, coin
"""
