"""Latest valid price per coin and clock hour from the stream of price polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.time import epoch_micros, hour_start
from tradeloom.session import new_run_dir
from tradeloom.sources.prices import payload_prices
from tradeloom.sources.tables import read_table
from tradeloom.streaming.common import batch_sink, latest_per_key, read_sink, run_to_end, stream_table

WATERMARK = "1 day"


def hourly_prices(polls: DataFrame, coin_ids: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Streaming aggregate: per coin and tumbling clock hour of the poll's logical time,
    the price of the poll with the latest logical time, then receipt, then fetch id.

    Event time is the logical time read as UTC; the watermark bounds the state
    to the open hours of the last ``watermark``.
    """
    prices = payload_prices(polls.select("fetch_id", "logical_time", "received_at", "payload"), coin_ids)
    timed = prices.withColumn("_event", F.timestamp_micros(epoch_micros("logical_time"))).withWatermark(
        "_event", watermark
    )
    pick = F.max_by(
        F.struct("price_usd", "fetch_id"), F.struct("logical_time", "received_at", "fetch_id")
    )
    return timed.groupBy(
        "coin", F.window("_event", "1 hour").alias("_window"), hour_start("logical_time").alias("hour_start")
    ).agg(pick.alias("_p")).select("coin", "hour_start", "_p.price_usd", "_p.fetch_id")


def stream_hourly_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the hourly price stream over all landed polls; returns the final prices."""
    out = out or new_run_dir(spark, "hourly-prices")
    polls = stream_table(spark, root, "price_payloads")
    agg = hourly_prices(polls, read_table(spark, root, "coin_ids"))
    run_to_end(
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(batch_sink(f"{out}/updates"))
    )
    return latest_per_key(read_sink(spark, f"{out}/updates"), ["coin", "hour_start"])
