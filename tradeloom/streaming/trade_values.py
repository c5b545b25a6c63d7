"""Trades valued as they stream in, against the stored staged prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import staging, valuation
from tradeloom.session import new_run_dir
from tradeloom.sources.tables import BATCH, read_table
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.common import follow_table


def stream_trade_values(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Value every streamed raw trade at the nearest staged price within 15 minutes.

    Staged prices are computed once and persisted; each micro-batch runs the
    batch valuation (an equi-join on coin and time bucket) against them.  When a
    job has replaced a batch of raw trades, its new values replace the old ones.
    """
    out = out or new_run_dir(spark, "trade-values")
    prices_path = f"{out}/hourly_prices.parquet"
    staging.hourly_prices(read_table(spark, root, "raw_prices")).write.mode("overwrite").parquet(prices_path)
    prices = spark.read.parquet(prices_path)
    values = Warehouse(spark, out)

    def value(trades: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        staged = staging.stage_trades(trades)
        valued = valuation.trades_usd_value(staged, prices, keep=[BATCH])
        if replaced is None:
            values.append("trade_values", valued, key=str(batch_id))
        else:
            values.replace_batches("trade_values", valued, replaced, key=str(batch_id))

    follow_table(spark, root, "raw_trades", f"{out}/checkpoint", value)
    return values.table("trade_values").drop(BATCH)
