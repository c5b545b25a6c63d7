"""Price jobs: parse polls, grade their completeness, and append them as raw prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.time import iso_timestamp, ntz
from tradeloom.plans.common import details_json, fresh_warehouse, persist, utc_now
from tradeloom.sources import prices
from tradeloom.sources.tables import read_table
from tradeloom.sources.warehouse import Warehouse


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "price_payloads"), read_table(spark, root, "coin_ids")


def parse_price_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Coin and price rows from every landed poll body."""
    payloads, coin_ids = _inputs(spark, root)
    return prices.parse_price_payloads(payloads, coin_ids)


def hourly_price_completeness(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Each poll graded by how many of the known coins it delivered; the check log gets every result."""
    wh = wh or fresh_warehouse(spark, root, "completeness")
    return log_completeness(wh, *_inputs(spark, root), utc_now())


def completeness_log_rows(graded: DataFrame) -> DataFrame:
    """Check-log rows of completeness results, details as JSON."""
    details = details_json(
        F.concat(iso_timestamp("fetched_at"), F.lit("+00:00")).alias("fetched_at"),
        F.col("rows_loaded"),
        F.col("expected"),
    )
    return graded.select(
        F.lit(None).cast("string").alias("source_file"),
        F.lit("raw.crypto_prices").alias("table_name"),
        F.lit("hourly_price_completeness").alias("check_name"),
        "status",
        details.alias("details"),
        "fetch_id",
    )


def log_completeness(wh: Warehouse, payloads: DataFrame, coin_ids: DataFrame, write_time: dt.datetime) -> DataFrame:
    """Grade every poll, append the results to the check log and return them."""
    graded = persist(wh, prices.completeness(payloads, coin_ids, coin_ids.count()), "poll_grades")
    log = wh.table("check_results")
    log_top = int(log.agg(F.max("id")).first()[0] or 0)
    first_fetch = int(graded.agg(F.min("fetch_id")).first()[0] or 0)
    # Fetch ids are unique, so each poll's result gets its own id without any ordering.
    entries = completeness_log_rows(graded).withColumn(
        "id", (F.lit(log_top + 1) + F.col("fetch_id") - F.lit(first_fetch)).cast("bigint")
    ).withColumn("timestamp", ntz(write_time))
    wh.append("check_results", entries.select(*log.columns))
    return graded


def load_polls(wh: Warehouse, payloads: DataFrame, coin_ids: DataFrame, write_time: dt.datetime | None = None) -> DataFrame:
    """Append every poll's valid prices to raw prices and log its completeness."""
    raw = wh.table("raw_prices")
    top = raw.agg(F.max("id")).first()[0] or 0
    rows = prices.raw_price_rows(payloads, coin_ids, int(top) + 1)
    rows.write.mode("overwrite").parquet(f"{wh.root}/new_prices.parquet")
    rows = wh.spark.read.parquet(f"{wh.root}/new_prices.parquet")
    wh.append("raw_prices", rows.select(*raw.columns))
    log_completeness(wh, payloads, coin_ids, write_time or utc_now())
    return rows


def load_hourly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Append valid poll prices to the raw price table; returns the appended rows."""
    payloads, coin_ids = _inputs(spark, root)
    return load_polls(fresh_warehouse(spark, root, "prices"), payloads, coin_ids)


def price_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours in which a known coin has no valid price at all."""
    from tradeloom.operators.coverage import price_hour_gaps as gaps

    return gaps(read_table(spark, root, "raw_prices"), read_table(spark, root, "coin_ids"))
