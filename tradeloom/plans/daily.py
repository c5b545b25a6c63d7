"""The daily run: ingest with checks, then repair, then the full mart rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.time import day_of, ntz
from tradeloom.operators import constraints
from tradeloom.plans import ingest, marts, prices, repair
from tradeloom.plans.common import fresh_warehouse, utc_now
from tradeloom.sources.tables import read_table
from tradeloom.sources.warehouse import Warehouse


def run_day(
    wh: Warehouse, lines: DataFrame, expected: DataFrame, polls: DataFrame, coin_ids: DataFrame, run_at: dt.datetime
) -> DataFrame:
    """Ingest, repair and transform in that order; returns one report row per expected file.

    Everything the run writes carries ``run_at``, and the volume check looks back from it.

    1. Load every landed trade file and log five checks per batch.
    2. Append every poll's prices and log its completeness.
    3. Triage the day's open issues, fix what is safe, write audit rows and alerts.
    4. Rebuild both marts from the repaired raw tables and evaluate the constraints.
    """
    _, wide = ingest.run_trade_checks(wh, lines, expected, run_at, run_at)
    prices.load_polls(wh, polls, coin_ids, run_at)

    todays = wh.table("check_results").where(day_of("timestamp") == F.lit(run_at.date()))
    actions = repair.triage_and_fix(wh, todays, run_at)

    models = marts.build_marts(wh.spark, wh.table("raw_trades"), wh.table("raw_prices"), f"{wh.root}/marts", run_at)
    constraints.run_constraints(models).write.mode("overwrite").parquet(f"{wh.root}/marts/constraint_results.parquet")

    report = ingest.tally(wide).join(wide.select("source_file", "rows"), "source_file").join(
        actions.select("source_file", "decision", "action_taken"), "source_file", "left"
    )
    return report.select(
        "source_file", "rows", "fails", "warnings",
        F.coalesce("decision", F.lit("no_action")).alias("decision"), "action_taken",
        ntz(run_at).alias("run_at"),
    )


def daily_etl_run(
    spark: SparkSession, root: str, run_at: dt.datetime | None = None, wh: Warehouse | None = None
) -> DataFrame:
    """One daily run over all landed batches, at ``run_at`` (now by default).

    Without ``wh``, it works in a fresh warehouse below the shared folder.
    """
    wh = wh or fresh_warehouse(spark, root, "daily")
    return run_day(
        wh,
        read_table(spark, root, "trade_lines"),
        read_table(spark, root, "expected_files"),
        read_table(spark, root, "price_payloads"),
        read_table(spark, root, "coin_ids"),
        run_at or utc_now(),
    )
