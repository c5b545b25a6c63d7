"""Jobs that account for trades and restate the marts: file reconciliation, doubtful positions, turnover, approved repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import accounting, staging, valuation
from tradeloom.operators.checks import BATCH, unparsed_quantity
from tradeloom.operators.incidents import AUTO_FIX
from tradeloom.plans import ingest, marts, prices
from tradeloom.plans.common import fresh_warehouse, persist, utc_now
from tradeloom.plans.proposals import PRICE_WINDOW_SECONDS, proposed_quantity
from tradeloom.plans.repair import record_actions
from tradeloom.sources import trade_files
from tradeloom.sources.tables import read_table
from tradeloom.sources.warehouse import Warehouse

APPROVED = "approved"
FIGURES = ("net_quantity", "net_cost_usd", "position_value_usd")
REPAIR_TRIGGER = "approved_repair"


def reconcile_trade_files(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Per landed file, what became of every data line: rejected, unusable, unpriced or valued."""
    wh = wh or fresh_warehouse(spark, root, "reconcile")
    lines = wh.table("trade_lines")
    conformed = persist(wh, trade_files.conform_trade_rows(trade_files.read_trade_files(lines)), "conformed_rows")
    grades = persist(wh, trade_files.contract_violations(lines, conformed), "batch_grades")
    return accounting.reconcile_files(grades, conformed, staging.hourly_prices(wh.table("raw_prices")))


def valued_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trade value mart with each trade's batch."""
    return valuation.trades_usd_value(marts.staged_trades(spark, root), marts.hourly_prices(spark, root), keep=[BATCH])


def suspect_positions(spark: SparkSession, root: str) -> DataFrame:
    """How much of every position rests on batches whose checks fail now."""
    return accounting.suspect_positions(valued_trades(spark, root), read_table(spark, root, "check_results"))


def daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Trades, users and traded value per day, per coin and for all coins together."""
    return accounting.daily_turnover(marts.trades_usd_value(spark, root))


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """The positions of two portfolio marts that differ, or that only one of them has."""
    side = lambda mart, name: mart.select("user_id", "coin", F.lit(True).alias(f"_{name}"), *(F.col(c).alias(f"{name}_{c}") for c in FIGURES))
    same = F.lit(True)
    for c in FIGURES:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed")
    return side(old, "old").join(side(new, "new"), ["user_id", "coin"], "full").withColumn("change", change).where("change IS NOT NULL").select(
        "user_id", "coin", "change", *(f"{name}_{c}" for c in FIGURES for name in ("old", "new"))
    )


def restate_portfolios(spark: SparkSession, root: str, wh: Warehouse | None = None, as_of: dt.datetime = marts.MART_AS_OF) -> DataFrame:
    """Load the landed trade files and price polls, rebuild both marts, and list the portfolio figures that changed."""
    wh = wh or fresh_warehouse(spark, root, "restate")
    build = lambda folder: marts.build_marts(spark, wh.table("raw_trades"), wh.table("raw_prices"), folder, as_of)["fct_user_portfolio_value"]
    old = build(f"{wh.root}/marts_before")
    ingest.load_landed(wh, wh.table("trade_lines"))
    prices.load_polls(wh, wh.table("price_payloads"), wh.table("coin_ids"))
    return changed_figures(old, build(f"{wh.root}/marts"))


def approved_batches(actions: DataFrame) -> DataFrame:
    """The batches whose latest human feedback is an approval."""
    order = F.struct(F.col("timestamp").isNotNull(), "timestamp", "id")
    answered = actions.where(f"human_feedback IS NOT NULL AND {BATCH} IS NOT NULL")
    return answered.groupBy(BATCH).agg(F.max_by("human_feedback", order).alias("_answer")).where(F.col("_answer") == APPROVED).select(BATCH)


def apply_approved_repairs(spark: SparkSession, root: str, wh: Warehouse | None = None, as_of: dt.datetime = marts.MART_AS_OF) -> DataFrame:
    """Value all trades, filling in quantities and prices where a person approved the repair of the batch.

    Returns the trade value mart with what was filled in.  It is stored together with the portfolio mart built from
    it.  Raw trades stay as received, so a later rejection takes the repairs out again.
    """
    wh = wh or fresh_warehouse(spark, root, "approved")
    approved = approved_batches(wh.table("agent_actions")).withColumn("_approved", F.lit(True))
    raw = wh.table("raw_trades").join(approved, BATCH, "left")
    filled = F.when(F.col("_approved") & unparsed_quantity(), proposed_quantity())
    raw = raw.withColumn("_filled", filled.isNotNull()).withColumn("quantity", F.coalesce("quantity", filled))
    hourly = persist(wh, staging.hourly_prices(wh.table("raw_prices")), "hourly_prices")

    flags = [BATCH, "_approved", "_filled"]
    valued = persist(wh, valuation.trades_usd_value(staging.stage_trades(raw, keep=flags[1:]), hourly, keep=flags), "valued_trades")
    gap = F.coalesce(F.col("_approved") & F.col("price_usd").isNull(), F.lit(False))
    unpriced = valued.where(gap).select(F.col("trade_id").alias("id"), "user_id", "coin", "side", "quantity", "trade_time", *flags)
    repriced = valuation.trades_usd_value(unpriced, hourly, PRICE_WINDOW_SECONDS, keep=flags)
    priced = F.col("_late") & F.col("price_usd").isNotNull()
    repair = F.when(F.col("_filled") & priced, "both").when(F.col("_filled"), "quantity").when(priced, "price")
    mart = valued.where(~gap).withColumn("_late", F.lit(False)).unionByName(repriced.withColumn("_late", F.lit(True)))
    mart = persist(wh, mart.withColumn("repair", repair).drop("_approved", "_filled", "_late"), "fct_trades_usd_value")
    persist(wh, valuation.portfolio_value(valuation.net_holdings(mart), staging.latest_price_per_coin(hourly), as_of), "fct_user_portfolio_value")
    record_repairs(wh, mart)
    return mart.drop(BATCH)


def record_repairs(wh: Warehouse, mart: DataFrame) -> None:
    """One audit row per repaired batch, saying how many trades were repaired."""
    repaired = mart.where("repair IS NOT NULL").groupBy(BATCH).agg(
        F.count_if(F.col("repair") != "price").alias("_quantities"), F.count_if(F.col("repair") != "quantity").alias("_prices")
    )
    actions = repaired.select(
        BATCH, F.lit(AUTO_FIX).alias("decision"), F.lit("Repair approved by a person").alias("diagnosis"),
        F.format_string("Filled in %d quantities and %d prices", "_quantities", "_prices").alias("action_taken"),
        F.lit(None).cast("decimal(5,4)").alias("confidence_score"), F.lit(REPAIR_TRIGGER).alias("trigger_type"),
        F.lit(None).cast("string").alias("human_feedback"),
    )
    record_actions(wh, persist(wh, actions, "repair_actions"), utc_now())
