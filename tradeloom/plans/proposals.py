"""Values proposed for trades that lack a price or a quantity, for a person to approve.

Nothing here changes the raw trades or the marts.  Each job returns its proposals and
records what it decided, per batch, in the audit log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.numeric import exact_product
from tradeloom.functions.text import lenient_decimal
from tradeloom.operators import checks, staging, valuation
from tradeloom.operators.asof import nearest_join
from tradeloom.operators.incidents import ESCALATE, NEEDS_APPROVAL
from tradeloom.plans.common import fresh_warehouse, persist, utc_now
from tradeloom.plans.repair import TRIGGER, record_actions
from tradeloom.sources.warehouse import Warehouse

#: A trade in a price gap may take a price from up to a day away, if a person agrees.
PRICE_WINDOW_SECONDS = 24 * 3600


def proposed_prices(staged_trades: DataFrame, prices: DataFrame, window_seconds: int = PRICE_WINDOW_SECONDS) -> DataFrame:
    """For every trade without a price within 15 minutes, the nearest one within ``window_seconds``."""
    valued = valuation.trades_usd_value(staged_trades, prices, keep=[checks.BATCH])
    unpriced = valued.where("price_usd IS NULL").select("trade_id", "user_id", "coin", "quantity", "trade_time", checks.BATCH)
    found = nearest_join(unpriced, prices, ["coin"], "trade_time", "fetched_at", window_seconds, ["price_usd"])
    return found.select(
        "trade_id", "user_id", "coin", "quantity", "trade_time", F.col("price_usd").alias("proposed_price_usd"),
        F.col("_match_time").alias("price_fetched_at"), exact_product(F.col("quantity"), F.col("price_usd")).alias("proposed_value_usd"),
        decision(F.col("price_usd")).alias("decision"), checks.BATCH,
    )


def proposed_quantity() -> Column:
    """The number in a raw trade's quantity text, alone or followed by the trade's own coin."""
    text, coin = F.trim("raw_quantity"), F.upper(F.trim("coin"))
    number = F.when(F.upper(text).endswith(F.concat(F.lit(" "), coin)), F.left(text, F.length(text) - F.length(coin))).otherwise(text)
    return lenient_decimal(number)


def proposed_quantities(raw: DataFrame) -> DataFrame:
    """A quantity for every trade whose quantity text could not be parsed."""
    quantity = proposed_quantity()
    return raw.where(checks.unparsed_quantity()).select(
        "id", checks.BATCH, "coin", "raw_quantity", quantity.alias("proposed_quantity"), decision(quantity).alias("decision")
    )


def decision(value: Column) -> Column:
    """Filled-in values change the analysis, so they need approval; where there is none, a person must look."""
    return F.when(value.isNotNull(), NEEDS_APPROVAL).otherwise(ESCALATE)


def record_proposals(wh: Warehouse, proposals: DataFrame, missing: str) -> None:
    """One audit row per batch and decision, saying how many trades it concerns."""
    counted = proposals.groupBy(checks.BATCH, "decision").agg(F.count("*").alias("_n"))
    proposed = F.col("decision") == NEEDS_APPROVAL
    actions = counted.select(
        checks.BATCH, "decision", F.format_string(f"%d trades without {missing}", "_n").alias("diagnosis"),
        F.when(proposed, f"Proposed {missing} for each, awaiting approval").otherwise(f"Found no {missing} to propose").alias("action_taken"),
        F.lit(None).cast("decimal(5,4)").alias("confidence_score"), F.lit(TRIGGER).alias("trigger_type"),
        F.lit(None).cast("string").alias("human_feedback"),
    )
    record_actions(wh, persist(wh, actions, "proposal_actions"), utc_now())


def backfill_unpriced_trades(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Propose values for the trades that fell into a price gap."""
    wh = wh or fresh_warehouse(spark, root, "unpriced")
    prices = persist(wh, staging.hourly_prices(wh.table("raw_prices")), "hourly_prices")
    proposals = persist(wh, proposed_prices(staging.stage_trades(wh.table("raw_trades")), prices), "price_proposals")
    record_proposals(wh, proposals, "a price")
    return proposals.drop(checks.BATCH)


def recover_quantities(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Propose quantities for the trades whose quantity text could not be parsed."""
    wh = wh or fresh_warehouse(spark, root, "quantities")
    proposals = persist(wh, proposed_quantities(wh.table("raw_trades")), "quantity_proposals")
    record_proposals(wh, proposals, "a quantity")
    return proposals
