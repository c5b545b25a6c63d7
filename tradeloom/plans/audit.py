"""Audit jobs: profit per position, batch reloads, evidence for open issues, stored column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.json_text import parse_whole_json
from tradeloom.operators import history, incidents, repair, staging
from tradeloom.operators.checks import BATCH
from tradeloom.plans import marts
from tradeloom.schemas import LOADER_COLUMNS
from tradeloom.session import new_run_dir
from tradeloom.sources.tables import read_table

# What each check samples as evidence; any other check samples all rows of the batch.
EVIDENCE = {
    "duplicate_rows": "duplicate", "duplicate": "duplicate",
    "quantity_type_error": "null_quantity", "null_quantity": "null_quantity",
    "null_side": "null_side", "null_user_id": "null_user_id",
}
ANY_ROW = "any"
# Registered tables and the stored tables they describe.
REGISTERED = {"raw.trades": "raw_trades", "raw.crypto_prices": "raw_prices"}
# Registry types that agree with each stored type.
REGISTRY_TYPES = {
    "string": ("character varying", "text"), "decimal": ("numeric",), "bigint": ("bigint",),
    "timestamp_ntz": ("timestamp without time zone",), "boolean": ("boolean",),
}


def unrealized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Position value less net cost per user and coin, with the trades that the cost leaves out."""
    models = marts.build_marts(
        spark, read_table(spark, root, "raw_trades"), read_table(spark, root, "raw_prices"), new_run_dir(spark, "profit")
    )
    value, cost = F.col("position_value_usd"), F.col("net_cost_usd")
    # Sums keep all 16 decimals, which a plain difference of such wide numbers doesn't.
    positions = models["fct_user_portfolio_value"].select(
        "user_id", "coin", value, cost, F.explode(F.array(value, -cost)).alias("_part"), F.lit(0).alias("_unpriced")
    )
    unpriced = models["fct_trades_usd_value"].where("price_usd IS NULL AND side IN ('buy', 'sell')").select(
        "user_id", "coin", F.lit(1).alias("_unpriced")
    )
    return positions.unionByName(unpriced, allowMissingColumns=True).groupBy("user_id", "coin").agg(
        F.max(value).alias("position_value_usd"),
        F.max(cost).alias("net_cost_usd"),
        F.when(F.max(value).isNotNull() & F.max(cost).isNotNull(), F.sum("_part")).alias("unrealized_pnl_usd"),
        F.sum("_unpriced").alias("unpriced_trades"),
    )


def batch_reload_history(spark: SparkSession, root: str) -> DataFrame:
    """Every known load of each batch: what is stored now, and what the check log saw before."""
    stored = read_table(spark, root, "raw_trades").groupBy(BATCH, F.col("ingested_at").alias("load_time")).agg(
        F.lit("raw_trades").alias("seen_in"), F.count("*").alias("rows"), F.lit(0).cast("bigint").alias("id")
    )
    member = F.try_variant_get(parse_whole_json(F.col("details")), "$.rows_loaded", "variant")
    logged = read_table(spark, root, "check_results").where("check_name = 'daily_row_count'").select(
        BATCH, F.col("timestamp").alias("load_time"), F.lit("check_log").alias("seen_in"),
        F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "bigint")).alias("rows"), "id",
    )
    loads = Window.partitionBy(BATCH, "seen_in").orderBy(F.col("load_time").asc_nulls_first(), "id")
    return stored.unionByName(logged).where(F.col(BATCH).isNotNull()).select(
        BATCH, "seen_in", F.row_number().over(loads).cast("bigint").alias("load_no"), "load_time", "rows",
        (F.col("rows") - F.lag("rows").over(loads)).alias("row_change"),
    )


def sample_issue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Up to five raw trades as evidence for every open issue of every batch."""
    raw = read_table(spark, root, "raw_trades")
    evidence = F.coalesce(*[F.when(F.col("issue") == name, kind) for name, kind in EVIDENCE.items()], F.lit(ANY_ROW))
    issues = (
        read_table(spark, root, "check_results").where(incidents.is_open())
        .select(BATCH, F.col("check_name").alias("issue")).dropna().distinct().withColumn("_kind", evidence)
    )
    bad = repair.sample_bad_rows(raw).withColumnRenamed("issue", "_kind")
    first = F.row_number().over(Window.partitionBy(BATCH).orderBy("id"))
    rows = raw.withColumn("_n", first).where(F.col("_n") <= repair.SAMPLE_SIZE).withColumn("_kind", F.lit(ANY_ROW))
    samples = bad.unionByName(rows.withColumn("cnt", F.lit(None).cast("bigint")).select(*bad.columns))
    return issues.join(samples, [BATCH, "_kind"]).select(
        BATCH, "issue", "id", "user_id", "coin", "side", "quantity", "raw_quantity", "trade_time", "cnt"
    )


def stored_table_schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the stored trade and price tables against the schema registry."""
    stored = spark.createDataFrame(
        [
            (table, field.name, field.dataType.simpleString(), list(REGISTRY_TYPES.get(field.dataType.simpleString().split("(")[0], ())))
            for table, name in REGISTERED.items()
            for field in read_table(spark, root, name).schema
        ],
        "table_name string, column_name string, actual_type string, _agree array<string>",
    )
    registry = (
        read_table(spark, root, "expected_schemas").where(F.col("table_name").isin(*REGISTERED))
        .select("table_name", "column_name", F.col("data_type").alias("expected_type"), F.lit(True).alias("_known"))
        .dropDuplicates(["table_name", "column_name"])
    )
    kind = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("_known").isNull(), F.when(F.col("column_name").isin(*LOADER_COLUMNS), "internal").otherwise("extra"))
        .when(F.array_contains("_agree", F.col("expected_type")), "match")
        .otherwise("type_mismatch")
    )
    return registry.join(stored, ["table_name", "column_name"], "full").select(
        "table_name", "column_name", kind.alias("kind"), "expected_type", "actual_type"
    )


def portfolio_history(spark: SparkSession, root: str) -> DataFrame:
    """Every user's portfolio value at the end of each day, for performance curves and past reports."""
    return history.portfolio_history(
        staging.stage_trades(read_table(spark, root, "raw_trades")), staging.hourly_prices(read_table(spark, root, "raw_prices"))
    )


def issue_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long each data-quality issue stayed open, and the repair decisions of that time."""
    return history.issue_episodes(read_table(spark, root, "check_results"), read_table(spark, root, "agent_actions"))
