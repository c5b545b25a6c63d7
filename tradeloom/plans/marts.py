"""Valuation jobs: staging views, the trade value mart and the portfolio mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import constraints, coverage, gains, staging, valuation
from tradeloom.session import new_run_dir
from tradeloom.sources.tables import read_table, table_path

# Clock of the daily mart rebuild.
MART_AS_OF = dt.datetime(2024, 6, 12, 8, 0, 0)


def staged_trades(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned raw trades (the staged trade view)."""
    return staging.stage_trades(read_table(spark, root, "raw_trades"))


def staged_prices(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw prices, latest per coin and clock hour (the staged price view)."""
    return staging.staged_prices(read_table(spark, root, "raw_prices"))


def hourly_prices(spark: SparkSession, root: str) -> DataFrame:
    """The staged prices without their source, which valuation does not need."""
    return staging.hourly_prices(read_table(spark, root, "raw_prices"))


def latest_price_per_coin(spark: SparkSession, root: str) -> DataFrame:
    """Current price per coin, however old."""
    return staging.latest_price_per_coin(hourly_prices(spark, root))


def trades_usd_value(spark: SparkSession, root: str) -> DataFrame:
    """Every staged trade valued at the nearest staged price within 15 minutes."""
    return valuation.trades_usd_value(staged_trades(spark, root), hourly_prices(spark, root))


def net_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Net signed quantity and cost per user and coin."""
    return valuation.net_holdings(trades_usd_value(spark, root))


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """The gain of every sale, matched with purchases first in, first out."""
    return gains.realized_gains(trades_usd_value(spark, root))


def portfolio_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = MART_AS_OF) -> DataFrame:
    """Holdings marked to the latest price, computed without writing anything."""
    prices = hourly_prices(spark, root)
    valued = valuation.trades_usd_value(staged_trades(spark, root), prices)
    return valuation.portfolio_value(
        valuation.net_holdings(valued), staging.latest_price_per_coin(prices), as_of
    )


def build_marts(
    spark: SparkSession, raw_trades: DataFrame, raw_prices: DataFrame, out_root: str,
    as_of: dt.datetime = MART_AS_OF,
) -> dict[str, DataFrame]:
    """Rebuild both marts in full under ``out_root`` and return the four models.

    The staged views are exposed as temporary views; the trade value mart is
    written first and the portfolio mart is computed from the written table, so
    the nearest join runs once per refresh.  Staged prices are materialised
    next to the marts because both marts read them.
    """
    stg_trades = staging.stage_trades(raw_trades)
    # Staged prices feed both the nearest join and the latest price; they hold
    # one row per coin and hour, so they are written once and read twice.
    prices_path = table_path(out_root, "stg_raw_crypto_prices")
    staging.staged_prices(raw_prices).write.mode("overwrite").parquet(prices_path)
    stg_prices = spark.read.parquet(prices_path)
    stg_trades.createOrReplaceTempView("stg_raw_trades")
    stg_prices.createOrReplaceTempView("stg_raw_crypto_prices")

    valued_path = table_path(out_root, "fct_trades_usd_value")
    valuation.trades_usd_value(stg_trades, stg_prices).write.mode("overwrite").parquet(valued_path)
    valued = spark.read.parquet(valued_path)

    portfolio_path = table_path(out_root, "fct_user_portfolio_value")
    valuation.portfolio_value(
        valuation.net_holdings(valued), staging.latest_price_per_coin(stg_prices), as_of
    ).write.mode("overwrite").parquet(portfolio_path)
    portfolio = spark.read.parquet(portfolio_path)
    return {
        "stg_raw_trades": stg_trades,
        "stg_raw_crypto_prices": stg_prices,
        "fct_trades_usd_value": valued,
        "fct_user_portfolio_value": portfolio,
    }


def refresh_marts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the marts from raw trades and prices, then run the 20 constraints.

    Returns the portfolio mart.  The constraint results are written next to the
    marts as ``constraint_results``; a failing constraint leaves the marts
    published.
    """
    out_root = out_root or new_run_dir(spark, "marts")
    models = build_marts(
        spark, read_table(spark, root, "raw_trades"), read_table(spark, root, "raw_prices"), out_root
    )
    constraints.run_constraints(models).write.mode("overwrite").parquet(
        table_path(out_root, "constraint_results")
    )
    return models["fct_user_portfolio_value"]


def run_constraints(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The 20 declared column constraints, evaluated after both marts are published."""
    out_root = out_root or new_run_dir(spark, "marts")
    models = build_marts(
        spark, read_table(spark, root, "raw_trades"), read_table(spark, root, "raw_prices"), out_root
    )
    return constraints.run_constraints(models)


def not_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every raw trade column."""
    return constraints.null_profile(read_table(spark, root, "raw_trades"))


def accepted_values_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged coins and sides outside the accepted lists, with counts."""
    return constraints.accepted_values_report(staged_trades(spark, root))


def unpriced_trade_share(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and trade date, the share of staged trades left without a price."""
    return coverage.unpriced_trade_share(trades_usd_value(spark, root))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per coin, approximate quantiles of the trade-to-price distance."""
    return coverage.approx_lag_quantiles(trades_usd_value(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per trade date, trades and an estimate of distinct trading users."""
    return coverage.approx_daily_active_users(staged_trades(spark, root))


def _mart_statements() -> tuple[str, str]:
    from tradeloom.operators.constraints import RUN_CONSTRAINTS_SQL as constraints_sql
    from tradeloom.operators.staging import STAGE_TRADES_SQL, STAGED_PRICES_SQL
    from tradeloom.operators.valuation import NET_HOLDINGS_SQL, PORTFOLIO_SQL, TRADES_USD_VALUE_SQL

    valued = TRADES_USD_VALUE_SQL.format(stage_trades=STAGE_TRADES_SQL, staged_prices=STAGED_PRICES_SQL)
    portfolio = PORTFOLIO_SQL.format(
        valued=valued,
        holdings=NET_HOLDINGS_SQL.format(valued=valued),
        staged_prices=STAGED_PRICES_SQL,
        as_of=MART_AS_OF.isoformat(sep=" "),
    )
    models = (
        f"WITH stg_raw_trades AS ({STAGE_TRADES_SQL}), stg_raw_crypto_prices AS ({STAGED_PRICES_SQL}), "
        f"fct_trades_usd_value AS ({valued}), fct_user_portfolio_value AS ({portfolio})\n"
    )
    return portfolio, models + constraints_sql


# The portfolio mart and the 20 constraints as DuckDB statements over the raw tables.
REFRESH_MARTS_SQL, RUN_CONSTRAINTS_SQL = _mart_statements()
