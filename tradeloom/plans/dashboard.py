"""The monitoring page, computed over the truncated recent logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import reports
from tradeloom.plans.common import fresh_warehouse, persist


def dashboard_panels(recent_actions: DataFrame, recent_checks: DataFrame) -> dict[str, DataFrame]:
    """Every panel of the page over the newest 200 actions and 500 check results, as ``reports`` lists them.

    The failure trend is only drawn when the recent results span more than one day.
    """
    days = reports.distinct_check_days(recent_checks)
    trend = reports.daily_failures(recent_checks)
    if not days.first()["show_trend"]:
        trend = trend.limit(0)
    history = recent_checks.where(F.col("status").isin("fail", "warning")).select(
        F.col("timestamp").alias("Time"),
        F.col("table_name").alias("Table"),
        F.col("check_name").alias("Check"),
        F.col("status").alias("Status"),
        F.col("details_str").alias("Details"),
    )
    return {
        "kpis": reports.monitoring_kpis(recent_actions, recent_checks),
        "decisions": reports.decision_counts(recent_actions),
        "status_by_check": reports.status_by_check(recent_checks),
        "check_days": days,
        "failure_trend": trend,
        "audit_trail": reports.audit_trail(recent_actions),
        "check_history": history,
    }


def monitoring_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All panels as (panel, row) pairs, each row as JSON; both logs are read once, for their newest rows."""
    wh = fresh_warehouse(spark, root, "dashboard")
    panels = dashboard_panels(
        persist(wh, reports.recent_actions(wh.table("agent_actions")), "recent_actions"),
        persist(wh, reports.recent_checks(wh.table("check_results")), "recent_checks"),
    )
    parts = [
        df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in panels.items()
    ]
    return reduce(DataFrame.unionByName, parts)
