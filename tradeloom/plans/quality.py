"""Quality, diagnosis and monitoring jobs over the warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import checks, incidents, repair, reports
from tradeloom.plans import ingest
from tradeloom.plans.common import fresh_warehouse, persist
from tradeloom.plans.repair import remove_batch_duplicates
from tradeloom.sources.tables import read_table
from tradeloom.sources.warehouse import Warehouse

# Day whose check results ``checks_for_date`` lists by default.
REVIEW_DATE = dt.date(2024, 4, 15)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_trades")


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "check_results")


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_actions")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """In-batch groups of raw trades sharing the raw business key."""
    return checks.duplicate_groups(_raw(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each raw batch graded by its share of duplicate groups."""
    return checks.duplicate_rows(_raw(spark, root))


def quantity_type_error(spark: SparkSession, root: str) -> DataFrame:
    """Each raw batch's count of unparseable quantities."""
    return checks.quantity_type_error(_raw(spark, root))


def volume_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's seven-day peer mean of row counts."""
    return checks.volume_baseline(checks.batch_loads(_raw(spark, root)))


def volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Batches far below their seven-day peer mean."""
    return checks.volume_anomaly(_raw(spark, root))


def cross_batch_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Raw trades repeated across batches."""
    return checks.cross_batch_duplicates(_raw(spark, root))


def remove_duplicates(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Remove in-batch duplicates from the raw trades; returns the rows removed per batch."""
    wh = wh or fresh_warehouse(spark, root, "duplicates")
    report = persist(wh, repair.remove_duplicates_report(wh.table("raw_trades")), "removed_duplicates")
    remove_batch_duplicates(wh, report.where("removed > 0"))
    return report


def merge_trade_changes(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Reload the landed batches, remove duplicates, and store the raw trades anew with all changes merged in.

    Returns the rows, quantity and time span of each batch, read back from the stored table.
    """
    wh = wh or fresh_warehouse(spark, root, "merge")
    ingest.load_landed(wh, wh.table("trade_lines"))
    remove_duplicates(spark, root, wh)
    return wh.merge_changes("raw_trades").groupBy("source_file").agg(
        F.count("*").alias("rows"), F.sum("quantity").cast("decimal(38,8)").alias("quantity"),
        F.min("trade_time").alias("first_trade"), F.max("trade_time").alias("last_trade"),
    )


def verify_alias_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, rows with and without a user id."""
    return repair.verify_alias_mapping(_raw(spark, root))


def sample_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Up to five offending rows per batch and issue kind."""
    return repair.sample_bad_rows(_raw(spark, root))


def open_issues(spark: SparkSession, root: str) -> DataFrame:
    """Each day's fail and warning results in triage order."""
    return incidents.open_issues(_results(spark, root))


def checks_for_date(spark: SparkSession, root: str, date: dt.date = REVIEW_DATE) -> DataFrame:
    """All check results of one day, newest first."""
    return incidents.checks_for_date(_results(spark, root), date)


def batch_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Open issues gathered per day and batch."""
    return incidents.batch_incidents(_results(spark, root))


def latest_check_status(spark: SparkSession, root: str) -> DataFrame:
    """The current result of each check per batch."""
    return incidents.latest_check_status(_results(spark, root))


def triage_batches(spark: SparkSession, root: str) -> DataFrame:
    """One repair decision per day and batch."""
    return incidents.triage(_results(spark, root))


def recent_actions(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_actions(_actions(spark, root))


def recent_checks(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_checks(_results(spark, root))


def monitoring_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.monitoring_kpis(_actions(spark, root), _results(spark, root))


def decision_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.decision_counts(_actions(spark, root))


def status_by_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_by_check(_results(spark, root))


def distinct_check_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_check_days(_results(spark, root))


def daily_failures(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_failures(_results(spark, root))


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return reports.audit_trail(_actions(spark, root))


def check_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.check_history(_results(spark, root))


def alert_outbox(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """One alert per audit row, appended to the outbox table that delivery reads."""
    wh = wh or fresh_warehouse(spark, root, "outbox")
    messages = persist(wh, reports.alert_outbox(wh.table("agent_actions")), "new_alerts")
    wh.append("alert_outbox", messages)
    return messages


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """The full alert message of every audit row."""
    return reports.alert_text(reports.alert_outbox(_actions(spark, root)))
