"""Results do not depend on the session's time zone or ANSI mode."""

from __future__ import annotations

import pytest

from tests.compare import rows_of
from tests.conftest import data_dir
from tradeloom.plans import ingest, marts, prices, quality

JOBS = [
    marts.staged_prices, marts.trades_usd_value, marts.net_holdings, marts.portfolio_snapshot,
    marts.unpriced_trade_share, marts.approx_daily_active_users,
    quality.volume_baseline, quality.volume_anomaly, quality.open_issues, quality.checks_for_date,
    quality.batch_incidents, quality.triage_batches, quality.daily_failures, quality.alert_outbox,
    quality.audit_trail, quality.recent_checks,
    prices.parse_price_payloads, prices.hourly_price_completeness, prices.price_hour_gaps,
    ingest.conform_trade_rows, ingest.trade_contract_violations, ingest.daily_row_count,
    ingest.stamp_trade_ids, ingest.load_trade_files,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_under_other_settings(spark, job):
    root = data_dir("odd")
    base = sorted(rows_of(job(spark, root)), key=repr)
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = sorted(rows_of(job(spark, root)), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert other == base
