"""Physical-plan assertions: no pair-generating joins, Python only where declared."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tradeloom.plans import diagnosis, ingest, marts, prices, quality, repair

JOBS = [
    marts.staged_trades, marts.staged_prices, marts.latest_price_per_coin, marts.trades_usd_value,
    marts.net_holdings, marts.portfolio_snapshot, marts.not_null_profile, marts.accepted_values_violations,
    marts.unpriced_trade_share, marts.approx_lag_quantiles, marts.approx_daily_active_users,
    quality.duplicate_groups, quality.duplicate_rows, quality.quantity_type_error, quality.volume_baseline,
    quality.volume_anomaly, quality.cross_batch_duplicates, quality.remove_duplicates,
    quality.verify_alias_mapping, quality.sample_bad_rows, quality.open_issues, quality.checks_for_date,
    quality.batch_incidents, quality.latest_check_status, quality.triage_batches, quality.recent_actions,
    quality.monitoring_kpis, quality.decision_counts, quality.status_by_check, quality.distinct_check_days,
    quality.daily_failures, quality.audit_trail, quality.alert_outbox,
    prices.parse_price_payloads, prices.hourly_price_completeness, prices.price_hour_gaps,
    ingest.read_trade_files, ingest.conform_trade_rows, ingest.trade_contract_violations,
    ingest.profile_source_files, ingest.daily_row_count, ingest.schema_drift, ingest.schema_diff,
    repair.parse_agent_replies, diagnosis.agent_diagnosis,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans a {node}"
    assert "EvalPython" not in plan, f"{job.__name__} runs Python per row"


def test_nearest_join_is_an_equi_join(spark):
    plan = _plan(marts.trades_usd_value(spark, data_dir("sf0.001")))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("job", [quality.recent_checks, quality.check_history])
def test_display_jobs_use_arrow_batches(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_samples_and_top_k_limit_before_the_shuffle(spark):
    root = data_dir("sf0.001")
    samples = _plan(quality.sample_bad_rows(spark, root))
    assert "WindowGroupLimit" in samples and "Partial" in samples
    assert "TakeOrderedAndProject" in _plan(quality.recent_actions(spark, root))


def test_latest_prices_are_found_without_sorting(spark):
    for job in (marts.latest_price_per_coin, marts.trades_usd_value):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "HashAggregate" in plan and "max_by" in plan
        # The candidates of a time bucket are gathered into arrays; that is the only other aggregate.
        assert "SortAggregate" not in plan, job.__name__
    assert "SortAggregate" not in _plan(marts.staged_prices(spark, data_dir("sf0.001")))


def test_constraints_do_not_multiply_rows(spark):
    assert "Expand" not in _plan(marts.run_constraints(spark, data_dir("sf0.001")))
