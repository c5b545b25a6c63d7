"""What jobs leave in the warehouse: whole changes only, and every table they promise to write."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_load import LINES, snapshot
from tradeloom.operators import checks
from tradeloom.plans import daily, ingest, prices, quality, repair
from tradeloom.sources.tables import changes_path, read_commits, read_table
from tradeloom.sources.warehouse import Warehouse


def _warehouse(spark, root: str) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="tradeloom-wh-"), snapshot=root)


def test_a_load_that_died_before_its_commit_changes_nothing(spark, snapshot):
    wh = _warehouse(spark, snapshot)
    before = wh.table("raw_trades")
    died = changes_path(wh.root, "raw_trades")
    before.write.parquet(f"{died}/rows/change=cdead")
    before.select("source_file").distinct().write.parquet(f"{died}/replaced/change=cdead")
    restarted = Warehouse(spark, wh.root, snapshot=snapshot)
    assert sorted(r["id"] for r in restarted.table("raw_trades").collect()) == [10, 11, 12, 13]
    ingest.load_landed(restarted, spark.createDataFrame(LINES, "path string, line_no bigint, line string"))
    stored = Warehouse(spark, wh.root, snapshot=snapshot).table("raw_trades").groupBy("source_file").count()
    assert {r[0]: r[1] for r in stored.collect()} == {"old.csv": 1, "c.csv": 1, "a.csv": 2, "d.csv": 1}


def test_a_load_writes_its_own_batches_only(spark, snapshot):
    wh = _warehouse(spark, snapshot)
    ingest.load_landed(wh, read_table(spark, snapshot, "trade_lines"))
    written = spark.read.parquet(f"{changes_path(wh.root, 'raw_trades')}/rows")
    assert {r["source_file"] for r in written.collect()} == {"a.csv", "d.csv"}


def test_removed_duplicates_stay_removed(spark):
    wh = _warehouse(spark, data_dir("odd"))
    rows = wh.table("raw_trades").count()
    removed = quality.remove_duplicates(spark, data_dir("odd"), wh).agg(F.sum("removed")).first()[0]
    assert removed > 0 and wh.table("raw_trades").count() == rows - removed
    assert quality.remove_duplicates(spark, data_dir("odd"), wh).where("removed > 0").count() == 0


def test_merged_changes_leave_nothing_to_apply(spark, snapshot):
    wh = _warehouse(spark, snapshot)
    ingest.load_landed(wh, read_table(spark, snapshot, "trade_lines"))
    rows = lambda table: sorted(tuple(r) for r in table.collect())
    before = rows(wh.table("raw_trades"))
    merged = wh.merge_changes("raw_trades")
    assert rows(merged) == before == rows(Warehouse(spark, wh.root, snapshot=snapshot).table("raw_trades"))
    assert "Join" not in merged._jdf.queryExecution().toString()
    wh.merge_changes("raw_trades")
    assert len(read_commits(spark, wh.root, "raw_trades")) == 2
    wh.replace_batches("raw_trades", merged.limit(0), merged.select("source_file").where("source_file = 'a.csv'"))
    assert rows(wh.table("raw_trades")) == [row for row in before if "a.csv" not in row]


def test_jobs_append_to_their_logs(spark):
    root = data_dir("odd")
    wh = _warehouse(spark, root)
    logged = wh.table("check_results").count()
    polls = prices.hourly_price_completeness(spark, root, wh).count()
    log = wh.table("check_results")
    assert log.count() == logged + polls and log.select("id").distinct().count() == log.count()
    assert quality.alert_outbox(spark, root, wh).count() == wh.table("alert_outbox").count() > 0


def test_polled_prices_are_stored(spark):
    root = data_dir("sf0.001")
    wh = _warehouse(spark, root)
    earlier = wh.table("raw_prices")
    known = {r[0] for r in earlier.select("id").collect()}
    polled = prices.load_polls(wh, wh.table("price_payloads"), wh.table("coin_ids"))
    stored = Warehouse(spark, wh.root, snapshot=root).table("raw_prices").where(~F.col("id").isin(known)).collect()
    want = prices.parse_price_payloads(spark, root).collect()
    assert len(stored) == polled.count() == len(want) > 0 and len({r["id"] for r in stored}) == len(stored)
    assert sorted((r["coin"], r["price_usd"]) for r in stored) == sorted((r["coin"], r["price_usd"]) for r in want)
    assert {r["fetched_at"] for r in stored} <= {r[0] for r in wh.table("price_payloads").select("logical_time").collect()}


def test_registry_keeps_entries_it_has(spark):
    root = data_dir("sf0.001")
    wh = _warehouse(spark, root)
    before = {(r["table_name"], r["column_name"]): r for r in wh.table("expected_schemas").collect()}
    held = next(iter(before))
    ingest.register_schema(wh, [(*held, "other type", True), ("raw.trades", "new_column", "text", True)])
    after = {(r["table_name"], r["column_name"]): r for r in Warehouse(spark, wh.root, snapshot=root).table("expected_schemas").collect()}
    assert after.pop(("raw.trades", "new_column"))["data_type"] == "text" and after == before


def test_reply_decisions_are_recorded(spark):
    root = data_dir("sf0.001")
    wh = _warehouse(spark, root)
    logged, replies = wh.table("agent_actions").count(), wh.table("agent_replies").count()
    recorded = repair.record_reply_decisions(spark, root, wh).collect()
    log = wh.table("agent_actions").orderBy(F.desc("id")).limit(replies).collect()
    assert len(recorded) == replies and wh.table("agent_actions").count() == logged + replies == logged + wh.table("alert_outbox").count()
    listed = lambda rows: sorted(repr((r["source_file"], r["decision"], r["action_taken"], r["diagnosis"])) for r in rows)
    assert listed(log) == listed(recorded)


def test_rejected_batches_are_quarantined(spark, snapshot):
    wh = _warehouse(spark, snapshot)
    ingest.trade_contract_violations(spark, snapshot, wh)
    held = read_table(spark, wh.root, "quarantine").collect()
    assert [(r["source_file"], r["batch_reasons"]) for r in held] == [("c.csv", ["bad_trade_time"])]


def test_daily_runs_carry_their_own_time(spark):
    root = data_dir("sf0.001")
    wh = _warehouse(spark, root)
    first, second = dt.datetime(2024, 7, 1, 6), dt.datetime(2024, 7, 20, 6)
    for run_at in (first, second):
        report = daily.daily_etl_run(spark, root, run_at, wh)
        assert {r["run_at"] for r in report.select("run_at").collect()} == {run_at}
        loaded = wh.table("raw_trades").where(F.col("ingested_at") > dt.datetime(2024, 6, 30))
        assert {r[0] for r in loaded.select("ingested_at").distinct().collect()} == {run_at}
        marked = read_table(spark, f"{wh.root}/marts", "fct_user_portfolio_value")
        assert run_at in marked.first().asDict().values()
    logged = wh.table("check_results").where("check_name = 'volume_anomaly'").select("timestamp").distinct()
    assert {first, second} <= {r[0] for r in logged.collect()}


def test_volume_baseline_of_many_batches_loaded_at_once(spark):
    """Made-up loads: 2,000 batches at one moment, one exactly seven days later, one just beyond."""
    at = dt.datetime(2024, 6, 1, 12)
    loads = [(f"b{i}", i, at) for i in range(2000)] + [
        ("edge", 7, at + dt.timedelta(days=7)), ("beyond", 9, at + dt.timedelta(days=7, microseconds=1)),
        ("undated", 5, None), (None, 4, at),
    ]
    got = checks.volume_baseline(spark.createDataFrame(loads, "source_file string, rows bigint, load_time timestamp_ntz"))
    found = {r["source_file"]: (r["peers"], r["baseline"]) for r in got.collect()}
    total = sum(range(2000))
    assert len(found) == len(loads)
    assert found["b10"] == (1999, (total - 10) / 1999)
    assert found["edge"] == (2000, total / 2000)
    assert found["beyond"] == (1, 7.0)
    assert found["undated"] == found[None] == (0, None)
