"""Triage policy, fix messages and de-duplication on made-up check results and trades."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tradeloom.functions.json_text import reencode_details
from tradeloom.operators import incidents
from tradeloom.plans import quality
from tradeloom.sources.warehouse import Warehouse

TS = dt.datetime(2024, 6, 2, 7, 0, 0)
DRIFT_ALIAS = '{"missing_columns": ["user_id"], "unexpected_columns": ["uid"]}'
DRIFT_SIDE = '{"missing_columns": ["side"], "unexpected_columns": []}'

# Made-up check results for four batches on one day.
RESULTS = [
    (1, "raw.trades", "duplicate_rows", "warning", '{"duplicate_groups": 1}', TS, "dup.csv"),
    (2, "raw.trades", "schema_drift", "fail", DRIFT_ALIAS, TS, "alias.csv"),
    (3, "raw.trades", "duplicate_rows", "fail", "{}", TS, "alias.csv"),
    (4, "raw.trades", "schema_drift", "fail", DRIFT_SIDE, TS, "side.csv"),
    (5, "raw.trades", "schema_drift", "fail", None, TS, "nulldetails.csv"),
    (6, "raw.trades", "volume_anomaly", "fail", "{}", TS, "dup.csv"),
    (7, "raw.trades", "daily_row_count", "pass", "{}", TS, "clean.csv"),
    (8, "raw.trades", "schema_drift", "Fail", DRIFT_SIDE, TS, "clean.csv"),
]

# Made-up raw trades: alias.csv holds a row sent three times.
T = dt.datetime(2024, 6, 1, 10, 0, 0)
TRADES = [
    (1, "u1", "BTC", "buy", "1", T, "alias.csv"),
    (2, "u1", "BTC", "buy", "1", T, "alias.csv"),
    (3, "u1", "BTC", "buy", "1", T, "alias.csv"),
    (4, None, "ETH", None, None, T, "alias.csv"),
    (5, None, "ETH", None, None, T, "alias.csv"),
    (6, "u1", "BTC", "buy", "1", T, "other.csv"),
]


def _results(spark):
    return spark.createDataFrame(
        RESULTS,
        "id bigint, table_name string, check_name string, status string, details string,"
        " timestamp timestamp_ntz, source_file string",
    )


def _trades(spark):
    return spark.createDataFrame(
        TRADES, "id bigint, user_id string, coin string, side string, quantity string, trade_time timestamp_ntz, source_file string"
    ).withColumn("quantity", F.col("quantity").cast("decimal(24,8)"))


def test_triage_policy(spark):
    got = {r["source_file"]: (r["issues"], r["decision"]) for r in incidents.triage(_results(spark)).collect()}
    assert got["alias.csv"] == (["duplicate_rows", "schema_drift"], "auto_fix")
    assert got["side.csv"] == (["schema_drift"], "needs_approval")
    assert got["nulldetails.csv"] == (["schema_drift"], "needs_approval")
    assert got["dup.csv"] == (["duplicate_rows", "volume_anomaly"], "escalate")
    assert got["clean.csv"] == ([], "no_action")  # 'Fail' is not an open status


def test_details_reencoding():
    assert reencode_details('{"ratio": 0.1304, "duplicate_groups": 3}') == '{"ratio": 0.1304, "duplicate_groups": 3}'
    assert reencode_details('{"unexpected_columns":[],"missing_columns":["user_id"]}') == (
        '{"missing_columns": ["user_id"], "unexpected_columns": []}'
    )
    assert reencode_details('{"7day_avg": null, "today": 5, "note": "é"}') == '{"note": "\\u00e9", "today": 5, "7day_avg": null}'
    assert reencode_details(None) == "None"
    texts = ['["é","b", 1.50]', '"é"', "true", "null", "-1.0e3", "not json"]
    assert [reencode_details(t) for t in texts] == ['["\\u00e9", "b", 1.50]', '"\\u00e9"', "true", "null", "-1.0e3", "not json"]


def test_heal_until_stable_converges(spark):
    import os

    from pyspark.sql import functions as F

    from tradeloom.plans import repair as repair_jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    summary = repair_jobs.heal_until_stable(spark, root)
    rounds = sorted({r["round"] for r in summary.select("round").collect()})
    fixed_first = {
        r["source_file"] for r in summary.where((F.col("round") == 1) & (F.col("removed") > 0)).collect()
    }
    assert fixed_first, "the first round should remove duplicates"
    assert rounds == [1, 2]
    last = summary.where(F.col("round") == 2).collect()
    assert all(r["removed"] == 0 for r in last)
    for r in last:
        if r["source_file"] in fixed_first:
            assert "duplicate_rows" not in r["issues"]


def test_repair_run_writes_fixes_audit_and_alerts(spark):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from tradeloom.operators import checks
    from tradeloom.plans import repair as repair_jobs
    from tradeloom.sources.warehouse import Warehouse

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tradeloom-repair-"), snapshot=root)
    before_actions = wh.table("agent_actions").count()
    actions = repair_jobs.triage_and_fix(wh, wh.table("check_results"))
    n = actions.count()
    assert n > 0 and actions.where(F.col("decision") == "no_action").count() == 0
    assert wh.table("agent_actions").count() == before_actions + n
    assert wh.table("alert_outbox").count() == n
    fixed = [
        r["source_file"]
        for r in actions.where((F.col("decision") == "auto_fix") & F.col("action_taken").startswith("Removed")).collect()
    ]
    groups = checks.duplicate_groups(wh.table("raw_trades")).where(F.col("source_file").isin(fixed))
    assert fixed and groups.count() == 0
    ids = [r["id"] for r in wh.table("agent_actions").select("id").collect()]
    assert len(ids) == len(set(ids))


def test_samples_take_min_n_five_offenders(spark):
    import os
    from collections import Counter

    import pyarrow.parquet as pq

    from tradeloom.plans import quality

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = pq.read_table(f"{root}/raw_trades.parquet").to_pylist()
    by_id = {r["id"]: r for r in rows}
    offenders = Counter()
    groups = Counter((r["source_file"], r["user_id"], r["coin"], r["side"], r["quantity"], r["trade_time"]) for r in rows)
    for r in rows:
        if r["quantity"] is None and r["raw_quantity"] is not None:
            offenders[("null_quantity", r["source_file"])] += 1
        if r["side"] is None:
            offenders[("null_side", r["source_file"])] += 1
        if r["user_id"] is None:
            offenders[("null_user_id", r["source_file"])] += 1
    for key, n in groups.items():
        if n > 1:
            offenders[("duplicate", key[0])] += 1
    got = quality.sample_bad_rows(spark, root).collect()
    per = Counter((r["issue"], r["source_file"]) for r in got)
    assert per == Counter({k: min(n, 5) for k, n in offenders.items()})
    assert len({(r["issue"], r["id"]) for r in got}) == len(got)
    for r in got:
        src = by_id[r["id"]]
        assert (r["user_id"], r["coin"], r["side"], r["raw_quantity"]) == (
            src["user_id"], src["coin"], src["side"], src["raw_quantity"]
        )
        assert (r["cnt"] is None) == (r["issue"] != "duplicate")
