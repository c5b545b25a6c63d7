"""The five load checks per expected file against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import landed
from tests.conftest import data_dir
from tradeloom.plans import ingest

EXPECTED_NAMES = {"user_id", "coin", "side", "quantity", "trade_time"}


def python_checks(root: str) -> dict[str, dict]:
    as_of = ingest.INGEST_AS_OF
    grades = landed.grades(root)
    accepted = {name for name, g in grades.items() if g["bad_rows"] == 0}
    stored: dict[str, list[dict]] = {}
    for r in landed.conformed_rows(root):
        if r["source_file"] in accepted:
            stored.setdefault(r["source_file"], []).append(r)
    headers = {
        path.rsplit("/", 1)[-1]: set(landed.strip_cr(lines[0]).split(",")) if 0 in lines else None
        for path, lines in landed.files(root).items()
    }
    since = as_of - dt.timedelta(days=7)
    recent = Counter()
    for r in pq.read_table(f"{root}/raw_trades.parquet").to_pylist():
        if r["source_file"] in accepted:
            continue
        if r["ingested_at"] is not None and r["ingested_at"] >= since:
            recent[r["source_file"]] += 1
    for name in accepted:
        if stored.get(name):
            recent[name] += len(stored[name])
    total_rows, total_batches = sum(recent.values()), len(recent)

    out = {}
    for e in pq.read_table(f"{root}/expected_files.parquet").to_pylist():
        name = e["file_name"]
        rows = stored.get(name, []) if name in accepted else []
        n = len(rows)
        keys = Counter(
            (r["user_id"], r["coin"], r["side"], r["quantity"], dt.datetime.fromisoformat(r["trade_time"]))
            for r in rows
        )
        groups = sum(1 for c in keys.values() if c > 1)
        bad = sum(1 for r in rows if r["quantity"] is None and r["raw_quantity"] is not None)
        header = headers.get(name)
        drift = "pass" if header == EXPECTED_NAMES else "fail"
        peers = total_batches - (1 if name in recent else 0)
        avg = (total_rows - recent.get(name, 0)) / peers if peers > 0 else None
        if avg is None or avg <= 0:
            volume = "pass"
        else:
            ratio = n / avg
            volume = "fail" if ratio < 0.2 else "warning" if ratio < 0.5 else "pass"
        statuses = {
            "daily_row_count": "pass" if n > 0 else "fail",
            "schema_drift": drift,
            "duplicate_rows": "fail" if groups / max(n, 1) > 0.05 else "warning" if groups else "pass",
            "quantity_type_error": "fail" if bad else "pass",
            "volume_anomaly": volume,
        }
        statuses["fails"] = sum(v == "fail" for v in statuses.values())
        statuses["warnings"] = sum(v == "warning" for v in list(statuses.values())[:5])
        out[name] = statuses
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_trade_batches_match_rules(spark, scale):
    root = data_dir(scale)
    want = python_checks(root)
    got = {r["source_file"]: r.asDict() for r in ingest.check_trade_batches(spark, root).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = {k: got[name][k] for k in w}
        assert g == w, (name, g, w)


def test_check_log_details_keep_nulls(spark):
    root = data_dir("sf0.01")
    rows = ingest.trade_check_log(spark, root).collect()
    assert len(rows) == 5 * pq.read_table(f"{root}/expected_files.parquet").num_rows
    for r in rows:
        details = json.loads(r["details"])
        if r["check_name"] == "volume_anomaly" and "note" in details:
            assert details["7day_avg"] is None and details["note"] == "insufficient history"
        if r["check_name"] == "schema_drift":
            assert details["missing_columns"] == sorted(set(details["missing_columns"]))
