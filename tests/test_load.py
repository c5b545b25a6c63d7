"""Batch replacement semantics of the trade-file load, on made-up landed files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tradeloom.plans import ingest
from tradeloom.schemas import RAW_TRADES
from tradeloom.sources.warehouse import Warehouse

T0 = dt.datetime(2024, 6, 1, 6, 0, 0)

# Made-up landed lines: a clean file, a header-only re-send, a file with a
# bad timestamp (rejected), and a file using the uid alias.
LINES = [
    ("landing/trades/2024-06-02/a.csv", 0, "user_id,coin,side,quantity,trade_time"),
    ("landing/trades/2024-06-02/a.csv", 1, "u1,BTC,buy,1.5,2024-06-02 10:00:00"),
    ("landing/trades/2024-06-02/a.csv", 2, "u1,BTC,buy,1.5,2024-06-02 10:00:00"),
    ("landing/trades/2024-06-02/b.csv", 0, "user_id,coin,side,quantity,trade_time\r"),
    ("landing/trades/2024-06-02/c.csv", 0, "user_id,coin,side,quantity,trade_time"),
    ("landing/trades/2024-06-02/c.csv", 1, "u3,ETH,sell,2,not-a-time"),
    ("landing/trades/2024-06-02/d.csv", 0, "uid,coin,quantity,trade_time"),
    ("landing/trades/2024-06-02/d.csv", 1, "u4,SOL,0.05 SOL,2024-06-02 11:00:00.5"),
]

RAW = [
    (10, "u0", "BTC", "buy", "1", "1", dt.datetime(2024, 6, 1, 9), "old.csv", T0),
    (11, "u0", "BTC", "buy", "2", "2", dt.datetime(2024, 6, 1, 9), "b.csv", T0),
    (12, "u0", "ETH", "sell", "3", "3", dt.datetime(2024, 6, 1, 9), "c.csv", T0),
    (13, "u0", "ETH", "sell", "4", "4", dt.datetime(2024, 6, 1, 9), "a.csv", T0),
]


@pytest.fixture()
def snapshot(spark):
    root = tempfile.mkdtemp(prefix="tradeloom-load-")
    spark.createDataFrame(LINES, "path string, line_no bigint, line string").write.parquet(f"{root}/trade_lines.parquet")
    raw = spark.createDataFrame(
        RAW,
        "id bigint, user_id string, coin string, side string, quantity string, raw_quantity string,"
        " trade_time timestamp_ntz, source_file string, ingested_at timestamp_ntz",
    ).withColumn("quantity", F.col("quantity").cast("decimal(24,8)"))
    raw.select(*RAW_TRADES.fieldNames()).write.parquet(f"{root}/raw_trades.parquet")
    return root


def _load(spark, snapshot, wh=None):
    wh = wh or Warehouse(spark, tempfile.mkdtemp(prefix="tradeloom-wh-"), snapshot=snapshot)
    lines = spark.read.parquet(f"{snapshot}/trade_lines.parquet")
    return wh, ingest.load_landed(wh, lines)


def test_replacement_rules(spark, snapshot):
    _, result = _load(spark, snapshot)
    raw = {r["source_file"]: [] for r in result.raw.select("source_file").collect()}
    for r in result.raw.collect():
        raw[r["source_file"]].append(r)
    assert [r["id"] for r in raw["old.csv"]] == [10]  # untouched batch keeps its id
    assert "b.csv" not in raw  # header-only re-send empties the batch
    assert [r["id"] for r in raw["c.csv"]] == [12]  # rejected batch keeps earlier rows
    assert sorted(r["quantity"] for r in raw["a.csv"]) == [1.5, 1.5]  # repeated lines are all kept
    assert all(r["id"] > 13 for r in raw["a.csv"])
    d = raw["d.csv"][0]
    assert d["user_id"] == "u4" and d["quantity"] is None and d["raw_quantity"] == "0.05 SOL" and d["side"] is None
    assert d["trade_time"] == dt.datetime(2024, 6, 2, 11, 0, 0, 500000)
    grades = {r["source_file"]: r for r in result.grades.collect()}
    assert grades["c.csv"]["reasons"] == ["bad_trade_time"] and not grades["c.csv"]["accepted"]
    assert grades["b.csv"]["accepted"] and grades["b.csv"]["data_rows"] == 0


def test_rerun_changes_nothing_but_ids(spark, snapshot):
    wh, first = _load(spark, snapshot)
    before = sorted(rows_of(first.raw.drop("id", "ingested_at")))
    top = first.raw.agg(F.max("id")).first()[0]
    _, second = _load(spark, snapshot, wh)
    after = second.raw
    assert sorted(rows_of(after.drop("id", "ingested_at"))) == before
    new_ids = [r["id"] for r in after.where(F.col("source_file").isin("a.csv", "d.csv")).collect()]
    assert len(new_ids) == len(set(new_ids)) and min(new_ids) > top
