"""Streams equal their batch counterparts, also when restarted from a checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from tradeloom.plans import ingest, marts, quality
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming import hourly_prices, trade_files, trade_values


def _split_table(spark, src_root: str, name: str, parts: int, order: str) -> str:
    """Copy a table into a folder of several files landed one after another in ``order``.

    A file stream takes files in landing order, so each file is written (and
    timestamped) after the previous one.
    """
    import time

    root = tempfile.mkdtemp(prefix="tradeloom-stream-src-")
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(order) > lo)
        if hi is not None:
            part = part.where(F.col(order) <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        time.sleep(1.1)
    for other in ("coin_ids", "raw_prices", "expected_files", "raw_trades", "check_results"):
        if other != name and os.path.exists(f"{src_root}/{other}.parquet"):
            spark.read.parquet(f"{src_root}/{other}.parquet").write.parquet(f"{root}/{other}.parquet")
    return root


def test_hourly_price_stream_matches_rule(spark):
    src = _split_table(spark, data_dir("sf0.01"), "price_payloads", 3, "fetch_id")
    got = hourly_prices.stream_hourly_prices(spark, src)
    from tradeloom.functions.time import hour_start
    from tradeloom.sources.prices import payload_prices

    polls = spark.read.parquet(f"{src}/price_payloads.parquet")
    prices = payload_prices(polls.select("fetch_id", "logical_time", "received_at", "payload"),
                            spark.read.parquet(f"{src}/coin_ids.parquet"))
    want = prices.groupBy("coin", hour_start("logical_time").alias("hour_start")).agg(
        F.max_by(F.struct("price_usd", "fetch_id"), F.struct("logical_time", "received_at", "fetch_id")).alias("p")
    ).select("coin", "hour_start", "p.price_usd", "p.fetch_id")
    assert sorted(rows_of(got.select("coin", "hour_start", "price_usd", "fetch_id"))) == sorted(rows_of(want))


def test_trade_value_stream_matches_batch(spark):
    src = _split_table(spark, data_dir("sf0.01"), "raw_trades", 3, "id")
    got = trade_values.stream_trade_values(spark, src)
    want = marts.trades_usd_value(spark, src)
    assert sorted(rows_of(got.select(*want.columns))) == sorted(rows_of(want))


def _assert_logged_once(spark, root: str, out: str) -> None:
    """The stream added five results per arrived file to the check log, with ids of their own."""
    log = Warehouse(spark, f"{out}/warehouse", snapshot=root).table("check_results")
    earlier = spark.read.parquet(f"{root}/check_results.parquet")
    added = log.where(F.col("id") > earlier.agg(F.max("id")).first()[0])
    arrived = spark.read.parquet(f"{root}/expected_files.parquet").join(
        spark.read.parquet(f"{root}/trade_lines.parquet").select("path").distinct(), "path", "left_semi"
    )
    per_batch = {r["source_file"]: (r["n"], r["checks"]) for r in added.groupBy("source_file").agg(
        F.count("*").alias("n"), F.count_distinct("check_name").alias("checks")).collect()}
    assert per_batch == {r["file_name"]: (5, 5) for r in arrived.collect()}
    assert log.count() == earlier.count() + 5 * len(per_batch) and log.select("id").distinct().count() == log.count()


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_trade_file_stream_matches_batch_load(spark, scale):
    root = data_dir(scale)
    out = tempfile.mkdtemp(prefix="tradeloom-stream-out-")
    got = trade_files.stream_trade_files(spark, root, out)
    again = trade_files.stream_trade_files(spark, root, out)
    want = ingest.load_trade_files(spark, root)
    cols = [c for c in want.columns if c != "id"]
    assert sorted(rows_of(again.select(*cols))) == sorted(rows_of(want.select(*cols)))
    assert again.count() == got.count()
    _assert_logged_once(spark, root, out)


def test_trade_file_stream_resumes_with_new_files(spark):
    """Half of the files land, the stream runs; the rest land, it restarts: all load once."""
    import time

    root = data_dir("sf0.01")
    lines = spark.read.parquet(f"{root}/trade_lines.parquet")
    src = tempfile.mkdtemp(prefix="tradeloom-stream-src-")
    for name in ("raw_trades", "expected_files", "check_results"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    paths = sorted(r["path"] for r in lines.select("path").distinct().collect())
    first, second = paths[: len(paths) // 2], paths[len(paths) // 2:]
    lines.where(F.col("path").isin(first)).coalesce(1).write.parquet(f"{src}/trade_lines.parquet")
    out = tempfile.mkdtemp(prefix="tradeloom-stream-out-")
    trade_files.stream_trade_files(spark, src, out)
    time.sleep(1.1)
    lines.where(F.col("path").isin(second)).coalesce(1).write.mode("append").parquet(f"{src}/trade_lines.parquet")
    got = trade_files.stream_trade_files(spark, src, out)

    want = ingest.load_trade_files(spark, root)
    cols = [c for c in want.columns if c not in ("id",)]
    assert sorted(rows_of(got.select(*cols))) == sorted(rows_of(want.select(*cols)))
    ids = [r["id"] for r in got.select("id").collect()]
    top = spark.read.parquet(f"{root}/raw_trades.parquet").agg(F.max("id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > top
    _assert_logged_once(spark, root, out)


def test_trade_file_stream_ignores_a_path_that_reappears(spark):
    """A path landed again with changed content is not reprocessed."""
    import time

    src = tempfile.mkdtemp(prefix="tradeloom-stream-src-")
    out = tempfile.mkdtemp(prefix="tradeloom-stream-out-")
    root = data_dir("sf0.01")
    for name in ("raw_trades", "expected_files", "check_results"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    schema = "path string, line_no bigint, line string"
    # Made-up landed files: a.csv first, then a changed a.csv together with b.csv.
    first = [("x/a.csv", 0, "user_id,coin,side,quantity,trade_time"), ("x/a.csv", 1, "u1,BTC,buy,1,2024-06-02 10:00:00")]
    second = [
        ("x/a.csv", 0, "user_id,coin,side,quantity,trade_time"), ("x/a.csv", 1, "u9,ETH,sell,7,2024-06-02 11:00:00"),
        ("x/b.csv", 0, "user_id,coin,side,quantity,trade_time"), ("x/b.csv", 1, "u2,SOL,buy,3,2024-06-02 12:00:00"),
    ]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{src}/trade_lines.parquet")
    trade_files.stream_trade_files(spark, src, out)
    time.sleep(1.1)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{src}/trade_lines.parquet")
    got = {(r["source_file"], r["user_id"]) for r in trade_files.stream_trade_files(spark, src, out).collect()}
    assert got == {("a.csv", "u1"), ("b.csv", "u2")}


RESULT = "id bigint, table_name string, check_name string, status string, details string, timestamp timestamp_ntz, source_file string"


def _results(spark, first_id: int, statuses: str):
    """Made-up results of one check on one day, one per letter: f for fail, p for pass."""
    import datetime as dt

    rows = [(first_id + i, "raw.trades", "rows", {"f": "fail", "p": "pass"}[s], None, dt.datetime(2024, 6, 1), "a.csv") for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, RESULT)


def test_trade_values_follow_replaced_batches(spark):
    root, out = (tempfile.mkdtemp(prefix="tradeloom-stream-") for _ in range(2))
    for name in ("raw_trades", "raw_prices", "trade_lines"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    trade_values.stream_trade_values(spark, root, out)
    wh = Warehouse(spark, root)
    ingest.load_landed(wh, wh.table("trade_lines"))
    quality.remove_duplicates(spark, root, wh)
    got, want = trade_values.stream_trade_values(spark, root, out), marts.trades_usd_value(spark, root)
    assert sorted(rows_of(got.select(*want.columns)), key=repr) == sorted(rows_of(want), key=repr)


def test_a_replayed_micro_batch_writes_nothing_twice(spark, monkeypatch):
    """The stream dies after its writes, before its checkpoint; the restart repeats the micro-batch."""
    root, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="tradeloom-stream-out-")
    append = ingest.append_check_log

    def append_and_die(*args, **kwargs):
        append(*args, **kwargs)
        raise RuntimeError("lost")

    monkeypatch.setattr(ingest, "append_check_log", append_and_die)
    with pytest.raises(Exception, match="lost"):
        trade_files.stream_trade_files(spark, root, out)
    monkeypatch.setattr(ingest, "append_check_log", append)
    got, want = trade_files.stream_trade_files(spark, root, out), ingest.load_trade_files(spark, root)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want), key=repr)
    _assert_logged_once(spark, root, out)
