"""Audit jobs against plain Python over the small tables and over made-up loads."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

from tests.conftest import data_dir
from tradeloom.plans import audit, marts
from tradeloom.sources.tables import read_table


def test_profit_is_value_less_cost(spark):
    root = data_dir("odd")
    got = {(r["user_id"], r["coin"]): r for r in audit.unrealized_pnl(spark, root).collect()}
    unpriced, holdings = Counter(), set()
    for r in marts.trades_usd_value(spark, root).collect():
        holdings.add((r["user_id"], r["coin"]))
        unpriced[r["user_id"], r["coin"]] += r["price_usd"] is None and r["side"] in ("buy", "sell")
    assert set(got) == holdings
    for key, r in got.items():
        value, cost = r["position_value_usd"], r["net_cost_usd"]
        assert r["unrealized_pnl_usd"] == (None if value is None or cost is None else value - cost)
        assert r["unpriced_trades"] == unpriced[key]


def test_reload_history_numbers_the_loads_of_each_batch(spark):
    root = tempfile.mkdtemp(prefix="tradeloom-audit-")
    day = [dt.datetime(2024, 6, d) for d in range(1, 6)]
    # Made-up loads and log rows, one of them with text after its JSON and one with a count that is no integer.
    spark.createDataFrame(
        [("a", day[0]), ("a", day[0]), ("a", None), ("b", day[1]), (None, day[1])], "source_file string, ingested_at timestamp_ntz"
    ).write.parquet(f"{root}/raw_trades.parquet")
    log = [
        (1, "a", "daily_row_count", '{"rows_loaded": 7}', day[2]), (2, "a", "daily_row_count", '{"rows_loaded": 9}', day[3]),
        (3, "a", "daily_row_count", '{"rows_loaded": "9"}', day[4]), (4, "b", "daily_row_count", '{"rows_loaded": 1} x', day[0]),
        (5, "b", "schema_drift", '{"rows_loaded": 1}', day[0]), (6, "b", "daily_row_count", None, day[1]),
    ]
    spark.createDataFrame(
        log, "id bigint, source_file string, check_name string, details string, timestamp timestamp_ntz"
    ).write.parquet(f"{root}/check_results.parquet")
    assert {tuple(r) for r in audit.batch_reload_history(spark, root).collect()} == {
        ("a", "raw_trades", 1, None, 1, None), ("a", "raw_trades", 2, day[0], 2, 1), ("b", "raw_trades", 1, day[1], 1, None),
        ("a", "check_log", 1, day[2], 7, None), ("a", "check_log", 2, day[3], 9, 2), ("a", "check_log", 3, day[4], None, None),
        ("b", "check_log", 1, day[0], None, None), ("b", "check_log", 2, day[1], None, None),
    }


def test_every_open_issue_gets_five_items_or_all(spark):
    root = data_dir("odd")
    raw = [r.asDict() for r in read_table(spark, root, "raw_trades").collect()]
    sizes, keys, batches = defaultdict(Counter), Counter(), Counter()
    for r in raw:
        batch = r["source_file"]
        batches[batch] += 1
        keys[batch, r["user_id"], r["coin"], r["side"], r["quantity"], r["trade_time"]] += 1
        for column in ("side", "user_id"):
            sizes[f"null_{column}"][batch] += r[column] is None
        sizes["quantity_type_error"][batch] += r["quantity"] is None and r["raw_quantity"] is not None
    for key, n in keys.items():
        sizes["duplicate_rows"][key[0]] += n > 1
    want = {}
    for r in read_table(spark, root, "check_results").where("status IN ('fail', 'warning')").collect():
        batch, name = r["source_file"], r["check_name"]
        n = sizes[name][batch] if name in sizes else batches[batch]
        if batch is not None and name is not None and n:
            want[batch, name] = min(n, 5)
    got = [(r["source_file"], r["issue"], r["id"]) for r in audit.sample_issue_rows(spark, root).collect()]
    assert len(set(got)) == len(got) and Counter(g[:2] for g in got) == want


def test_stored_columns_against_the_registry(spark):
    root = tempfile.mkdtemp(prefix="tradeloom-audit-")
    spark.createDataFrame(
        [(1, "u", Decimal(1), "s", "n")], "id bigint, user_id string, quantity decimal(24,8), side string, note string"
    ).write.parquet(f"{root}/raw_trades.parquet")
    spark.createDataFrame([("BTC",)], "coin string").write.parquet(f"{root}/raw_prices.parquet")
    # Made-up registry rows.
    spark.createDataFrame(
        [("raw.trades", "user_id", "text"), ("raw.trades", "quantity", "numeric"), ("raw.trades", "side", "boolean"),
         ("raw.trades", "coin", "text"), ("raw.crypto_prices", "Coin", "text"), ("other", "x", "text")],
        "table_name string, column_name string, data_type string",
    ).write.parquet(f"{root}/expected_schemas.parquet")
    got = {(r["table_name"], r["column_name"]): r["kind"] for r in audit.stored_table_schema_diff(spark, root).collect()}
    assert got == {
        ("raw.trades", "user_id"): "match", ("raw.trades", "quantity"): "match", ("raw.trades", "side"): "type_mismatch",
        ("raw.trades", "coin"): "missing", ("raw.trades", "id"): "internal", ("raw.trades", "note"): "extra",
        ("raw.crypto_prices", "Coin"): "missing", ("raw.crypto_prices", "coin"): "extra",
    }
