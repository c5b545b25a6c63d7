"""Daily runs made up for later, and values proposed for approval, on made-up trades."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tradeloom.plans import proposals
from tradeloom.schemas import AGENT_ACTIONS, CHECK_RESULTS, RAW_PRICES, RAW_TRADES
from tradeloom.sources.tables import read_table
from tradeloom.sources.warehouse import Warehouse

HEADER = "user_id,coin,side,quantity,trade_time"
FIRST, SECOND = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
FILES = {
    (FIRST, "a1.csv"): [HEADER, "u,BTC,buy,1,2024-06-01 10:00:00", "u,BTC,buy,1,2024-06-01 10:00:00", "u,BTC,buy,2,2024-06-01 10:00:00", "v,BTC,buy,1,2024-06-01 10:00:00"],
    (FIRST, "b1.csv"): None,
    (SECOND, "a2.csv"): [HEADER, "u,ETH,sell,1,2024-06-02 10:00:00"],
    (SECOND, "b2.csv"): [HEADER, "u,ETH,sell,1,not a time"],
}


def _trade(id_, coin, quantity, raw_quantity, at, batch, loaded=dt.datetime(2024, 5, 1)):
    return id_, "u", coin, "buy", None if quantity is None else Decimal(quantity), raw_quantity, at, batch, loaded


@pytest.fixture()
def root(spark):
    folder = tempfile.mkdtemp(prefix="tradeloom-backfill-")
    at = dt.datetime(2024, 5, 1, 12)
    trades = [
        _trade(1, "BTC", 2, "2", at, "old.csv"), _trade(2, "BTC", 1, "1", at - dt.timedelta(hours=24), "old.csv"),
        _trade(3, "BTC", 1, "1", at + dt.timedelta(hours=24, microseconds=1), None), _trade(4, "SOL", 1, "1", at, None),
        *(_trade(10 + i, " btc ", None, text, at, "units.csv") for i, text in enumerate(["0.05 BTC", " 1e-3   btc", "-2", "1,5", "5 ETH", "BTC", "n/a", "", "1e30"])),
    ]
    prices = [(1, "BTC", Decimal(100), at, "poll"), (2, "BTC", Decimal(90), at - dt.timedelta(hours=2), "poll")]
    lines = [(f"in/{name}", n, line) for (_, name), text in FILES.items() if text for n, line in enumerate(text)]
    tables = {
        "raw_trades": (trades, RAW_TRADES), "raw_prices": (prices, RAW_PRICES), "check_results": ([], CHECK_RESULTS), "agent_actions": ([], AGENT_ACTIONS),
        "trade_lines": (lines, "path string, line_no bigint, line string"),
        "expected_files": ([(name, f"in/{name}", date) for date, name in FILES], "file_name string, path string, logical_date date"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _report(rows):
    return {r.source_file: (r.rows, r.duplicate_rows, r.volume_anomaly, r.baseline, r.decision, r.removed) for r in rows}


def test_proposed_prices(spark, root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tradeloom-wh-"), snapshot=root)
    found = {r.trade_id: (r.proposed_price_usd, r.proposed_value_usd, r.decision) for r in proposals.backfill_unpriced_trades(spark, root, wh).collect()}
    assert found == {2: (90, 90, "needs_approval"), 3: (None, None, "escalate"), 4: (None, None, "escalate")}
    audit = {(r["source_file"], r["decision"]): r["diagnosis"] for r in wh.table("agent_actions").collect()}
    assert audit == {("old.csv", "needs_approval"): "1 trades without a price", (None, "escalate"): "2 trades without a price"}


def test_proposed_quantities(spark, root):
    found = {r.raw_quantity: (r.proposed_quantity, r.decision) for r in proposals.recover_quantities(spark, root).collect()}
    numbers = {"0.05 BTC": Decimal("0.05"), " 1e-3   btc": Decimal("0.001"), "-2": Decimal(-2)}
    assert found == {text: (numbers.get(text), "needs_approval" if text in numbers else "escalate") for text in found} and len(found) == 9
