"""First-in-first-out matching against a queue that is worked off trade by trade."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeloom.operators.gains import realized_gains
from tradeloom.plans import marts

VALUED = "trade_id bigint, user_id string, coin string, side string, quantity decimal(24,8), trade_time timestamp_ntz, price_usd decimal(24,8)"


def by_queue(trades: list[tuple]) -> Counter:
    """Every match as (buy_id, sell_id, quantity, closed_at, gain)."""
    waiting, found = defaultdict(deque), Counter()
    for trade_id, user, coin, side, quantity, at, price in sorted(trades, key=lambda t: (t[5], t[0])):
        if side not in ("buy", "sell"):
            continue
        others = waiting[user, coin, "sell" if side == "buy" else "buy"]
        while quantity and others:
            other = others[0]
            shared = min(quantity, other[1])
            buy, sell = ((trade_id, price), (other[0], other[2]))[:: 1 if side == "buy" else -1]
            gain = None if buy[1] is None or sell[1] is None else shared * (sell[1] - buy[1])
            found[buy[0], sell[0], shared, max(at, other[3]), gain] += 1
            quantity, other[1] = quantity - shared, other[1] - shared
            if not other[1]:
                others.popleft()
        if quantity:
            waiting[user, coin, side].append([trade_id, quantity, price, at])
    return found


def made_up_trades(n: int) -> list[tuple]:
    rng, start = random.Random(n), dt.datetime(2024, 6, 1)
    quantity = lambda: Decimal(rng.choice(["0.00000001", "1", "1", "2.5", "3", "0.3", "1000"]))
    return [
        (i, rng.choice("aab"), rng.choice(["BTC", "SOL"]), rng.choice(["buy", "buy", "sell", "sell", "transfer", None]), quantity(),
         start + dt.timedelta(minutes=rng.randrange(300)), rng.choice([None, Decimal("10.12345678"), Decimal(7)]))
        for i in range(n)
    ]


@pytest.mark.parametrize("section", [1, 7, 100_000])
def test_matches_equal_a_queue(spark, section):
    trades = made_up_trades(400)
    found = realized_gains(spark.createDataFrame(trades, VALUED), section).collect()
    assert Counter((r.buy_id, r.sell_id, r.quantity, r.closed_at, r.gain_usd) for r in found) == by_queue(trades)


def test_a_user_with_many_trades_is_dealt_over_tasks(spark):
    trades = [(i, "a", "BTC", "buy" if i % 2 else "sell", Decimal(1), dt.datetime(2024, 6, 1) + dt.timedelta(minutes=i), None) for i in range(400)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = realized_gains(spark.createDataFrame(trades, VALUED), 20)
        assert found.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(setting, before)


def test_repeated_trades_each_count_in_every_section(spark):
    at = dt.datetime(2024, 6, 1)
    trades = [*[(1, "a", "BTC", "buy", Decimal(1), at, None)] * 4, (2, "a", "BTC", "sell", Decimal(4), at, None)]
    found = realized_gains(spark.createDataFrame(trades, VALUED), 1).collect()
    assert [(r.buy_id, r.sell_id, r.quantity) for r in found] == [(1, 2, 4)]


def test_users_who_only_buy_have_no_gains(spark):
    trades = [(1, "a", "BTC", "buy", Decimal(1), dt.datetime(2024, 6, 1), None)]
    assert realized_gains(spark.createDataFrame(trades, VALUED)).count() == 0


def test_gains_of_stored_trades(spark):
    root = data_dir("sf0.001")
    trades = [tuple(r) for r in marts.trades_usd_value(spark, root).select(*(c.split()[0] for c in VALUED.split(", "))).collect()]
    found = marts.realized_gains(spark, root).collect()
    assert Counter((r.buy_id, r.sell_id, r.quantity, r.closed_at, r.gain_usd) for r in found) == by_queue(trades)
