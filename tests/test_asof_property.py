"""The nearest-in-time join equals a brute-force search, whatever the input."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradeloom.operators.asof import nearest_join

BASE = dt.datetime(2024, 3, 1)
TOL = 900  # seconds
# Offsets on a coarse grid make exact ties and exact boundary distances common.
offsets = st.integers(min_value=0, max_value=4 * 3600).map(lambda s: s - s % 150)
coins = st.sampled_from(["BTC", "ETH", None])
trades = st.lists(st.tuples(coins, offsets), min_size=0, max_size=25)
prices = st.lists(st.tuples(coins, offsets, st.integers(min_value=1, max_value=9)), min_size=0, max_size=25)


def brute_force(trade_rows, price_rows):
    out = []
    for coin, t in trade_rows:
        best = None
        for pcoin, pt, value in price_rows:
            if coin is None or pcoin != coin or abs(pt - t) > TOL:
                continue
            key = (abs(pt - t), pt, value)
            best = key if best is None or key < best else best
        out.append((coin, t, None if best is None else best[2], None if best is None else best[0]))
    return sorted(out, key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trade_rows=trades, price_rows=prices)
def test_nearest_join_matches_brute_force(spark, trade_rows, price_rows):
    left = spark.createDataFrame(
        [(c, BASE + dt.timedelta(seconds=t)) for c, t in trade_rows], "coin string, trade_time timestamp_ntz"
    )
    right = spark.createDataFrame(
        [(c, BASE + dt.timedelta(seconds=t), v) for c, t, v in price_rows],
        "coin string, fetched_at timestamp_ntz, price int",
    )
    got = nearest_join(left.repartition(3), right, ["coin"], "trade_time", "fetched_at", TOL, ["price"]).collect()
    have = sorted(
        [
            (r["coin"], int((r["trade_time"] - BASE).total_seconds()), r["price"],
             None if r["_distance_us"] is None else r["_distance_us"] // 1_000_000)
            for r in got
        ],
        key=repr,
    )
    assert have == brute_force(trade_rows, price_rows)


def test_a_busy_time_bucket_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        left = spark.range(0, 40_000, 1, 8).selectExpr(
            "if(id % 50 = 0, 'ETH', 'BTC') as coin",
            "timestamp_ntz'2024-03-01 01:00:00' + make_dt_interval(0, 0, 0, id % 60) as trade_time",
            "sha2(string(id), 256) as note",
        )
        right = spark.createDataFrame(
            [(coin, BASE + dt.timedelta(hours=h), 5) for coin in ("BTC", "ETH") for h in range(3)], "coin string, fetched_at timestamp_ntz, price int"
        )
        joined = nearest_join(left, right, ["coin"], "trade_time", "fetched_at", TOL, ["price"])
        assert [r["price"] for r in joined.collect()] == [5] * 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
