"""Price poll parsing and completeness against a plain-Python reading of the bodies."""

from __future__ import annotations

import decimal
import json

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tradeloom.plans import prices


def python_prices(root: str) -> set[tuple]:
    ids = {r["provider_id"]: r["symbol"] for r in pq.read_table(f"{root}/coin_ids.parquet").to_pylist()}
    out = set()
    for row in pq.read_table(f"{root}/price_payloads.parquet").to_pylist():
        try:
            body = json.loads(row["payload"], parse_float=decimal.Decimal) if row["payload"] is not None else None
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        for provider, symbol in ids.items():
            value = body.get(provider)
            if not isinstance(value, dict) or "usd" not in value:
                continue
            usd = value["usd"]
            if isinstance(usd, bool) or not isinstance(usd, (int, decimal.Decimal)) or usd <= 0:
                continue
            price = decimal.Decimal(usd).quantize(decimal.Decimal("0.00000001"), rounding=decimal.ROUND_HALF_UP)
            out.add((row["fetch_id"], symbol, price))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python(spark, scale):
    root = data_dir(scale)
    got = {(r["fetch_id"], r["coin"], r["price_usd"]) for r in prices.parse_price_payloads(spark, root).collect()}
    assert got == python_prices(root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_completeness_grades(spark, scale):
    root = data_dir(scale)
    per_fetch: dict[int, int] = {}
    for fetch_id, _, _ in python_prices(root):
        per_fetch[fetch_id] = per_fetch.get(fetch_id, 0) + 1
    n_coins = pq.read_table(f"{root}/coin_ids.parquet").num_rows
    for r in prices.hourly_price_completeness(spark, root).collect():
        n = per_fetch.get(r["fetch_id"], 0)
        assert r["rows_loaded"] == n and r["expected"] == n_coins
        assert r["status"] == ("pass" if n == n_coins else "warning" if n > 0 else "fail")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_polls_against_duckdb(spark, duck, scale):
    from tests.compare import assert_same_rows
    from tradeloom.sources.prices import HOURLY_PRICE_COMPLETENESS_SQL, PARSE_PRICE_PAYLOADS_SQL

    root = data_dir(scale)
    con = duck(root)
    assert_same_rows(prices.parse_price_payloads(spark, root), con, PARSE_PRICE_PAYLOADS_SQL)
    assert_same_rows(prices.hourly_price_completeness(spark, root), con, HOURLY_PRICE_COMPLETENESS_SQL)
