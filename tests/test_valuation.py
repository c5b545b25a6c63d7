"""Staging and valuation against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tradeloom.operators.staging import LATEST_PRICE_PER_COIN_SQL, STAGE_TRADES_SQL, STAGED_PRICES_SQL
from tradeloom.plans import marts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staging(spark, duck, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same_rows(marts.staged_trades(spark, root), con, STAGE_TRADES_SQL)
    assert_same_rows(marts.staged_prices(spark, root), con, STAGED_PRICES_SQL)
    assert_same_rows(marts.latest_price_per_coin(spark, root), con, LATEST_PRICE_PER_COIN_SQL)
