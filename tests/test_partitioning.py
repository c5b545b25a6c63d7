"""Results do not depend on how the input is split into tasks."""

from __future__ import annotations

import pytest

from tests.compare import rows_of
from tests.conftest import data_dir
from tradeloom.operators import incidents, staging


def _both(spark, name):
    df = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
    return df, df.repartition(7)


@pytest.mark.parametrize("operator", [incidents.triage, incidents.latest_check_status, incidents.open_issues])
def test_check_log_operators(spark, operator):
    one, many = _both(spark, "check_results")
    assert sorted(rows_of(operator(one)), key=repr) == sorted(rows_of(operator(many)), key=repr)


def test_staged_prices(spark):
    one, many = _both(spark, "raw_prices")
    assert sorted(rows_of(staging.staged_prices(one)), key=repr) == sorted(rows_of(staging.staged_prices(many)), key=repr)
