"""Half-even rounding of doubles equals Python's round, ties included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeloom.functions.numeric import round_half_even

ratios = st.tuples(st.integers(0, 100_000), st.integers(1, 100_000)).map(lambda ab: ab[0] / ab[1])
ties = st.integers(0, 10**7).map(lambda k: k / 20.0)  # values such as 0.15 and 414.15
cents = st.integers(0, 10**7).map(lambda k: k / 20000.0)  # ties at four places such as 0.00625


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(ratios, ties, cents, st.floats(-1e6, 1e6)), min_size=1, max_size=200))
def test_matches_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_half_even(F.col("x"), 1).alias("r1"), round_half_even(F.col("x"), 4).alias("r4")).collect()
    for r in rows:
        assert r["r1"] == round(r["x"], 1) and r["r4"] == round(r["x"], 4), r
