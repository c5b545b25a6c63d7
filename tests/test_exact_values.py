"""Large products, line ends and quote-heavy lines, with results worked out by hand or by exact decimals."""

from __future__ import annotations

from decimal import Decimal, getcontext

from pyspark.sql import functions as F

from tradeloom.functions.json_text import parse_whole_json
from tradeloom.functions.numeric import exact_product
from tradeloom.functions.text import csv_cells, lenient_decimal, strict_timestamp

getcontext().prec = 60


def test_products_are_exact_at_every_size(spark):
    pairs = [("12345678901.12345678", "1.23456789"), ("-9876543210987654.12345678", "3.00000007"), ("0.00000001", "0.00000001"), ("-5.5", "123456789012.5"),
             ("1234567890.12345678", "1234567890123.45678901"), ("-99999999999.99999999", "99999999999.99999999"), ("9999999999999999.00000001", "-999999.99999999"),
             ("-0.00000001", "9999999999999999.99999999")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(24,8), b decimal(24,8)")
    for row in df.select("a", "b", exact_product(F.col("a"), F.col("b")).alias("product")).collect():
        assert row["product"] == row["a"] * row["b"]


def test_products_too_large_for_the_column_are_null(spark):
    df = spark.createDataFrame([(Decimal("100000000000"), Decimal("99999999999.99999999")), (Decimal("100000000000"), Decimal("100000000000"))], "a decimal(34,8), b decimal(24,8)")
    assert [r[0] for r in df.select(exact_product(F.col("a"), F.col("b"))).collect()] == [Decimal("9999999999999999999000"), None]


def test_carriage_returns_are_not_part_of_values(spark):
    df = spark.createDataFrame([("5\r", "2024-06-01 10:00:00\r"), ("5", "2024-06-01 10:00:00"), (" 5 ", "x")], "q string, t string")
    found = df.select(lenient_decimal("q").isNotNull().alias("q"), strict_timestamp("t").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True), (True, False)]


def test_lines_with_many_quoted_cells(spark):
    line = ",".join('"a,b"' for _ in range(20_000))
    assert spark.createDataFrame([(line,)], "line string").select(csv_cells("line").alias("c")).first()["c"] == ["a,b"] * 20_000


def test_json_is_read_to_its_end(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1},2', "{", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_whole_json(F.col("t")).isNotNull()).collect()] == [True, True, *[False] * 6]
