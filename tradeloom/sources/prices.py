"""Landed price polls: parse the JSON bodies into (coin, price) rows.

A body is ``{provider_id: {"usd": number}, ...}``.  Bodies are parsed once into
Spark's VARIANT type, the top-level object is exploded into (provider, value)
pairs, and the pairs meet the provider-to-symbol table in an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.json_text import parse_whole_json

# VARIANT type names of JSON numbers; a number written as a string is not one.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
HOURLY_SOURCE = "hourly_poll"


def _usd(value: Column) -> Column:
    return F.variant_get(value, "$.usd", "variant")


def payload_prices(payloads: DataFrame, coin_ids: DataFrame) -> DataFrame:
    """Valid prices of every poll: one row per fetch and known provider.

    A price is valid when the body is a JSON object, the provider is a
    top-level key (exact match), and its value has a ``usd`` member that is a
    JSON number above 0.  The price keeps 8 places, rounded half up.
    """
    parsed = payloads.select(
        *[c for c in payloads.columns if c != "payload"],
        F.explode(F.try_variant_get(parse_whole_json(F.col("payload")), "$", "map<string,variant>")).alias("_provider", "_value"),
    )
    usd = _usd(F.col("_value"))
    priced = parsed.where(
        F.schema_of_variant(usd).rlike(_NUMERIC_VARIANT) & (F.try_variant_get(usd, "$", "double") > 0)
    ).withColumn("price_usd", F.try_variant_get(usd, "$", "string").try_cast("decimal(24,8)"))
    ids = coin_ids.select(F.col("provider_id").alias("_provider"), F.col("symbol").alias("coin"))
    return priced.join(ids, "_provider").withColumnRenamed("_provider", "provider_id").drop("_value")


def parse_price_payloads(payloads: DataFrame, coin_ids: DataFrame) -> DataFrame:
    """(fetch_id, coin, price_usd) for every valid price of every poll."""
    return payload_prices(payloads.select("fetch_id", "payload"), coin_ids).select("fetch_id", "coin", "price_usd")


def completeness(payloads: DataFrame, coin_ids: DataFrame, expected: int) -> DataFrame:
    """Per poll: valid prices delivered against ``expected``; pass only at equality."""
    counts = parse_price_payloads(payloads, coin_ids).groupBy("fetch_id").agg(F.count("*").alias("_n"))
    n = F.coalesce("_n", F.lit(0)).cast("int")
    return payloads.select("fetch_id", "logical_time").join(counts, "fetch_id", "left").select(
        "fetch_id",
        F.col("logical_time").alias("fetched_at"),
        n.alias("rows_loaded"),
        F.lit(expected).cast("int").alias("expected"),
        F.when(n == expected, "pass").when(n > 0, "warning").otherwise("fail").alias("status"),
    )


def raw_price_rows(payloads: DataFrame, coin_ids: DataFrame, first_id: int) -> DataFrame:
    """Raw price rows of every poll, stamped with the poll's logical time.

    Ids are ``first_id`` plus a slot per (fetch, coin): unique without any
    global ordering, because fetch ids are unique and each coin has a fixed
    position in the provider table.
    """
    slots = coin_ids.select("provider_id", (F.dense_rank().over(_by_provider()) - 1).alias("_slot"))
    n = F.lit(coin_ids.count())
    base = payloads.agg(F.min("fetch_id")).first()[0] or 0
    prices = payload_prices(payloads.select("fetch_id", "logical_time", "payload"), coin_ids).join(slots, "provider_id")
    return prices.select(
        "fetch_id",
        (F.lit(first_id) + (F.col("fetch_id") - F.lit(base)) * n + F.col("_slot")).cast("bigint").alias("id"),
        "coin",
        "price_usd",
        F.col("logical_time").alias("fetched_at"),
        F.lit(HOURLY_SOURCE).alias("source"),
    )


def _by_provider():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0)).orderBy("provider_id")


PARSE_PRICE_PAYLOADS_SQL = """
WITH p AS (SELECT fetch_id, payload FROM price_payloads
           WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
v AS (SELECT p.fetch_id, c.symbol AS coin, '$."' || c.provider_id || '".usd' AS usd_path, p.payload
      FROM p JOIN coin_ids c ON json_exists(p.payload::JSON, '$."' || c.provider_id || '"'))
SELECT fetch_id, coin, CAST(json_extract_string(payload, usd_path) AS DECIMAL(24,8)) AS price_usd FROM v
WHERE json_type(payload::JSON, usd_path) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
  AND CAST(json_extract_string(payload, usd_path) AS DOUBLE) > 0
"""

HOURLY_PRICE_COMPLETENESS_SQL = f"""
WITH v AS ({PARSE_PRICE_PAYLOADS_SQL}), n AS (SELECT count(*) AS k FROM coin_ids)
SELECT p.fetch_id, p.logical_time AS fetched_at, count(v.coin)::INTEGER AS rows_loaded, n.k::INTEGER AS expected,
       CASE WHEN count(v.coin) = n.k THEN 'pass' WHEN count(v.coin) > 0 THEN 'warning' ELSE 'fail' END AS status
FROM price_payloads p LEFT JOIN v USING (fetch_id), n
GROUP BY p.fetch_id, p.logical_time, n.k
"""
