"""Staging views: cleaned trades and one price per coin and clock hour."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.time import epoch_micros, hour_start


def stage_trades(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned trades: trimmed user, upper-trimmed coin, lower-trimmed side.

    Keeps rows with a user, coin, time and a positive quantity.  ``trim`` strips
    spaces only, so tabs stay and a blank user becomes ''.  Repeated rows,
    unusual sides and unknown coins all stay; only repair removes duplicates.
    ``keep`` names further columns to pass on.
    """
    user = F.trim("user_id")
    coin = F.upper(F.trim("coin"))
    return raw.where(
        user.isNotNull() & coin.isNotNull() & F.col("trade_time").isNotNull() & (F.col("quantity") > 0)
    ).select(
        "id",
        user.alias("user_id"),
        coin.alias("coin"),
        F.lower(F.trim("side")).alias("side"),
        "quantity",
        "trade_time",
        "source_file",
        "ingested_at",
        *keep,
    )


def valid_prices(raw: DataFrame) -> DataFrame:
    """Prices with a cleaned coin, a time and a positive price (NULL prices are invalid)."""
    coin = F.upper(F.trim("coin"))
    return raw.where(coin.isNotNull() & F.col("fetched_at").isNotNull() & (F.col("price_usd") > 0)).withColumn(
        "coin", coin
    )


def recency(ts: str, tie_breaker: str) -> Column:
    """One number that orders rows by time and then by ``tie_breaker``, a whole number of up to 64 bits."""
    time = epoch_micros(ts).cast("decimal(18,0)") * F.lit(Decimal(10**20))
    return (time.cast("decimal(38,0)") + F.col(tie_breaker).cast("decimal(20,0)") + F.lit(Decimal(2**63))).cast("decimal(38,0)")


def latest_per_bucket(df: DataFrame, keys: list[str], ts: str, values: list[str], tie_breaker: str = "id") -> DataFrame:
    """The latest row per ``keys`` and clock hour of ``ts``: its keys, tie breaker, time and ``values``.

    Ties on ``ts`` go to the highest ``tie_breaker``.  Every task keeps one row per group before the shuffle.
    While all values have a fixed width (numbers and times, not text), groups are found by hashing, and no row
    is sorted.
    """
    latest = recency(ts, tie_breaker)
    columns = [tie_breaker, ts, *values]
    return df.groupBy(*keys, hour_start(ts).alias("_hour")).agg(*(F.max_by(c, latest).alias(c) for c in columns)).drop("_hour")


def hourly_prices(raw_prices: DataFrame) -> DataFrame:
    """Valid prices, latest per coin and clock hour: coin, id, fetched_at and price_usd."""
    return latest_per_bucket(valid_prices(raw_prices), ["coin"], "fetched_at", ["price_usd"])


def staged_prices(raw_prices: DataFrame) -> DataFrame:
    """The staged price view: the hourly prices with the source of each, fetched by id."""
    sources = raw_prices.select("id", "source")
    return hourly_prices(raw_prices).join(sources, "id", "left").select("id", "coin", "price_usd", "fetched_at", "source")


def latest_price_per_coin(staged: DataFrame) -> DataFrame:
    """Current price per coin: the staged price with the latest time, however old.

    ``max_by`` is a plain aggregate, so each task pre-aggregates before the
    shuffle.  Staged prices hold one row per coin and hour, so the time is unique
    within a coin.
    """
    return staged.groupBy("coin").agg(F.max_by("price_usd", "fetched_at").alias("current_price_usd"), F.max("fetched_at").alias("fetched_at"))


STAGE_TRADES_SQL = """
SELECT id, trim(user_id, ' ') AS user_id, upper(trim(coin, ' ')) AS coin,
       lower(trim(side, ' ')) AS side, quantity, trade_time, source_file, ingested_at
FROM raw_trades
WHERE trim(user_id, ' ') IS NOT NULL AND upper(trim(coin, ' ')) IS NOT NULL
  AND trade_time IS NOT NULL AND quantity > 0
"""

STAGED_PRICES_SQL = """
SELECT id, coin, price_usd, fetched_at, source FROM (
  SELECT id, upper(trim(coin, ' ')) AS coin, price_usd, fetched_at, source,
         row_number() OVER (PARTITION BY upper(trim(coin, ' ')), date_trunc('hour', fetched_at)
                            ORDER BY fetched_at DESC, id DESC) AS rn
  FROM raw_prices
  WHERE upper(trim(coin, ' ')) IS NOT NULL AND price_usd > 0
) WHERE rn = 1
"""

LATEST_PRICE_PER_COIN_SQL = f"""
SELECT coin, arg_max(price_usd, fetched_at) AS current_price_usd, max(fetched_at) AS fetched_at
FROM ({STAGED_PRICES_SQL}) GROUP BY coin
"""
