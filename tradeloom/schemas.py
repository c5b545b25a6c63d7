"""Table contracts, accepted values and the declared column constraints.

One place holds the raw trade contract; header checks, registry entries and
conforming all derive from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five columns a trade file header must carry, in contract order.
TRADE_FILE_COLUMNS = ("user_id", "coin", "side", "quantity", "trade_time")

# Header alias: a file may name the user column ``uid``.
USER_ALIAS = "uid"

# Cells the loader binds from a file, by exact header name.
BOUND_CELLS = ("user_id", "uid", "coin", "side", "quantity", "trade_time")

# Columns the loader adds itself; a schema diff never counts them as extra.
LOADER_COLUMNS = ("id", "raw_quantity", "source_file", "ingested_at")

# Accepted values of the staged trade columns.
ACCEPTED_COINS = ("BTC", "ETH", "USDT", "SOL")
ACCEPTED_SIDES = ("buy", "sell")

# Length limits of the raw trade table, in characters.
MAX_USER_ID = 50
MAX_COIN = 20
MAX_SIDE = 10

RAW_TRADES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("quantity", T.DecimalType(24, 8)),
        T.StructField("raw_quantity", T.StringType()),
        T.StructField("trade_time", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

RAW_PRICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("coin", T.StringType()),
        T.StructField("price_usd", T.DecimalType(24, 8)),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

CHECK_RESULTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

AGENT_ACTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("trigger_type", T.StringType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("action_taken", T.StringType()),
        T.StructField("confidence_score", T.DecimalType(5, 4)),
        T.StructField("human_feedback", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Declared column constraints: (model, column, test).  accepted_values lists
# come from ACCEPTED_COINS and ACCEPTED_SIDES.
CONSTRAINTS = (
    ("stg_raw_trades", "id", "not_null"),
    ("stg_raw_trades", "id", "unique"),
    ("stg_raw_trades", "user_id", "not_null"),
    ("stg_raw_trades", "coin", "not_null"),
    ("stg_raw_trades", "coin", "accepted_values"),
    ("stg_raw_trades", "side", "not_null"),
    ("stg_raw_trades", "side", "accepted_values"),
    ("stg_raw_trades", "quantity", "not_null"),
    ("stg_raw_trades", "trade_time", "not_null"),
    ("stg_raw_crypto_prices", "coin", "not_null"),
    ("stg_raw_crypto_prices", "price_usd", "not_null"),
    ("stg_raw_crypto_prices", "fetched_at", "not_null"),
    ("fct_trades_usd_value", "trade_id", "not_null"),
    ("fct_trades_usd_value", "trade_id", "unique"),
    ("fct_trades_usd_value", "user_id", "not_null"),
    ("fct_trades_usd_value", "coin", "not_null"),
    ("fct_trades_usd_value", "quantity", "not_null"),
    ("fct_trades_usd_value", "trade_time", "not_null"),
    ("fct_user_portfolio_value", "user_id", "not_null"),
    ("fct_user_portfolio_value", "coin", "not_null"),
)

ACCEPTED_VALUES = {
    ("stg_raw_trades", "coin"): ACCEPTED_COINS,
    ("stg_raw_trades", "side"): ACCEPTED_SIDES,
}

# Registry entries the loader needs for the columns it adds itself.
LOADER_REGISTRY_ENTRIES = (
    ("raw.trades", "id", "bigint", False),
    ("raw.trades", "raw_quantity", "text", True),
    ("raw.trades", "source_file", "character varying", True),
    ("raw.trades", "ingested_at", "timestamp without time zone", True),
    ("raw.trades", "user_id", "text", True),
)
