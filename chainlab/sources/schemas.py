"""Declared schemas of the landed market tables.

Reading with a declared schema keeps a job from silently changing shape when a vendor file
gains or loses a column, and lets the parquet reader prune to the columns a job uses.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DAILY_BARS = _schema(
    ("symbol", StringType()),
    ("bar_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividend", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

VIX_DAILY = _schema(
    ("bar_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
)

OPTION_QUOTES = _schema(
    ("quote_id", LongType()),
    ("symbol", StringType()),
    ("as_of", TimestampNTZType()),
    ("expiration", StringType()),
    ("option_type", StringType()),
    ("contract_symbol", StringType()),
    ("strike", DoubleType()),
    ("last_price", DoubleType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
    ("change", DoubleType()),
    ("percent_change", DoubleType()),
    ("volume", LongType()),
    ("open_interest", LongType()),
    ("implied_vol", DoubleType()),
    ("in_the_money", BooleanType()),
    ("last_trade_ts", TimestampNTZType()),
    ("spot", DoubleType()),
    ("received_at", TimestampNTZType()),
)

BOOK_POSITIONS = _schema(
    ("position_id", LongType()),
    ("portfolio_id", LongType()),
    ("symbol", StringType()),
    ("expiration", DateType()),
    ("option_type", StringType()),
    ("strike", DoubleType()),
    ("quantity", LongType()),
    ("opened_at", TimestampNTZType()),
)

SIGNAL_TICKS = _schema(
    ("seq", LongType()),
    ("account", LongType()),
    ("symbol", StringType()),
    ("ts", TimestampNTZType()),
    ("arrival_ts", TimestampNTZType()),
    ("option_type", StringType()),
    ("strike", DoubleType()),
    ("expiration", DateType()),
    ("spot", DoubleType()),
    ("market_price", DoubleType()),
    ("ml_price", DoubleType()),
    ("bs_price", DoubleType()),
)

MODEL_PREDICTIONS = _schema(
    ("pred_id", LongType()),
    ("sample_id", LongType()),
    ("model_name", StringType()),
    ("symbol", StringType()),
    ("option_type", StringType()),
    ("scored_at", TimestampNTZType()),
    ("split", StringType()),
    ("actual", DoubleType()),
    ("predicted", DoubleType()),
    ("bs_price", DoubleType()),
)

WATCHLIST = _schema(
    ("watch_id", LongType()),
    ("symbol", StringType()),
    ("strike", DoubleType()),
    ("expiration", StringType()),
    ("option_type", StringType()),
    ("added_at", TimestampNTZType()),
    ("note", StringType()),
)

TABLES: dict[str, StructType] = {
    "daily_bars": DAILY_BARS,
    "vix_daily": VIX_DAILY,
    "option_quotes": OPTION_QUOTES,
    "book_positions": BOOK_POSITIONS,
    "signal_ticks": SIGNAL_TICKS,
    "model_predictions": MODEL_PREDICTIONS,
    "watchlist": WATCHLIST,
}
