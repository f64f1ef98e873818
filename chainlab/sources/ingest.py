"""Validated, de-duplicated ingest of bars, quotes and the volatility index.

Each ingest is a pure function of the set of delivered rows: validation is per row, and the
de-duplication keeps one winner per key chosen by a total order, so re-running after a stop,
replaying files or merging batches in any split gives the same table.

De-duplication is written as ``row_number() ... = 1`` so that Spark plans a partial
``WindowGroupLimit`` before the exchange: repeated deliveries are dropped map-side and
only one candidate per key and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlab.config import MIN_VENDOR_IV
from chainlab.session import history_partitions

CLEAN_QUOTE_COLUMNS = [
    "quote_id", "symbol", "as_of", "expiration", "option_type", "strike", "bid", "ask",
    "last_price", "volume", "open_interest", "implied_vol", "spot", "last_trade_ts", "received_at",
]
QUOTE_EXTRA_COLUMNS = ["contract_symbol", "change", "percent_change", "in_the_money"]
QUOTE_KEY = ["symbol", "as_of", "expiration", "option_type", "strike"]
CHAIN_KEY = ["symbol", "as_of", "expiration", "option_type"]
CONTRACT_KEY = ["symbol", "expiration", "option_type", "strike"]

BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume", "dividend", "loaded_at"]
VIX_COLUMNS = ["bar_date", "open", "high", "low", "close"]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    return reason


def parse_expiration(text: Column) -> Column:
    """A ``YYYY-MM-DD`` expiration as a date; anything else (other separators, empty text) is NULL."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    )


def normalise_option_type(text: Column) -> Column:
    return F.lower(F.trim(text))


# ---------------------------------------------------------------------------- quotes

def validate_quotes(raw: DataFrame) -> DataFrame:
    """Raw quotes with normalised type, parsed expiration and a ``reject_reason`` (NULL if good)."""
    df = raw.withColumns(
        {
            "option_type": normalise_option_type(F.col("option_type")),
            "expiration_text": F.col("expiration"),
            "expiration": parse_expiration(F.col("expiration")),
        }
    )
    checks = [
        (~F.coalesce(F.col("option_type").isin("call", "put"), F.lit(False)), "bad_option_type"),
        (F.col("expiration").isNull(), "bad_expiration"),
        (F.coalesce(F.col("strike") <= 0, F.lit(True)), "bad_strike"),
        (F.col("bid").isNull() | (F.col("bid") < 0), "bad_bid"),
        (F.col("ask").isNull() | (F.col("ask") < 0), "bad_ask"),
        (F.col("bid") > F.col("ask"), "crossed_quote"),
    ]
    return df.withColumn("reject_reason", _first_reason(checks))


def dedupe_quotes(good: DataFrame) -> DataFrame:
    """One row per (symbol, as_of, expiration, option_type, strike): the earliest delivery."""
    w = Window.partitionBy(*QUOTE_KEY).orderBy(F.col("received_at").asc_nulls_last(), F.col("quote_id").asc())
    return good.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def clean_quotes(raw: DataFrame, keep_extra: bool = True) -> DataFrame:
    """The clean quote table: validated, normalised and de-duplicated."""
    checked = validate_quotes(raw)
    good = checked.filter(F.col("reject_reason").isNull())
    deduped = dedupe_quotes(good).withColumn(
        "implied_vol", F.when(F.col("implied_vol") >= MIN_VENDOR_IV, F.col("implied_vol"))
    )
    cols = CLEAN_QUOTE_COLUMNS + ([c for c in QUOTE_EXTRA_COLUMNS if c in raw.columns] if keep_extra else [])
    return deduped.select(*cols)


def quarantined_quotes(raw: DataFrame) -> DataFrame:
    """Rejected raw quotes with their reason; the expiration is kept as delivered."""
    checked = validate_quotes(raw).filter(F.col("reject_reason").isNotNull())
    return checked.withColumn("expiration", F.col("expiration_text")).drop("expiration_text")


# ---------------------------------------------------------------------------- bars

def validate_bars(raw: DataFrame) -> DataFrame:
    o, h, low, c = (F.col(x) for x in ("open", "high", "low", "close"))
    checks = [
        (o.isNull() | h.isNull() | low.isNull() | c.isNull(), "missing_price"),
        ((o <= 0) | (h <= 0) | (low <= 0) | (c <= 0), "non_positive_price"),
        (h < low, "high_below_low"),
        (h < F.greatest(o, c), "high_below_body"),
        (low > F.least(o, c), "low_above_body"),
    ]
    return raw.withColumn("reject_reason", _first_reason(checks))


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def clean_bars(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """One bar per (symbol, bar_date): the good row with the latest ``loaded_at`` (an upsert).

    Bars are hash-partitioned by symbol once, before the de-duplication: every bar job then runs
    its per-symbol windows on that same partitioning with no further exchange. The partition
    count is fixed (default: ``history_partitions``) rather than left to adaptive coalescing,
    because indicator stages are compute-heavy on few bytes and would otherwise be collapsed
    into a single task.
    """
    n = partitions or history_partitions(raw.sparkSession)
    good = validate_bars(raw).filter(F.col("reject_reason").isNull()).select(*BAR_COLUMNS).repartition(n, "symbol")
    order = [F.col("loaded_at").desc()] + [F.col(c).desc_nulls_last() for c in ("close", "open", "high", "low", "volume", "dividend")]
    return latest_per_key(good, ["symbol", "bar_date"], order)


def quarantined_bars(raw: DataFrame) -> DataFrame:
    return validate_bars(raw).filter(F.col("reject_reason").isNotNull())


# ---------------------------------------------------------------------------- volatility index

def validate_vix(raw: DataFrame) -> DataFrame:
    o, h, low, c = (F.col(x) for x in ("open", "high", "low", "close"))
    checks = [
        (c.isNull() | (c <= 0), "non_positive_close"),
        (h < low, "high_below_low"),
        (h < F.greatest(o, c), "high_below_body"),
        (low > F.least(o, c), "low_above_body"),
    ]
    return raw.withColumn("reject_reason", _first_reason(checks))


def clean_vix(raw: DataFrame) -> DataFrame:
    """One validated index row per trading day (repeats of a day are exact copies)."""
    good = validate_vix(raw).filter(F.col("reject_reason").isNull()).select(*VIX_COLUMNS)
    order = [F.col(c).desc() for c in ("close", "open", "high", "low")]
    return latest_per_key(good, ["bar_date"], order)


def quarantined_vix(raw: DataFrame) -> DataFrame:
    return validate_vix(raw).filter(F.col("reject_reason").isNotNull())
