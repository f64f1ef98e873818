"""Model features of quotes: the wide feature table, the training table, splits and scalers.

The feature table joins quote-level features (time, Greeks, chain statistics, calendar) with
the indicators of the latest bar closed at each snapshot; bar indicators are computed once per
symbol and date, never per quote. Medians, quantiles and the ordered split use the distributed
ordering helpers, so no statistic gathers a whole column into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlab.operators import bars as b
from chainlab.operators import pricing
from chainlab.operators import quotes as q
from chainlab.operators.asof import snapshot_bars
from chainlab.operators.ordered import column_quantiles, exact_medians, with_position

SPLIT_ORDER = ["as_of", "quote_id"]
BAR_ID_COLUMNS = {"symbol", "bar_date", "open", "high", "low", "close", "volume", "dividend", "loaded_at"}
# Columns that are the label or computed from the bid and ask (the label's inputs): never features.
LEAKY = {"bid", "ask", "mid_price", "spread", "spread_pct", "price_deviation", "abs_price_deviation", "last_price",
         "change", "percent_change", "label"}
ID_COLUMNS = {"quote_id", "symbol", "as_of", "expiration", "option_type", "contract_symbol", "received_at",
              "last_trade_ts", "hist_bar_date", "in_the_money", "snapshot_date", "position", "row_index", "split"}


def ordered_split(df: DataFrame, test_size: float = 0.2, order: list[str] = SPLIT_ORDER) -> DataFrame:
    """row_index in ``order`` and split = train for the first floor((1 - test_size) n) rows, else valid."""
    positioned = with_position(df, [], order, "row_index")
    n = df.count()
    cut = int((1.0 - test_size) * n) if n else 0
    return positioned.withColumn("split", F.when(F.col("row_index") < cut, "train").otherwise("valid"))


def fit_standard_scaler(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in columns}


def fit_robust_scaler(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    qs = column_quantiles(train, columns, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = {}
    for c in columns:
        q1, med, q3 = qs[c]["q1"], qs[c]["median"], qs[c]["q3"]
        iqr = (q3 - q1) if q1 is not None and q3 is not None else None
        out[c] = (med, iqr if iqr not in (None, 0.0) else 1.0)
    return out


def apply_scaler(df: DataFrame, fitted: dict[str, tuple[float, float]], suffix: str = "_scaled") -> DataFrame:
    return df.withColumns({
        f"{c}{suffix}": (F.col(c).cast("double") - F.lit(centre)) / F.lit(scale) for c, (centre, scale) in fitted.items()
    })


def f_scores(df: DataFrame, candidates: list[str], target: str, k: int) -> DataFrame:
    """Univariate F statistic of each candidate against ``target`` after median fill, ranked.

    ``df`` is computed once; the columns are kept in memory or on disk for the medians and the scores.
    """
    kept = df.select(F.col(target).cast("double").alias("__y"), *[F.col(c).cast("double").alias(c) for c in candidates]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        medians = column_quantiles(kept, candidates, {"median": 0.5})
        filled = kept.select("__y", *[F.coalesce(F.col(c), F.lit(medians[c]["median"]).cast("double")).alias(c) for c in candidates])
        aggs = [F.count("*").alias("__n"), F.var_pop("__y").alias("__vy")]
        for c in candidates:
            aggs += [F.var_pop(c).alias(f"v_{c}"), F.covar_pop(c, "__y").alias(f"c_{c}")]
        stats = filled.agg(*aggs)
        stats = df.sparkSession.createDataFrame([stats.first()], stats.schema)
    finally:
        kept.unpersist()
    per = stats.select("__n", "__vy", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("pos"), F.col(f"v_{c}").alias("vx"), F.col(f"c_{c}").alias("cxy"))
        for i, c in enumerate(candidates)
    ])).alias("s")).select("__n", "__vy", "s.*")
    rho2 = F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("__vy"))
    perfect = F.when(rho2 >= 1 - 1e-12, F.lit(float("inf")))  # ranks before every other score
    f = F.when((F.col("vx") > 0) & (F.col("__vy") > 0), F.coalesce(perfect, F.try_divide(rho2, 1.0 - rho2) * (F.col("__n") - 2))).otherwise(0.0)
    per = per.withColumn("f_score", F.coalesce(f, F.lit(0.0)))
    # One row per candidate column: ranking them is a window over a handful of rows.
    w = Window.orderBy(F.col("f_score").desc(), F.col("pos"))
    return per.withColumn("f_rank", F.row_number().over(w).cast("int")).select(
        "feature", "f_score", "f_rank", (F.col("f_rank") <= k).alias("selected"))


def quote_features(quotes: DataFrame) -> DataFrame:
    """Per clean quote: metrics, time, unfloored Greeks, expiry, interaction, chain and calendar features."""
    df = q.with_quote_metrics(q.with_time_to_expiry(quotes))
    df = pricing.greek_features(df)
    df = df.withColumnRenamed("bs_price", "bs_model_price")
    df = q.with_chain_iv_features(df)
    trade_days = q.whole_days_between(F.col("last_trade_ts"), F.col("expiration"))
    df = df.withColumns({
        "trade_days_to_expiry": trade_days,
        "expiry_week": F.when(trade_days <= 7, 1).otherwise(0),
        "expiry_month": F.when(trade_days <= 30, 1).otherwise(0),
    })
    df = q.with_interaction_features(df)
    df = b.with_calendar_features(df.withColumn("__date", F.to_date("as_of")), "__date").drop("__date")
    return q.with_symbol_code(df)


# Quote inputs that vendors leave empty for some strikes; gaps are filled from neighbouring strikes.
# Volume is left as delivered: liquidity (volume > 0) is judged on the quote's own volume.
CHAIN_FILLED = ["implied_vol", "open_interest", "last_price"]


def feature_table(quotes: DataFrame, indicators: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Quote features plus hist_* indicators of the latest visible bar.

    Gaps in the quote inputs are filled along each chain (forward, then backward by strike)
    before the features are derived from them. The hist_* columns are one value per snapshot,
    so they need no filling along the chain.

    Only the date of the visible bar passes through the as-of search; the many indicator columns
    are joined by that date. ``snapshots`` holds at least the (symbol, as_of) of the quotes; a
    column-pruned read of the landed table saves deriving the clean quotes a second time.
    """
    visible = snapshot_bars(quotes if snapshots is None else snapshots, indicators.select("symbol", "bar_date"), [])
    carry = [c for c in indicators.columns if c not in BAR_ID_COLUMNS and not c.startswith("__")]
    by_date = indicators.select("symbol", F.col("bar_date").alias("hist_bar_date"), *[F.col(c).alias(f"hist_{c}") for c in carry])
    hist = visible.join(by_date, ["symbol", "hist_bar_date"], "left")
    filled = q.fill_along_chain(quotes, CHAIN_FILLED, suffix="__f")
    filled = filled.drop(*CHAIN_FILLED).withColumnsRenamed({f"{c}__f": c for c in CHAIN_FILLED})
    return quote_features(filled).join(hist, ["symbol", "as_of"], "left")


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric columns usable as model features: not ids, not the label, not computed from bid/ask."""
    numeric = ("double", "long", "integer", "short", "byte")
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in numeric and f.name not in LEAKY and f.name not in ID_COLUMNS]


def labelled(features: DataFrame) -> DataFrame:
    """Liquid quotes with label = mid and their features as delivered, gaps included."""
    liquid = q.liquid(features).withColumn("label", q.mid_price())
    return liquid.select("quote_id", "symbol", "as_of", "expiration", "option_type", "label", *feature_columns(liquid))


def training_table(rows: DataFrame) -> DataFrame:
    """``labelled`` rows with gaps filled by the chain's median, else by the median of all rows."""
    cols = feature_columns(rows)
    medians = exact_medians(rows, cols)
    # hist_* columns hold one value per snapshot, so a chain median would only repeat it: they
    # take the global median directly, and only quote-level columns need the chain window.
    per_quote = [c for c in cols if not c.startswith("hist_")]
    imputed = q.median_impute(rows, per_quote, {c: medians[c] for c in per_quote}, suffix="__m")
    filled = {f"{c}__m": F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
              for c in cols if c.startswith("hist_")}
    out = imputed.withColumns(filled).drop(*cols).withColumnsRenamed({f"{c}__m": c for c in cols})
    return out.select("quote_id", "symbol", "as_of", "expiration", "option_type", "label", *cols)
