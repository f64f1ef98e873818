"""Jobs that prepare model inputs: ordered split, scalers, feature selection, feature tables.

Each job takes (spark, root) where root is the folder of landed tables. Fitted constants
(means, quantiles, medians) come from distributed aggregates over the training rows and are
applied as literals, so fitting never gathers a column into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlab.operators import bars as b
from chainlab.operators import features as fx
from chainlab.operators import quotes as q
from chainlab.plans import tables
from chainlab.plans.tables import CLEAN_QUOTES_CTE
from chainlab.session import run_folder

SCALED_COLUMNS = ["strike", "volume", "open_interest", "implied_vol"]
SELECTION_CANDIDATES = ["strike", "last_price", "change", "percent_change", "volume", "open_interest", "implied_vol", "spot"]


def liquid_split(spark: SparkSession, root: str, test_size: float = 0.2) -> DataFrame:
    """Liquid clean quotes with row_index in (as_of, quote_id) order and their train/valid split."""
    return fx.ordered_split(q.liquid(tables.quotes(spark, root)), test_size)


def ordered_split(spark: SparkSession, root: str, test_size: float = 0.2) -> DataFrame:
    return liquid_split(spark, root, test_size).select("quote_id", "row_index", "split")


ORDERED_SPLIT_SQL = "WITH " + CLEAN_QUOTES_CTE + """,
l AS (SELECT quote_id, row_number() OVER (ORDER BY as_of, quote_id) - 1 AS row_index, count(*) OVER () AS n
      FROM clean_quotes WHERE volume > 0 AND bid > 0 AND ask > 0)
SELECT quote_id, row_index, CASE WHEN row_index < floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split FROM l
"""


def _scaled(spark: SparkSession, root: str, fit) -> DataFrame:
    rows = liquid_split(spark, root)
    fitted = fit(rows.filter(F.col("split") == "train"), SCALED_COLUMNS)
    return fx.apply_scaler(rows, fitted).select("quote_id", *[f"{c}_scaled" for c in SCALED_COLUMNS])


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Liquid quote columns standardised by the training rows' mean and population std."""
    return _scaled(spark, root, fx.fit_standard_scaler)


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Liquid quote columns centred on the training median and scaled by the training IQR."""
    return _scaled(spark, root, fx.fit_robust_scaler)


_TRAIN_CTE = "WITH " + CLEAN_QUOTES_CTE + """,
l AS (SELECT *, row_number() OVER (ORDER BY as_of, quote_id) - 1 AS row_index, count(*) OVER () AS n
      FROM clean_quotes WHERE volume > 0 AND bid > 0 AND ask > 0),
rows AS (SELECT *, CASE WHEN row_index < floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split FROM l)"""

STANDARD_SCALE_SQL = _TRAIN_CTE + """,
fit AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in SCALED_COLUMNS
) + """ FROM rows WHERE split = 'train')
SELECT quote_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}_scaled" for c in SCALED_COLUMNS) + """
FROM rows, fit
"""

ROBUST_SCALE_SQL = _TRAIN_CTE + """,
fit AS (SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}, CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1 "
    f"ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS s_{c}" for c in SCALED_COLUMNS
) + """ FROM rows WHERE split = 'train')
SELECT quote_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}_scaled" for c in SCALED_COLUMNS) + """
FROM rows, fit
"""


def select_features(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Candidate quote columns ranked by univariate F statistic against the mid price."""
    rows = q.liquid(tables.quotes(spark, root)).withColumn("mid", q.mid_price())
    return fx.f_scores(rows, SELECTION_CANDIDATES, "mid", k)


def store_bar_indicators(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """All indicators of every clean bar, written once under ``out_dir``: one row per symbol and day."""
    path = os.path.join(out_dir, "bar_indicators")
    b.indicator_table(tables.bars(spark, root), b.vix_sentiment(tables.vix(spark, root))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_feature_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per clean quote, the wide feature row with the latest visible bar's indicators."""
    indicators = store_bar_indicators(spark, root, out_dir or run_folder(spark, "build_feature_table"))
    snapshots = tables.raw(spark, root, "option_quotes").select("symbol", "as_of")
    return fx.feature_table(tables.quotes(spark, root), indicators, snapshots)


def store_labelled(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Liquid quotes with label and features, written under ``out_dir`` once for all that is learnt from them."""
    path = os.path.join(out_dir, "liquid_features")
    fx.labelled(build_feature_table(spark, root, out_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_training_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Liquid quotes with median-filled features, a symbol code and the mid price as label."""
    return fx.training_table(store_labelled(spark, root, out_dir or run_folder(spark, "build_training_dataset")))
