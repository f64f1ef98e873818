"""Jobs that train, tune, blend, score, inspect and store the mid-price regressors.

Each job takes (spark, root) where root is the folder of landed tables, and trains only the models
that it needs, side by side. Validation rows are the last 20% of liquid quotes in (as_of, quote_id)
order, so no model is scored on rows older than its training. Stored models hold all that scoring
needs: features as delivered go in, a price comes out.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlab.operators import features as fx
from chainlab.operators import models as mx
from chainlab.operators import neural
from chainlab.plans.feature_jobs import build_feature_table, store_labelled
from chainlab.session import run_folder

LOG = logging.getLogger(__name__)
METRIC_SCHEMA = "model_name string, n_train bigint, n_valid bigint, mse double, mae double, r2 double"
ALL_MODELS = (*mx.TREE_MODELS, "mlp_regressor")


@dataclass
class Training:
    """The training table in order with its split, and the same rows as MLlib reads them."""

    data: DataFrame
    features: list[str]
    inputs: PipelineModel
    rows: DataFrame
    n_train: int
    n_valid: int

    @classmethod
    def of(cls, data: DataFrame) -> Training:
        """``data`` has quote_id, row_index, split, label and features; store it first."""
        features = fx.feature_columns(data)
        sizes = dict(data.groupBy("split").count().collect())
        inputs = mx.fit_inputs(data.filter("split = 'train'"), features)
        n_train, n_valid = sizes.get("train", 0), sizes.get("valid", 0)
        return cls(data, features, inputs, mx.vectors(data, inputs, n_train + n_valid), n_train, n_valid)

    def stored(self, model) -> PipelineModel:
        """The model together with the stages that prepare its features."""
        return PipelineModel([*self.inputs.stages, model])

    def row(self, name: str, scored: DataFrame, prediction: str = "prediction") -> dict:
        e = mx.errors(scored, prediction).first()
        return {"model_name": name, "n_train": self.n_train, "n_valid": self.n_valid, "mse": e["mse"], "mae": e["mae"], "r2": e["r2"]}


def prepare(spark: SparkSession, root: str, out_dir: str, test_size: float = 0.2) -> Training:
    """Liquid quotes with features, label and split, written to ``out_dir`` and read back."""
    rows = store_labelled(spark, root, out_dir)
    path = os.path.join(out_dir, "training")
    # Only the keys are put in order; the many features follow by quote.
    split = fx.ordered_split(rows.select("as_of", "quote_id"), test_size).drop("as_of")
    rows.join(split, "quote_id").write.mode("overwrite").parquet(path)
    return Training.of(spark.read.parquet(path))


def _fit_network(training: Training, out_dir: str, architecture: str = "deep", epochs: int = 100) -> tuple[neural.NeuralModel, int]:
    """The network trained on standardised features, which are written once, and the epochs it took.

    The weights are averaged over the partitions, so rows are dealt to them by quote and their number
    follows from the number of rows: the session's settings do not change the result.
    """
    spark, features = training.data.sparkSession, training.features
    scaler = fx.fit_standard_scaler(training.data.filter("split = 'train'"), features)
    scaler = {c: (centre or 0.0, scale) for c, (centre, scale) in scaler.items()}
    inputs = neural.NeuralModel({}, features, scaler).standardised()
    path = os.path.join(out_dir, "standardised")
    partitions = max(2, -(-training.n_train // mx.ROWS_EACH))
    dealt = training.data.select("quote_id", "split", "label", *inputs).repartition(partitions, "quote_id")
    dealt.sortWithinPartitions("quote_id").write.mode("overwrite").parquet(path)
    # A file a partition, read as it was written.
    train, valid = (spark.read.parquet(path).filter(F.col("split") == part).coalesce(partitions) for part in ("train", "valid"))
    params, epochs_run = neural.train(train, valid, features, architecture, epochs=epochs)
    return neural.NeuralModel(params, features, scaler), epochs_run


def fit_models(training: Training, folder: str, names: Iterable[str] = ALL_MODELS, settings: dict[str, dict] | None = None,
               network: Callable = _fit_network) -> tuple[list[dict], dict]:
    """Fit the named models side by side and store each; returns their validation errors and the models.

    With all three tree models among them, their blend is stored as the ensemble. A model that fails
    is logged and left out.
    """
    settings = settings or {}

    def one(name: str):
        try:
            if name == "mlp_regressor":
                model, _ = network(training, folder)
                scored = model.transform(training.data.filter("split = 'valid'"))
            else:
                tree = mx.fit(name, training.rows, settings.get(name))
                model, scored = training.stored(tree), tree.transform(training.rows.filter("split = 'valid'"))
            row = training.row(name, scored)
            mx.save_model(model, folder, name, training.features, row)
            return row, model
        except Exception:
            LOG.exception("%s did not train; the other models are reported without it", name)

    names = list(names)
    done = {name: found for name, found in zip(names, mx.side_by_side([partial(one, name) for name in names])) if found}
    rows, fitted = [row for row, _ in done.values()], {name: model for name, (_, model) in done.items()}
    if all(m in fitted for m in mx.TREE_MODELS):
        trees = {m: fitted[m].stages[-1] for m in mx.TREE_MODELS}
        predicted = mx.member_predictions(trees, training.rows.filter("split = 'valid'")).drop("features").persist()
        weights, scheme = mx.blend_weights(predicted)
        row = training.row("ensemble", predicted.withColumn("blend", mx.blended(weights)), "blend")
        predicted.unpersist()
        mx.write_meta(folder, "ensemble", {"weights": weights, "scheme": scheme, "features": training.features, "metrics": row})
        rows.append(row)
        fitted["ensemble"] = (weights, scheme)
    return rows, fitted


def train_price_models(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit every regressor, save each with its feature list and metrics, return validation errors."""
    out_dir = out_dir or run_folder(spark, "train_price_models")
    rows, _ = fit_models(prepare(spark, root, out_dir), os.path.join(out_dir, "models"))
    metrics = spark.createDataFrame(rows, METRIC_SCHEMA)
    metrics.write.mode("overwrite").parquet(os.path.join(out_dir, "metrics"))
    return spark.read.parquet(os.path.join(out_dir, "metrics"))


def search(training: Training, folder: str, grids: dict[str, list[dict]]) -> tuple[list[tuple], list[dict]]:
    """Try every setting of each model on three folds, refit the best on all train rows and store it.

    Returns (model_name, setting, mean_mse, chosen) for each setting, and the refitted models' errors.
    """
    tried, chosen = [], {}
    for name, results in mx.walk_forward(training.rows, grids).items():
        best = min(range(len(results)), key=lambda i: results[i][1])
        tried += [(name, mx.setting_text(setting), float(mse), i == best) for i, (setting, mse) in enumerate(results)]
        chosen[name] = results[best][0]
    return tried, fit_models(training, folder, grids, chosen)[0]


def walk_forward_search(spark: SparkSession, root: str, grids: dict[str, list[dict]] | None = None) -> DataFrame:
    """Mean fold MSE of every setting of each tuned model; the chosen setting is refit and saved.

    The default grids are short ones; ``models.RANDOM_FOREST_GRID`` and ``BOOSTED_TREES_GRID`` are complete.
    """
    out_dir = run_folder(spark, "walk_forward_search")
    tried, _ = search(prepare(spark, root, out_dir), os.path.join(out_dir, "models"), grids or mx.SHORT_GRIDS)
    return spark.createDataFrame(tried, "model_name string, setting string, mean_mse double, chosen boolean")


def _tuned(spark: SparkSession, root: str, name: str, grid: list[dict] | None) -> DataFrame:
    out_dir = run_folder(spark, name)
    _, rows = search(prepare(spark, root, out_dir), os.path.join(out_dir, "models"), {name: grid or mx.SHORT_GRIDS[name]})
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def random_forest(spark: SparkSession, root: str, grid: list[dict] | None = None) -> DataFrame:
    """Random forest tuned by walk-forward validation, refit on all train rows, scored on valid rows."""
    return _tuned(spark, root, "random_forest", grid)


def boosted_trees(spark: SparkSession, root: str, grid: list[dict] | None = None) -> DataFrame:
    """Gradient-boosted trees tuned by walk-forward validation, refit on all train rows."""
    return _tuned(spark, root, "boosted_trees", grid)


def early_stopped_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees that stop when the validation error stops improving, with the rounds they took."""
    out_dir = run_folder(spark, "early_stopped_trees")
    rows, fitted = fit_models(prepare(spark, root, out_dir), os.path.join(out_dir, "models"), ["early_stopped_trees"])
    rounds = fitted["early_stopped_trees"].stages[-1].getNumTrees
    return spark.createDataFrame(rows, METRIC_SCHEMA).select(
        "model_name", "n_train", "n_valid", F.lit(rounds).alias("rounds_used"), "mse", "mae", "r2")


def ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Blend weights of the three tree models and the scheme chosen on validation MSE."""
    out_dir = run_folder(spark, "ensemble")
    _, fitted = fit_models(prepare(spark, root, out_dir), os.path.join(out_dir, "models"), mx.TREE_MODELS)
    if "ensemble" not in fitted:
        raise RuntimeError("no blend: " + ", ".join(m for m in mx.TREE_MODELS if m not in fitted) + " did not train")
    weights, scheme = fitted["ensemble"]
    return spark.createDataFrame([(m, float(w), scheme) for m, w in weights.items()],
                                 "member string, weight double, scheme string")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importances of each fitted tree model's features, normalised to sum to one, ranked."""
    out_dir = run_folder(spark, "feature_importance")
    training = prepare(spark, root, out_dir)
    _, fitted = fit_models(training, os.path.join(out_dir, "models"), mx.TREE_MODELS)
    rows = []
    for name in (m for m in mx.TREE_MODELS if m in fitted):
        values = fitted[name].stages[-1].featureImportances.toArray()
        total = float(values.sum()) or 1.0
        ranked = sorted(zip(training.features, values), key=lambda p: (-p[1], p[0]))
        rows += [(name, f, float(v) / total, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model_name string, feature string, importance double, rank int")


# ---------------------------------------------------------------------------- stored models

def best_model(spark: SparkSession, folder: str) -> str:
    """The stored model with the lowest validation error."""
    found = {}
    for name in (*ALL_MODELS, "ensemble"):
        try:
            found[name] = mx.read_meta(spark, folder, name)["metrics"]["mse"]
        except Exception:
            LOG.info("no stored %s in %s", name, folder)
    return min(found, key=found.get)


def stored_prices(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    """(quote_id, model_name, predicted_mid) by a stored model, for rows with its features as delivered."""
    if name == "ensemble":
        weights = mx.read_meta(spark, folder, name)["weights"]
        models = {m: mx.load_model(spark, folder, m) for m in weights}
        # The members share the stages that prepare their features.
        ready = PipelineModel(next(iter(models.values())).stages[:-1]).transform(rows).select("quote_id", "features")
        scored = mx.member_predictions({m: model.stages[-1] for m, model in models.items()}, ready).withColumn("prediction", mx.blended(weights))
    else:
        scored = mx.load_model(spark, folder, name).transform(rows)
    return scored.select("quote_id", F.lit(name).alias("model_name"), F.col("prediction").alias("predicted_mid"))


def score_quotes(spark: SparkSession, root: str, model: str = "best", models: str | None = None) -> DataFrame:
    """Predicted mid of every liquid clean quote by a named model, the ensemble, or the best model.

    ``models`` is a folder of stored models; without one, those that the name asks for are trained first.
    """
    out_dir = run_folder(spark, "score_quotes")
    if models is None:
        models = os.path.join(out_dir, "models")
        training = prepare(spark, root, out_dir)
        fit_models(training, models, {"best": ALL_MODELS, "ensemble": mx.TREE_MODELS}.get(model, (model,)))
        rows = training.data
    else:
        rows = fx.labelled(build_feature_table(spark, root, out_dir))
    return stored_prices(spark, models, best_model(spark, models) if model == "best" else model, rows)


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Predictions on valid rows before saving and after loading in a new session, for every model and the ensemble."""
    out_dir = run_folder(spark, "model_store")
    training = prepare(spark, root, out_dir)
    folder = os.path.join(out_dir, "models")
    _, fitted = fit_models(training, folder)
    fresh = spark.newSession()
    valid = training.data.filter("split = 'valid'")
    reloaded = fresh.read.parquet(os.path.join(out_dir, "training")).filter("split = 'valid'")
    trees = {m: fitted[m].stages[-1] for m in mx.TREE_MODELS if m in fitted}
    before = mx.member_predictions(trees, training.rows.filter("split = 'valid'")).select("quote_id", *trees)
    if "ensemble" in fitted:
        before = before.withColumn("ensemble", mx.blended(fitted["ensemble"][0]))
    before = before.unpivot("quote_id", [c for c in before.columns if c != "quote_id"], "model_name", "predicted_before")
    if "mlp_regressor" in fitted:
        network = fitted["mlp_regressor"].transform(valid)
        before = before.unionByName(network.select("quote_id", F.lit("mlp_regressor").alias("model_name"), F.col("prediction").alias("predicted_before")))
    after = None
    for name in fitted:
        part = stored_prices(fresh, folder, name, reloaded)
        after = part if after is None else after.unionByName(part)
    stored = os.path.join(out_dir, "predicted_after")
    after.write.mode("overwrite").parquet(stored)
    return before.join(spark.read.parquet(stored), ["model_name", "quote_id"]).select(
        "model_name", "quote_id", "predicted_before", F.col("predicted_mid").alias("predicted_after"))


def mlp_regressor(spark: SparkSession, root: str, architecture: str = "deep", epochs: int = 100) -> DataFrame:
    """Feed-forward network on standardised features, trained data-parallel with early stopping."""
    out_dir = run_folder(spark, "mlp_regressor")
    training = prepare(spark, root, out_dir)
    model, epochs_run = _fit_network(training, out_dir, architecture, epochs)
    row = training.row("mlp_regressor", model.transform(training.data.filter("split = 'valid'")))
    return spark.createDataFrame([{**row, "epochs_run": epochs_run}], METRIC_SCHEMA + ", epochs_run int").select(
        "model_name", "n_train", "n_valid", "epochs_run", "mse", "mae", "r2")
