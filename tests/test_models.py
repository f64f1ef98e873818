"""The regressors on a small made-up table: stopping rule, shared fits, the model set and its storage."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from chainlab.plans import model_jobs


@pytest.fixture(scope="module")
def training(spark, tmp_path_factory):
    """Rows in order with two useful features, one of noise, and a label that is noisy itself."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = 3.0 * x[:, 0] + x[:, 1] + 10.0 + rng.normal(scale=2.0, size=400)
    rows = [(i, i, "train" if i < 320 else "valid", float(y[i]), *(None if i % 50 == 7 and c == 2 else float(v) for c, v in enumerate(x[i])))
            for i in range(400)]
    path = str(tmp_path_factory.mktemp("models") / "training")
    schema = "quote_id long, row_index long, split string, label double, a double, b double, c double"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return model_jobs.Training.of(spark.read.parquet(path))


def test_all_models_train_and_survive_storage(spark, training, tmp_path, monkeypatch):
    """Short runs: the trees must beat the mean; the network's own test shows that longer training does."""
    small = {"random_forest": {"numTrees": 10, "maxDepth": 5}, "boosted_trees": {"maxIter": 10, "maxDepth": 3},
             "early_stopped_trees": {"max_rounds": 10, "patience": 3}}
    folder = str(tmp_path)
    rows, fitted = model_jobs.fit_models(training, folder, settings=small, network=partial(model_jobs._fit_network, epochs=2))
    assert [r["model_name"] for r in rows] == ["random_forest", "boosted_trees", "early_stopped_trees", "mlp_regressor", "ensemble"]
    labels = {part: [r["label"] for r in training.data.filter(f"split = '{part}'").collect()] for part in ("train", "valid")}
    mean_mse = float(np.mean((np.array(labels["valid"]) - np.mean(labels["train"])) ** 2))
    by_name = {r["model_name"]: r["mse"] for r in rows}
    assert {name: mse for name, mse in by_name.items() if name != "mlp_regressor" and mse >= mean_mse} == {}
    weights, _ = fitted["ensemble"]
    assert sum(weights.values()) == pytest.approx(1.0)
    assert model_jobs.best_model(spark, folder) == min(by_name, key=by_name.get)
    for name in by_name:
        priced = {r.quote_id: r.predicted_mid for r in model_jobs.stored_prices(spark, folder, name, training.data).collect()}
        valid = training.data.filter("split = 'valid'").select("quote_id", "label").collect()
        assert np.mean([(priced[r.quote_id] - r.label) ** 2 for r in valid]) == pytest.approx(by_name[name])
        # A quote scored alone, here one with a missing feature, has the price that it has among all others.
        alone = model_jobs.stored_prices(spark, folder, name, training.data.filter("quote_id = 7")).first()
        assert alone.predicted_mid == pytest.approx(priced[7], rel=1e-12)


def test_failing_model_leaves_the_others(training, tmp_path):
    rows, fitted = model_jobs.fit_models(training, str(tmp_path), ["random_forest", "boosted_trees"],
                                         {"random_forest": {"numTrees": 2, "maxDepth": 2}, "boosted_trees": {"maxIter": -1}})
    assert [r["model_name"] for r in rows] == ["random_forest"] and list(fitted) == ["random_forest"]
