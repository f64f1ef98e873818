"""Every stage of the corpus pipeline on odd rows: NULL and repeated ids, repeated rows, clashing columns. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

EXTRA = ["removed_sentences", "score", "component_id", "key", "id", "version", "a.b"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(8)
    text = lambda n=60: " ".join(f"w{i}" for i in rng.integers(0, 10**6, n))
    own = {i: text() + (" vile nasty" if i % 5 == 0 else "") for i in range(200)}
    shared, item = text(70), text(40)
    rows = [*own.items(), (1, own[1]), (1, own[1]), (2, text()), (None, own[3]), (None, text()), (300, None), (301, ""), (None, None)]
    rows += [(302, f"{text(30)}. {shared}. {text(30)}"), (303, f"{text(30)}. {shared}. {text(30)}"), (304, f"{text(30)} {item} {text(30)}")]
    none = rows[204][1]
    rows += [(None, none)]
    full = [(i, t, "en", "web", len(t or ""), *range(len(EXTRA))) for i, t in rows]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` int" for c in EXTRA)
    spark.createDataFrame(full, kinds).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_on_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)
        assert all(r.n_chars == len(r.text or "") or r.text is None for r in docs.collect())
    clean = kept["toxicity"]
    assert not any("vile" in (t or "") for _, t in clean) and len(clean) == 160 + 2 + 1 + 2 + 3 + 3 + 1
    single = kept["simhash near-dedup"]
    assert sum(i == 1 for i, _ in single) == 1 and sum(i == 2 for i, _ in single) == 2
    assert sum(i is None for i, _ in single) == 1 and sum(not t for _, t in single) == 1
    assert len(single) == 160 + 1 + 1 + 1 + 3
    cut = {i: len((t or "").split()) for i, t in kept["substring dedup"]}
    assert cut[302] == 130 and 60 <= cut[303] <= 84 and len(kept["substring dedup"]) == len(single)
    assert len(single) - len(kept["benchmark decontamination"]) == 1 and 304 not in {i for i, _ in kept["benchmark decontamination"]}


def test_whole_run(spark, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    assert corpus_pipeline.run(spark, tables).count() == 165
