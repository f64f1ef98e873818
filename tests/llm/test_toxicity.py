"""Toxic passages: segments against brute force, texts in other scripts, odd rows. All texts are made up for these tests."""

from __future__ import annotations

import time

import numpy as np

from chainlab.llm import toxicity


def by_definition(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Take the best segment, then do the same left and right of it."""
    sums = np.concatenate([[0], np.cumsum(scores)])
    best = max(((sums[b] - sums[a], a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    right = [(x + b, y + b, s) for x, y, s in by_definition(scores[b:])]
    return by_definition(scores[:a]) + [(a, b - 1, best[0])] + right


def test_segments_equal_repeated_search_for_the_best():
    rng = np.random.default_rng(7)
    for _ in range(150):
        scores = rng.normal(-0.2, 1, rng.integers(1, 30))
        at = np.flatnonzero(scores > 0)
        sums = np.concatenate([[0], np.cumsum(scores)])
        gaps = sums[at] - np.concatenate([[0], sums[at[:-1] + 1]]) if len(at) else at
        found = [(int(at[a]), int(at[b]), s) for a, b, s in toxicity.maximal_segments(scores[at].tolist(), gaps.tolist())]
        wanted = by_definition(scores)
        assert [f[:2] for f in found] == [w[:2] for w in wanted]
        assert np.allclose([f[2] for f in found], [w[2] for w in wanted])


def test_segments_take_linear_time():
    begin = time.process_time()
    for gap in (-2.0, -0.5):
        toxicity.maximal_segments([1.0] * 500_000, [gap] * 500_000)
    toxicity.maximal_segments(np.linspace(2, 1, 500_000).tolist(), [-1.5] * 500_000)
    assert time.process_time() - begin < 20


def test_words_of_other_scripts_keep_apart(spark):
    clean, toxic = ["привет", "природа", "приказ"], "придурок"
    rng = np.random.default_rng(2)
    texts = [(i, " ".join([*rng.choice(clean, 30), *([toxic] * 2 if i % 3 == 0 else [])])) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300))


def test_toxic_rows_go_and_all_else_stays(spark):
    rows = [(i, "calm words about rivers" + (" vile nasty" if i % 4 == 0 else ""), i) for i in range(400)]
    rows += [(None, "vile nasty", 400), (None, None, 401), (1, "", 402), (1, "nasty vile calm", 403), (1, "", 402)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(2, 300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    kept = toxicity.remove_toxic(documents, labels, from_score=0.7)
    assert kept.columns == documents.columns
    assert sorted(r.score for r in kept.collect()) == sorted([i for i in range(400) if i % 4] + [401, 402, 402])
    assert toxicity.remove_toxic(documents.limit(0), labels, from_score=0.7).count() == 0
    assert toxicity.remove_toxic(documents, labels.limit(0), from_score=0.7).count() == len(rows)
