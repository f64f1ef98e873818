"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

from collections import Counter

import numpy as np

from chainlab.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list[str | None], min_letters: int, min_count: int, times: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    words: list[str | None] = [None, "", "é" * 3000, "é" * 2999, "é" * 2999]
    for _ in range(900):
        word = "".join(rng.choice(list("abé"), rng.integers(0, 8)))
        words += [word] * int(rng.choice([1, 1, 2, 6, 30, 200]))
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int").repartition(7)
    found = {tuple(r) for r in spelling.variants(table, min_letters=2, min_count=1, times=3).collect()}
    assert found == expected(words, 2, 1, 3)
    assert any(w != f != r for w, f, r, *_ in found if f)  # some words reach their root through others


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("short",)], "word string")).count() == 0


def test_runs_of_letters_in_whole_texts(spark):
    rows = [(1, "Él dijo ÉL: naïve2Word's  x"), (2, None), (3, ""), (None, "Ab")]
    found = [tuple(r) for r in spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert found == [(1, w) for w in ("Él", "dijo", "Él", "naïve", "word", "s", "x")] + [(None, "ab")]


def test_nodes_name_prefixes_alike_in_all_partitions(spark):
    rng = np.random.default_rng(2)
    words = sorted({"".join(rng.choice(list("ab"), rng.integers(1, 9))) for _ in range(300)} | {"a" * 20, "a" * 19 + "b"})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    seen: dict = {}
    rows = spelling.trie_nodes(table, table["word"], "nodes").collect()
    for row in rows:
        for depth, node in enumerate(row.nodes):
            assert seen.setdefault(row.word[:depth], node) == node
    assert len(set(seen.values())) == len(seen)
    assert [r.word for r in sorted(rows, key=lambda r: r.nodes_order)] == words
