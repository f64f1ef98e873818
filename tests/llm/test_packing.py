"""Packing of tokenised documents: ids against the tokenizer itself, plans against brute force; texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainlab.llm import packing

TEXTS = [None, "", " ", "a", "Don't  stop, it's 9:30 now.\nNext line\t tab \n\n end ", " lead", "é è ß ñandú, naïve—dash", "x<|endoftext|> y", "日本 語 text 12 ab12cd", "a b   c",
         "We'll they're I'm o'clock 'tis", "́ é accents", "tail\n", "w " * 700, "word, " * 40 + "(end)"]


@pytest.fixture(scope="module")
def definition() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_fast_encoder_gives_the_ids_of_the_tokenizer(definition):
    rng = np.random.default_rng(3)
    alphabet = list("ab Z\n\t .,'!é1日 ́") + [" ", "'s", "<|endoftext|>"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(alphabet, rng.integers(0, 30))) for _ in range(3000)]
    texts += [f"a{c}b {c} {c}{c}1 \n{c}" for c in map(chr, range(1, 0x3100))]
    expected = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    encode = packing.encoder(definition)
    assert [encode(text).tolist() for text in texts] == expected


def test_other_tokenizers_encode_by_themselves():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        other = file.read()
    encode, own = packing.encoder(other), Tokenizer.from_str(other)
    assert [encode(t or "").tolist() for t in TEXTS] == [own.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_packed_pieces_give_the_documents_back(spark, definition):
    rows = [(i, t, i) for i, t in enumerate(TEXTS * 3)] + [(None, "no id", -1), (1, "same id twice", -2), (1, "same id twice", -2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = packing.encode_pieces(documents, definition, end_id=2, capacity=64)
    packed = packing.pack(pieces, capacity=64).toPandas()
    tokenizer = Tokenizer.from_str(definition)
    expected = sorted((-1 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    found: dict = {}
    for row in packed.sort_values(["doc_id", "piece"]).itertuples():
        assert row.length == len(row.ids) // 4 <= 64 and (row.piece == 0 or row.length == 64)
        found.setdefault(-1 if np.isnan(row.doc_id) else int(row.doc_id), []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert {i: len(v) for i, v in found.items()} == {i: sum(len(v) for j, v in expected if i == j) for i, _ in expected}
    assert all(found[i] == ids for i, ids in expected if i != 1)
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        ends = group["offset"] + group["length"]
        assert group["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 64


def test_sequences_hold_their_pieces_in_order(spark):
    rows = [(i, np.full(n, i, "<u4").tobytes(), n) for i, n in enumerate([3, 5, 2, 4, 4, 6, 8, 1])]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, ids binary, length long"), capacity=8)
    full = packing.sequences(packed).collect()
    assert sorted(i for s in full for i in s.ids) == sorted(i for i, _, n in rows for _ in range(n))
    assert all(len(s.ids) == sum(s.lengths) <= 8 for s in full) and len(full) == 5


def test_no_pieces_give_no_sequences(spark, definition):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.encode_pieces(empty, definition, end_id=2)).count() == 0


def test_patterns_are_all_exact_choices():
    found = {tuple(p) for p in packing.exact_patterns(np.array([2, 3, 4, 5, 10]), 10)}
    brute = {(a, b, c) for a in (0, 2, 3, 4, 5, 10) for b in (0, 2, 3, 4, 5, 10) for c in (0, 2, 3, 4, 5, 10) if a >= b >= c and a + b + c == 10}
    assert found == brute


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_document_once_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    capacity = 100
    lengths = np.clip(rng.gamma(2.0, [5, 15, 30, 60][seed % 4], 5000).astype(int), 1, capacity)
    counts = np.bincount(lengths, minlength=capacity + 1)
    used, total = np.zeros(capacity + 1, int), 0
    for pattern in packing.plan(counts, capacity):
        assert sum(length * each for length, each in pattern.runs) <= capacity
        total += pattern.repeats
        for length, each in pattern.runs:
            used[length] += each * pattern.repeats
    assert (used == counts).all()
    # No packing has fewer sequences than the ids fill, or than there are pieces that need one of their own.
    least = max(-(-lengths.sum() // capacity), (lengths > capacity // 2).sum())
    assert total <= least * 1.02 + 1


def test_best_fit_by_groups_equals_best_fit_one_by_one():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = np.sort(rng.integers(1, 21, rng.integers(1, 60)))[::-1]
        rooms: list[int] = []
        for length in lengths:
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 20) - length)
        assert sum(p.repeats for p in packing.best_fit_rest(np.bincount(lengths, minlength=21), 20)) == len(rooms)
