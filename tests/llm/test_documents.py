"""Corpus operators against brute force on small texts made up for these tests, odd rows included."""

from __future__ import annotations

import re

import numpy as np
import pytest


from chainlab.llm import decontamination, graph, license_scan, sentence_dedup, simhash, toxicity, weighted_minhash

PASSAGE = " ".join(f"w{i}" + ("." if i % 9 == 8 else "") for i in range(60)) + "."


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(100, 100), (None, 3)]
    roots = {r.node: r.root for r in graph.connected_components(frame(spark, edges, "a long, b long")).collect()}
    assert roots == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("distance", [1, 4])
@pytest.mark.parametrize("block", [2048, 8])
def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch, distance, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6)))) for c in centres for _ in range(25)])
    table = frame(spark, [(int(p.astype(np.int64)),) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in graph.connected_components(simhash.near_links(table, distance)).collect()}
    group = {int(p.astype(np.int64)): i for i, p in enumerate(prints)}
    for i, p in enumerate(prints):
        for q in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ p) <= distance]:
            old, new = group[int(q.astype(np.int64))], group[int(p.astype(np.int64))]
            group = {k: new if v == old else v for k, v in group.items()}
    same = lambda ids: {frozenset(k for k in group if ids(k) == v) for v in {ids(k) for k in group}}
    assert same(group.get) == same(lambda k: found.get(k, k))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "One two three four five"), (3, "one TWO three\tfour  five"), (7, None), (6, " "), (None, "one two three four five"), (9, "quite another text here now")]
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    assert found == {(5, 3), (3, 3), (None, 3), (7, 6), (6, 6), (9, 9)}
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_repeated_passages_are_cut_once(spark):
    rows = [(1, "Own start.\n" + PASSAGE + "\nOwn end.", 1), (2, "Other é.\n" + PASSAGE + " Tail.", 2), (3, None, 3), (4, "", 4), (5, "Short. Line.", 5), (6, "Short. Line.", 6), (None, "x. y.", 7), (2, "zz", 8)]
    table = frame(spark, rows, "doc_id long, text string, places int")
    cut = {r.places: r.text for r in sentence_dedup.remove_repeats(table).collect()}
    assert cut == {**{p: t for _, t, p in rows}, 2: "Other é. Tail."} or cut[2].split() == ["Other", "é.", "Tail."]
    assert cut[1] == rows[0][1] and cut[3] is None and cut[8] == "zz"
    assert sentence_dedup.remove_repeats(table.limit(0)).count() == 0


def test_passages_within_long_sentences_are_cut_wherever_they_start(spark):
    rng = np.random.default_rng(5)
    words = lambda n: [f"m{w}" for w in rng.integers(0, 10**9, n)]
    shared = [words(n) for n in (50, 57, 65, 81)]
    texts = {i: words(30 + 7 * i) + shared[i % 4] + words(60 - i) for i in range(24)}
    kept = {r.doc_id: r.text.split() for r in sentence_dedup.remove_repeats(frame(spark, [(i, " ".join(t)) for i, t in texts.items()])).collect()}
    seen = set()
    for i, text in texts.items():
        grams = [tuple(text[a : a + 25]) for a in range(len(text) - 24)]
        found = [a for a, gram in enumerate(grams) if gram in seen]
        seen.update(grams)
        if not found:
            assert kept[i] == text
            continue
        first, last = found[0], found[-1] + 25
        gone = len(text) - len(kept[i])
        assert last - first - 2 * sentence_dedup.LONGEST <= gone <= last - first
        assert kept[i][:first] == text[:first] and kept[i][last - gone :] == text[last:]


def test_license_phrases_match_a_plain_search(spark):
    rows = [(1, "MIT License mit license CC-BY cc by by cc"), (2, None), (3, ""), (4, "gnu general public public license GNU General\nPublic License é"), (5, "apache license apache license")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        starts = [i for t in license_scan.PHRASES for i in range(len(words)) if words[i : i + len(t.words.split())] == t.words.split()]
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))


def test_edited_benchmark_items_are_found(spark):
    rng = np.random.default_rng(3)
    items = [(i, " ".join(f"v{rng.integers(5000)}" for _ in range(30))) for i in range(20)] + [(99, None), (98, "two words")]
    docs = [(100, "nothing of interest " * 20), (101, None), (102, "two words")]
    for i, text in items[:20]:
        words = text.split()
        words[10], words[20:21] = "changed", []
        docs.append((i, "before it " * 9 + " ".join(words) + " after it" * 9))
    found = decontamination.find_leaks(frame(spark, docs), frame(spark, items, "item_id long, text string"), items_per_block=7).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(i, i, 2) for i in range(20)}
    kept = decontamination.remove_leaks(frame(spark, docs), frame(spark, items, "item_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [100, 101, 102]


def test_fingerprints_estimate_weighted_likeness(spark):
    rows = [(1, "a b c d e f g h i j"), (2, "a b c d e f g h x y"), (3, "a a a b"), (4, "a b"), (5, None), (6, ""), (7, "a  a a\nb"), (7, "a  a a\nb")]
    marks = {r.doc_id: r.signature for r in weighted_minhash.fingerprints(frame(spark, rows), samples=256).collect()}
    like = lambda a, b: sum(x == y for x, y in zip(marks[a], marks[b])) / 256
    assert like(5, 6) == 1 and like(3, 7) == 1
    assert abs(like(1, 2) - 8 / 12) < 0.1 and abs(like(3, 4) - 2 / 4) < 0.1 and like(1, 5) < 0.02


def test_fingerprints_are_close_estimates_by_default(spark):
    pairs = range(400)
    rows = [(2 * i + side, " ".join([*(f"w{i}x{k}" for k in range(8)), f"own{i}x{side}"])) for i in pairs for side in (0, 1)]
    marks = {r.doc_id: r.signature for r in weighted_minhash.fingerprints(frame(spark, rows)).collect()}
    errors = [np.mean(np.equal(marks[2 * i], marks[2 * i + 1])) - 8 / 10 for i in pairs]
    assert np.sqrt(np.mean(np.square(errors))) < 0.085


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}word" for i in range(300)]
    rows = [(i, " ".join([*rng.choice(words, 40), *(["nasty", "vile"] if i % 4 == 0 else [])])) for i in range(600)] + [(600, None), (601, "")]
    labels = frame(spark, [(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, rows), labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)) and scores[600] == scores[601] < 0.5


def test_maximal_segments():
    assert toxicity.maximal_segments([4, 3, 1, 2, 2], [0, -5, -3, 0, -2]) == [(0, 0, 4), (1, 1, 3), (2, 3, 3), (4, 4, 2)]
