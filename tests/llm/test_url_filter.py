"""Splitting of names in made-up URLs against brute force, and what the words of a site say about it."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from chainlab.llm import url_filter

TEXT = "<p>cheap pills and cheap flights, news of the world; royal jackpot, green meadow</p>"


def judged(spark, urls: list[str]) -> dict:
    pages = spark.createDataFrame([(i, url, TEXT) for i, url in enumerate(urls)], "page_id long, url string, html string")
    return {r.page_id: r for r in url_filter.judge_urls(pages, []).collect()}


@pytest.mark.parametrize("pages", [1, 50])
def test_names_are_split_on_few_and_many_pages(spark, pages):
    found = judged(spark, [f"http://cheappills.net/{i}" for i in range(pages)] + [f"http://greenmeadow.net/{i}" for i in range(20)])
    assert found[0].words[:2] == ["cheap", "pills"] and found[pages].words[:2] == ["green", "meadow"]
    assert found[0].verdict == "block" and found[pages].verdict == "allow"


def test_companions_of_seeds_block_a_site_without_any(spark):
    urls = ["http://royaljackpot.net/"] + [f"http://casinojackpot.net/royal/{i}" for i in range(20)] + [f"http://greenmeadow.org/news/{i}" for i in range(20)]
    found = judged(spark, urls)
    assert found[0].words == ["royal", "jackpot", "net"] and found[0].verdict == "block"
    assert found[30].verdict == "allow"


def test_best_split_beats_all_others():
    rng = np.random.default_rng(1)
    for _ in range(60):
        length, total = int(rng.integers(1, 8)), 1000
        pieces = {(a, b): int(rng.integers(1, 300)) for a in range(length) for b in range(a + 1, length + 1) if rng.random() < 0.4}

        def chance(ends):
            spans = zip([0, *ends], ends)
            return sum(max(math.log(pieces[s] / total) if s in pieces else -math.inf, -math.log(total) - (s[1] - s[0]) * math.log(10)) for s in spans)

        splits = [[*inner, length] for n in range(length) for inner in combinations(range(1, length), n)]
        found = url_filter.best_split(length, [(a, b, n) for (a, b), n in pieces.items()], total)
        assert chance(found) == pytest.approx(max(map(chance, splits)))
