"""Allow or block URLs by editorial rules, and elsewhere by the words their names are made of.

Names in hosts and paths are often words run together. Each distinct name is split into its most
likely words by a unigram model of the pages' own text, and a multinomial naive Bayes classifier
scores the words of host and path. It learns from the URLs that hold a seed word of unwanted
sites, against all others, and so finds the words that go with the seeds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from chainlab.llm.text import LOWER, chunks, span_hashes, word_bounds
from chainlab.session import cut_lineage

#: Words that mark a site as unwanted by themselves.
SEEDS = ("adult", "casino", "cheap", "porn", "pills", "poker", "spam", "viagra", "warez", "xxx")
LONGEST_WORD = 20
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = True


@dataclass(frozen=True)
class Rule:
    """Fits a host and all its subdomains where the URL's path starts with the rule's."""

    verdict: str
    site: str  # host/path

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


def url_host(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or NULL. For lists of up to some thousand rules."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(len(r.site)).alias("length"), F.lit(r.site).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def word_counts(texts: DataFrame) -> DataFrame:
    """(word hash, count) over all lower-cased a-z words of a one-column frame of texts."""

    def count(batches):
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                data = LOWER[chunk.data]
                starts, ends, _ = word_bounds(data, chunk.offsets, _LETTERS)
                short = ends - starts <= LONGEST_WORD
                words, counts = np.unique(span_hashes(data, starts[short], ends[short]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def best_split(length: int, pieces: Sequence[tuple[int, int, int]], total: int) -> list[int]:
    """Ends of the most likely words of a name, from (start, end, count) of its known pieces.

    An unknown stretch is taken to be ten times less likely for each letter it has.
    """
    by_end: dict[int, list[tuple[int, float]]] = {}
    for start, end, count in pieces:
        by_end.setdefault(end, []).append((start, math.log(count / total)))
    best, back = [0.0] + [-math.inf] * length, [0] * (length + 1)
    for end in range(1, length + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            score = best[start] - math.log(total) - (end - start) * math.log(10)
            if score > best[end]:
                best[end], back[end] = score, start
        for start, chance in by_end.get(end, ()):
            if best[start] + chance > best[end]:
                best[end], back[end] = best[start] + chance, start
    ends = [length] if length else []
    while ends and back[ends[-1]]:
        ends.append(back[ends[-1]])
    return ends[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for each distinct ``name``, split by the counts of its known substrings."""

    def pieces(batches):
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                starts = np.concatenate([np.arange(a, b) for a, b in zip(chunk.offsets, chunk.offsets[1:])] or [np.zeros(0, np.int64)])
                row = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))
                for size in range(1, LONGEST_WORD + 1):
                    fits = starts + size <= chunk.offsets[row + 1]
                    at, of = starts[fits], row[fits]
                    if len(at):
                        first = (at - chunk.offsets[of]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(chunk.first + of)), pa.array(first), pa.array(first + np.int32(size)), pa.array(span_hashes(chunk.data, at, at + size).view(np.int64))], ["name", "start", "end", "word"])

    total = int(counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) + 1

    def split(batches):
        for batch in batches:
            words = []
            for name, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ends = best_split(len(name), [(p["start"], p["end"], p["n"]) for p in known], total)
                words.append([name[a:b] for a, b in zip([0, *ends], ends)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    found = names.select("name").mapInArrow(pieces, "name string, start int, end int, word long").join(counts, "word", "left")
    known = found.groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("start", "end", "n"))).alias("known"))
    return known.mapInArrow(split, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, id_col: str = "page_id", url_col: str = "url", text_col: str = "html", seeds: Sequence[str] = SEEDS) -> DataFrame:
    """Per row: id, host, path, rule, verdict (allow or block), score and words, in the order of the URL.

    The longest fitting rule decides; without one, the classifier blocks from a score of 0.5, the
    probability that the URL belongs with the seeds. Without any seed in the table nothing is
    blocked by score. A URL that is NULL or has no host is allowed unless its path says otherwise.
    """
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    plain = pages.select(F.regexp_replace(text_col, r"<[^>]*>", " "))
    names = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit("([a-z]+)"), 1)
    sites = parsed.select("host", "path").distinct()
    parts = sites.select("host", "path", F.posexplode(names).alias("at", "name"))
    counts = cut_lineage(word_counts(plain))  # not of the names: one on many pages would count as a word of its own
    words = cut_lineage(split_names(parts.select("name").distinct(), counts))
    split = parts.join(words, "name").groupBy("host", "path").agg(F.array_sort(F.collect_list(F.struct("at", "words"))).alias("split"))
    known = cut_lineage(split.select("host", "path", F.flatten("split.words").alias("words")))
    unwanted = F.arrays_overlap("words", F.array(*(F.lit(s) for s in seeds)))
    sizes = known.agg(F.count_if(unwanted), F.count_if(~unwanted)).first()
    each = known.select("host", "path", unwanted.alias("unwanted"), F.posexplode("words").alias("place", "word"))
    learnt = cut_lineage(each.groupBy("word").agg(F.count_if("unwanted").alias("blocked"), F.count_if(~F.col("unwanted")).alias("allowed")))
    blocked, allowed, distinct = learnt.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("allowed"), F.lit(0)), F.count("*")).first()
    odds = F.log((F.col("blocked") + 1) / (blocked + distinct + 1)) - F.log((F.col("allowed") + 1) / (allowed + distinct + 1))
    prior = math.log((sizes[0] + 1) / (sizes[1] + 1)) if sizes[0] else -math.inf
    weighed = each.join(learnt.select("word", odds.alias("odds")), "word").groupBy("host", "path").agg(F.array_sort(F.collect_list(F.struct("place", "word", "odds"))).alias("each"))
    total = F.aggregate("each.odds", F.lit(prior), lambda a, b: a + b)
    scored = weighed.select("host", "path", F.col("each.word").alias("words"), (1 / (1 + F.exp(-total))).alias("score"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.join(scored, ["host", "path"], "left").withColumn("fits", rule).withColumn("score", F.coalesce("score", F.lit(0.0)))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce("fits.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score", "words")
