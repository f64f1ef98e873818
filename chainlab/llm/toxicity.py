"""Toxic passages by maximum-scoring segments over term log-odds.

Terms are the stems of lower-cased words, their first characters, so that the forms of a word
share their evidence. A term's score is its log-odds between toxic and clean labelled texts under an
informative Dirichlet prior: the term's frequency in the whole corpus. It is taken at the end
of its confidence interval that lies nearer to zero, so that chance findings stay small; terms
without a significant score are neutral, and each word costs a small drift. One linear scan then
yields all disjoint maximal segments of a text, and extreme-value statistics turn their scores
into how many such segments chance would give in a text of that length. A logistic curve
fitted on the labelled texts maps that evidence to a probability. Texts of any length are scanned
whole, in time that grows with their length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from chainlab.llm.text import ALNUM, chunks, filter_batches, mix, span_hashes, word_bounds
from chainlab.session import cut_lineage

STEM = 5  # characters
PRIOR_WORDS = 100.0  # spread over the terms by their share of the corpus
PRIOR_EACH = 0.2
MIN_Z = 2.5
CONFIDENCE = 1.96
DRIFT = 0.05
MAX_LABELLED = 50_000

_SEGMENT = "struct<first_word:int,last_word:int,score:double,expected:double>"


@dataclass(frozen=True)
class TermScores:
    """Scores of the significant terms (sorted by hash) and the constants of the extreme-value law."""

    terms: np.ndarray
    scores: np.ndarray
    rate: float
    density: float


def _words(column: pa.Array) -> Iterator[tuple]:
    """Each chunk with the hashes of its words' stems and each text's first word."""
    for chunk in chunks(pc.utf8_lower(column)):
        starts, ends, first = word_bounds(chunk.data, chunk.offsets, ALNUM)
        characters = np.concatenate([np.flatnonzero(chunk.data & 0xC0 != 0x80), np.full(STEM, len(chunk.data))])
        stems = np.minimum(ends, characters[np.searchsorted(characters, starts) + STEM])
        yield chunk, span_hashes(chunk.data, starts, stems), first


def _term_counts(texts: DataFrame) -> DataFrame:
    """Per term: its count in all texts, and how many toxic and clean labelled texts hold it. texts: text, label."""

    def count(batches):
        totals = np.zeros((0,), np.uint64), np.zeros((0, 3), np.int64)
        for batch in batches:
            labels = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
            for chunk, terms, first in _words(batch.column(0)):
                label = np.repeat(labels[chunk.first : chunk.first + chunk.rows], np.diff(first))
                row = np.repeat(np.arange(chunk.rows, dtype=np.uint64), np.diff(first))
                known = np.flatnonzero(label >= 0)
                known = known[np.unique(mix(terms[known] + mix(row[known] + np.uint64(1))), return_index=True)[1]]  # a term once a text
                keys, place = np.unique(terms, return_inverse=True)
                rows = np.stack([np.bincount(place[keep], minlength=len(keys)) for keep in (slice(None), known[label[known] == 1], known[label[known] == 0])], axis=1)
                both, place = np.unique(np.concatenate([totals[0], keys]), return_inverse=True)
                sums = np.zeros((len(both), 3), np.int64)
                np.add.at(sums, place, np.concatenate([totals[1], rows]))
                totals = both, sums
                if len(both) > 1_000_000:
                    yield _count_batch(totals)
                    totals = np.zeros((0,), np.uint64), np.zeros((0, 3), np.int64)
        yield _count_batch(totals)

    counts = texts.mapInArrow(count, "term long, corpus long, toxic long, clean long")
    return counts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("corpus", "toxic", "clean")))


def _count_batch(totals) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(totals[0].view(np.int64)), *(pa.array(totals[1][:, i]) for i in range(3))], ["term", "corpus", "toxic", "clean"])


def learn_term_scores(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                      max_labelled: int = MAX_LABELLED) -> TermScores:
    """Learn term scores from ``labels`` (id, 0/1 label) and the word counts of all ``documents``.

    At most ``max_labelled`` labelled rows are used, those with the smallest id hashes; this bounds
    the broadcast side of the join. Rows with a NULL id or label teach nothing. The model keeps
    every significant term of the labelled texts, so that it is bounded by them as well.
    """
    sample = labelled_sample(labels, id_col, label_col, max_labelled)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id", "left")
    counts = cut_lineage(_term_counts(texts.select("text", "label")))
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("corpus", "toxic", "clean"))).first()
    prior = F.lit(PRIOR_WORDS / max(total.corpus, 1)) * F.col("corpus") + PRIOR_EACH
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (total.toxic + PRIOR_WORDS - in_toxic)) - F.log(in_clean / (total.clean + PRIOR_WORDS - in_clean))
    error = F.sqrt(1 / in_toxic + 1 / in_clean)
    cautious = F.signum(odds) * F.greatest(F.abs(odds) - CONFIDENCE * error, F.lit(0.0))
    scored = counts.where("toxic + clean > 0").select("term", cautious.alias("score"), (in_clean / (total.clean + PRIOR_WORDS)).alias("share"), (odds / error).alias("z"))
    kept = scored.where(F.abs("z") >= MIN_Z).orderBy("term").toPandas()
    terms, scores, share = kept["term"].to_numpy(np.int64).view(np.uint64), kept["score"].to_numpy(float), kept["share"].to_numpy(float)
    order = np.argsort(terms)
    rate = _decay_rate(scores - DRIFT, share)
    gain = float((share * np.exp(rate * (scores - DRIFT)) * (scores > DRIFT)).sum())
    return TermScores(terms[order], scores[order], rate, max(gain, 1e-9))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, at_most: int) -> DataFrame:
    """One (id, label) row per labelled id, at most ``at_most`` of them; of conflicting labels the larger."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    one = known.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    return one.orderBy(F.xxhash64("id"), "id").limit(at_most)


def _decay_rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 over clean words: the tail of segment scores falls at this rate."""
    rest = max(0.0, 1.0 - share.sum())
    excess = lambda rate: float((share * np.exp(np.minimum(rate * scores, 700))).sum()) + rest * math.exp(-rate * DRIFT) - 1
    low, high = 0.0, 1.0
    if not (scores > 0).any():
        return 1.0
    while excess(high) < 0 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(high, 1e-3)


def maximal_segments(steps: list[float], gaps: list[float]) -> list[tuple[int, int, float]]:
    """All disjoint maximal-scoring segments, in linear time.

    steps are the positive scores in order and gaps[i] <= 0 the sum of what lies before step i.
    Returns (first step, last step, score) of each segment, in order.
    """
    # Candidates: first step, last step, sum before it, sum through it, and the nearest earlier
    # candidate with a smaller sum before it, which is all that a search has to look at next.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, (step, gap) in enumerate(zip(steps, gaps)):
        first, left = i, total + gap
        total = right = left + step
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            first, _, left, _, before = found[j]
            del found[j:]
            j = before
        found.append((first, i, left, right, j))
    return [(first, last, right - left) for first, last, left, right, _ in found]


def _scan(column: pa.Array, model: TermScores) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's evidence and number of segments, and (first word, last word, score, expected) of all segments in order."""
    evidence, counts, found = np.zeros(len(column)), np.zeros(len(column), np.int64), [np.zeros((0, 4))]
    for chunk, terms, first in _words(column) if len(model.terms) else ():
        place = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
        scores = np.where(model.terms[place] == terms, model.scores[place], 0.0) - DRIFT
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        hits = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(hits, first)
        for row in np.flatnonzero(np.diff(bounds)):
            at = hits[bounds[row] : bounds[row + 1]]
            gaps = sums[at] - np.concatenate([[sums[first[row]]], sums[at[:-1] + 1]])
            begin, end, score = np.array(maximal_segments(scores[at].tolist(), gaps.tolist())).T
            expected = model.density * (first[row + 1] - first[row]) * np.exp(-np.minimum(model.rate * score, 700))
            found.append(np.stack([at[begin.astype(int)] - first[row], at[end.astype(int)] - first[row], score, expected], axis=1))
            counts[chunk.first + row] = len(score)
            evidence[chunk.first + row] = np.maximum(0.0, -np.log(np.maximum(expected, 1e-300))).sum()
    return evidence, counts, np.concatenate(found)


def find_toxic_segments(documents: DataFrame, model: TermScores, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``evidence`` (double, 0 without any segment) and ``segments``, the text's toxic passages.

    A segment has its first and last word (from 0), its score and the number of such segments
    expected by chance. NULL and empty texts have no segments.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in batches:
            evidence, counts, found = _scan(batch.column(1), shared.value)
            fields = [pa.array(found[:, 0].astype(np.int32)), pa.array(found[:, 1].astype(np.int32)), pa.array(found[:, 2]), pa.array(found[:, 3])]
            segments = pa.StructArray.from_arrays(fields, ["first_word", "last_word", "score", "expected"])
            bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(evidence), pa.ListArray.from_arrays(bounds, segments)], [id_col, "evidence", "segments"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, evidence double, segments array<{_SEGMENT}>")


def fit_probability(evidence: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> tuple[float, float]:
    """Intercept and slope of the logistic curve from log(1 + evidence) to the label, by Newton steps over a histogram."""
    sample = labelled_sample(labels, id_col, label_col, max_labelled)
    bins = (evidence.select(F.col(id_col).alias("id"), F.round(F.log1p("evidence"), 2).alias("x")).join(F.broadcast(sample), "id")
            .groupBy("x").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).toPandas())
    x, n, y = (bins[c].to_numpy(float) for c in ("x", "n", "toxic"))
    weights = np.zeros(2)
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - n * p) - 0.01 * weights
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), max(0.0, float(weights[1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[TermScores, float, float]:
    """Term scores, and intercept and slope of the curve from evidence to probability, learnt from ``labels`` only."""
    model = learn_term_scores(documents, labels, id_col=id_col, text_col=text_col, label_col=label_col)
    sample = labelled_sample(labels, id_col, label_col, MAX_LABELLED).select(F.col("id").alias(id_col))
    known = documents.select(id_col, text_col).join(F.broadcast(sample), id_col, "left_semi")
    return model, *fit_probability(find_toxic_segments(known, model, id_col=id_col, text_col=text_col), labels, id_col=id_col, label_col=label_col)


def score_toxicity(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Per row of ``documents``: id, ``score`` (probability that the text is toxic) and ``segments``.

    Learns from ``labels`` only. Repeated ids give repeated rows; without any toxic label every
    text gets the same score. A NULL text is scored like an empty one.
    """
    model, intercept, slope = learn_toxicity(documents, labels, id_col=id_col, text_col=text_col, label_col=label_col)
    score = 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * F.log1p("evidence"))))
    return find_toxic_segments(documents, model, id_col=id_col, text_col=text_col).select(id_col, score.alias("score"), "segments")


def remove_toxic(documents: DataFrame, labels: DataFrame, *, from_score: float, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``documents`` without the rows whose score is ``from_score`` or more.

    Each row is judged by its own text, also if its id is NULL or repeated; all columns stay as they are.
    """
    model, intercept, slope = learn_toxicity(documents, labels, id_col=id_col, text_col=text_col, label_col=label_col)
    shared, place = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            evidence = _scan(batch.column(place), shared.value)[0]
            yield batch.filter(pa.array(1 / (1 + np.exp(-(intercept + slope * np.log1p(evidence)))) < from_score))

    return filter_batches(documents, keep)
