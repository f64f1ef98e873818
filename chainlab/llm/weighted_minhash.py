"""Document fingerprints by consistent weighted sampling of words.

Each sample draws, for every distinct word of a text, gamma and uniform variates that depend only
on the word and the sample's number, and keeps the word whose weighted draw is smallest. Two texts
agree in a sample with a probability equal to the generalised Jaccard similarity of their word
counts. The kept draw itself serves as the word's mark, so a fingerprint is a row of minima.
Everything is made of built-in functions; short polynomials stand for logarithms and exponentials,
since a draw only has to be the same wherever the same word has the same weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

SAMPLES = 32
NO_WORD = 1e-6  # weight of the empty word, which every text has
_MOST, _SHIFT = 27.0, 22  # logarithms of weights and draws lie within these bounds of a long's bits
#: Polynomials for -ln(1 - x) / x on [0, 0.5] and 2 ** -x on [0, 1], lowest power first.
_LOG = (0.999986, 0.501148, 0.311786, 0.407311, -0.309467, 0.83828)
_EXP = (0.9999999, -0.693142, 0.2401743, -0.0552914, 0.0092063, -0.0009472)


def _polynomial(x: Column, terms: tuple[float, ...]) -> Column:
    value = F.lit(terms[-1])
    for term in terms[-2::-1]:
        value = x * value + term
    return value


def _zeros(bits: Column, place: int) -> Column:
    """How many of the 12 bits from ``place`` on are zero before the first that is set."""
    run = F.shiftrightunsigned(bits, place).bitwiseAND(F.lit(4095)).bitwiseOR(F.lit(4096))
    return F.bit_count((run - 1).bitwiseAND(F.bitwise_not(run)))


def _half(bits: Column, place: int) -> Column:
    """18 bits from ``place`` on as a number between 0 and 0.5."""
    return (F.shiftrightunsigned(bits, place).bitwiseAND(F.lit(262143)) + 0.5) / 524288.0


def weighted_draws(words: DataFrame, *keys: str) -> DataFrame:
    """keys and ``draw`` for rows with word, log_weight and sample.

    An exponential variate is a number of halvings, the zeros that start some random bits, plus the
    logarithm of a uniform variate in [0.5, 1]; two of them make a gamma(2, 1) variate. The steps
    are columns of their own, so that each is computed once and the JVM can compile them.
    """
    rows = words.select(*keys, "log_weight", F.xxhash64("word", "sample").alias("p"), F.xxhash64("sample", "word").alias("q"),
                        ((F.hash("word", "sample").bitwiseAND(F.lit(1048575)) + 0.5) / 1048576.0).alias("offset"))
    parts = [(make(F.col(bits))).alias(f"{bits}{part}") for bits in "pq" for part, make in (("z", lambda x: _zeros(x, 0) + _zeros(x, 30)), ("x", lambda x: _half(x, 12)), ("y", lambda x: _half(x, 42)))]
    rows = rows.select(*keys, "log_weight", "offset", *parts)
    rate, level = (F.col(f"{g}z") * math.log(2) + F.col(f"{g}x") * _polynomial(F.col(f"{g}x"), _LOG) + F.col(f"{g}y") * _polynomial(F.col(f"{g}y"), _LOG) for g in "pq")
    rows = rows.select(*keys, "log_weight", "offset", rate.alias("rate"), level.alias("level"))
    step = F.floor(F.col("log_weight") / F.col("rate") + F.col("offset")) - F.col("offset") + 1
    rows = rows.select(*keys, "level", (F.least(F.col("rate") * step, F.lit(_MOST)) / math.log(2) + _SHIFT).alias("halvings"))
    rows = rows.select(*keys, "level", F.floor("halvings").cast("int").alias("whole"), (F.col("halvings") - F.floor("halvings")).alias("rest"))
    return rows.select(*keys, (F.col("level") * _polynomial(F.col("rest"), _EXP) / F.call_function("shiftleft", F.lit(1).cast("long"), F.col("whole"))).alias("draw"))


def word_weights(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, word, log_weight) for each distinct word of a text, by hash.

    Every text also has the empty word, with a weight that only matters where there is no other. The texts are dealt out by id once, unless they are
    already; repeated rows are counted then, and do not add to the weights.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    counted = rows.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("id", "text_hash")))
    spaced = F.translate(F.lower("text"), "\t\n\x0b\x0c\r", "     ")
    words = counted.select("id", "text_hash", "copies", F.explode(F.split(F.concat(spaced, F.lit(" ")), " ")).alias("word"))
    weights = words.groupBy("id", "text_hash", "copies", F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    empty = F.xxhash64(F.lit(""))
    return weights.select("id", "text_hash", "word", F.when(F.col("word") == empty, math.log(NO_WORD)).otherwise(F.ln(F.col("n") / F.col("copies"))).alias("log_weight"))


def fingerprints(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(id, text_hash, signature): an array of ``samples`` longs for each distinct pair of id and text.

    Equal texts have equal signatures. NULL counts as the empty text. text_hash, the xxhash64 of
    the text, tells apart texts that share an id; repeated rows give one row.
    """
    words = word_weights(documents, id_col, text_col).withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
    least = weighted_draws(words, "id", "text_hash", "sample").groupBy("id", "text_hash", "sample").agg(F.min("draw").alias("draw"))
    marks = least.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("sample", F.xxhash64("draw").alias("mark")))).alias("marks"))
    return marks.select(F.col("id").alias(id_col), "text_hash", F.col("marks.mark").alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two signatures agree: an estimate of the generalised Jaccard similarity."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same) / F.size(a)
