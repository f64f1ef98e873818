"""License notices in texts, by diagonal voting of word k-grams.

Every rolling k-gram of a text is joined to its places in the license templates. Hits of one
template that lie on the same diagonal (place in the text minus place in the template) belong
to one occurrence; close diagonals are merged, since an inserted or missing word shifts the rest.
The merged span is kept if enough of the template's k-grams stand in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from chainlab.llm.text import ALNUM, LOWER, chunks, gram_hashes, span_hashes, word_bounds

K = 2


@dataclass(frozen=True)
class Template:
    """Words of a notice and the label they show. Exact templates need every word in place."""

    label: str
    words: str
    exact: bool = False


#: Short names of licenses that count as a mention wherever their words stand together.
PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)

#: Openings of the license texts and of the usual notices.
NOTICES = (
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("gpl-notice", "this work is licensed under the gnu general public license version"),
    Template("apache-notice", "licensed under the apache license version"),
    Template("mit-notice", "released under the mit license"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
)


def _words(column: pa.Array):
    for chunk in chunks(column):
        data = LOWER[chunk.data]
        starts, ends, first = word_bounds(data, chunk.offsets, ALNUM)
        yield chunk, span_hashes(data, starts, ends), first


def template_grams(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """(gram, template, offset, grams) for each k-gram of each template; small, as templates are written by hand."""
    rows = []
    for number, template in enumerate(templates):
        for _, words, _ in _words(pa.array([template.words])):
            grams = gram_hashes(words, K).view(np.int64).tolist()
            rows += [(gram, number, offset, len(grams)) for offset, gram in enumerate(grams)]
    return documents.sparkSession.createDataFrame(rows, "gram long, template int, offset int, grams int")


def word_grams(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, place, gram) for every place in every text."""

    def cut(batches):
        for batch in batches:
            for chunk, words, first in _words(batch.column(1)):
                grams = gram_hashes(words, K)
                row = np.repeat(np.arange(chunk.rows), np.diff(first))
                inside = np.flatnonzero(row[: len(grams)] == row[K - 1 :][: len(grams)])
                ids = batch.column(0).take(pa.array(chunk.first + row[inside]))
                yield pa.RecordBatch.from_arrays([ids, pa.array((inside - first[row[inside]]).astype(np.int32)), pa.array(grams[inside].view(np.int64))], ["id", "place", "gram"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(cut, f"id {kind}, place int, gram long")


def count_words(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words) for every row."""

    def count(batches):
        for batch in batches:
            words = [np.diff(word_bounds(LOWER[c.data], c.offsets, ALNUM)[2]) for c in chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *words]))], ["id", "n_words"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(count, f"id {kind}, n_words long")


def find_notices(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, *, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.8, shift: int = 3) -> DataFrame:
    """(id, template, first_word, last_word, coverage) of each occurrence of a template in a text.

    ``shift`` is how far apart two diagonals may lie to be merged. first_word is where the
    template's first word stands or would stand. Rows with the same id are read as one.
    """
    grams = F.broadcast(template_grams(documents, templates))
    hits = word_grams(documents, id_col, text_col).join(grams, "gram")
    diagonals = (hits.groupBy("id", "template", (F.col("place") - F.col("offset")).alias("diagonal"))
                 .agg(F.count_distinct("offset").alias("votes"), F.collect_set("offset").alias("offsets"), F.first("grams").alias("grams"), F.max("place").alias("last")))
    exact = F.array(*(F.lit(t.exact) for t in templates))[F.col("template")]
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > F.when(exact, 0).otherwise(shift)).cast("int"), F.lit(1))
    merged = (diagonals.withColumn("span", F.sum(apart).over(order)).groupBy("id", "template", "span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("found"), F.first("grams").alias("grams"),
                   F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("first_word"), F.max(F.col("last") + K - 1).alias("last_word")))
    share = F.col("found") / F.col("grams")
    return merged.where(share >= F.when(exact, 1.0).otherwise(coverage)).select("id", "template", "first_word", "last_word", share.alias("coverage"))


def scan_licenses(documents: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of ``phrases``, first_word and last_word are the smallest and largest
    start among them, and base_labels their labels; labels adds those of ``notices``. score is the
    share of the words in the closest notice that were found, 1 for a phrase, 0 without either.
    """
    templates = tuple(phrases) + tuple(notices)
    label = F.array(*(F.lit(t.label) for t in templates))[F.col("template")]
    base = F.col("template") < len(phrases)
    per_text = find_notices(documents, templates, id_col=id_col, text_col=text_col).groupBy("id").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"), F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, label))), ",").alias("base_labels"), F.array_join(F.sort_array(F.collect_set(label)), ",").alias("labels"), F.max("coverage").alias("score"))
    words = count_words(documents, id_col, text_col)
    joined = words.join(per_text.withColumnRenamed("id", "found_id"), F.col("id").eqNullSafe(F.col("found_id")), "left")
    return joined.select(F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                         F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
