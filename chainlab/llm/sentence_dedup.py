"""Removal of repeated passages by sliding spans of sentences.

Every run of consecutive sentences is hashed and joined over the whole corpus. Sentences that
lie in a run which stands earlier elsewhere are repeats; touching repeats form a passage, and
passages of enough words are cut, so that one copy of each stays in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from chainlab.llm.text import ALNUM, LOWER, Chunk, chunks, gram_hashes, span_hashes, word_bounds
from chainlab.session import cut_lineage

LONGEST = 12
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[[33, 46, 63]] = True


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def inner_cuts(words: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Which words start a new piece within their sentence, from the words' hashes and sentence numbers.

    These are the words with the smallest hash of any LONGEST consecutive words of a sentence. So no
    piece is longer, and a passage is cut alike wherever it stands, but for less than LONGEST words at either end.
    """
    if len(words) < LONGEST:
        return np.zeros(len(words), bool)
    words = words | np.uint64(1)
    least = _sliding(np.minimum, words, LONGEST)
    least[sentence[: len(least)] != sentence[LONGEST - 1 :]] = 0
    return _sliding(np.maximum, np.pad(least, LONGEST - 1), LONGEST) == words


def sentences(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of all texts of a chunk: byte ends, word counts, content hashes, and each text's first sentence.

    A sentence ends with a line, or after a full stop, question or exclamation mark before white
    space; one of LONGEST words or more counts as several, cut by inner_cuts. It reaches from the
    end of the one before, so that sentences cover the text; what follows the last word belongs to
    the last sentence. The hash is that of its lower-cased words and what stands between them.
    """
    data = LOWER[chunk.data]
    starts, ends, first = word_bounds(data, chunk.offsets, ALNUM)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(chunk.rows + 1, np.int64)
    stops = data == 10
    stops[:-1] |= _STOP[data[:-1]] & _SPACE[data[1:]]
    row = np.repeat(np.arange(chunk.rows), np.diff(first))
    before = np.concatenate([[0], np.cumsum(stops)])
    piece = before[starts]
    whole = np.concatenate([[True], (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])])
    opens = np.flatnonzero(whole | inner_cuts(span_hashes(data, starts, ends), np.cumsum(whole)))
    last = np.concatenate([opens[1:], [len(starts)]]) - 1
    at = np.flatnonzero(stops)
    stop = np.searchsorted(at, ends[last])  # the stop that ends the sentence, unless its text ends first
    close = np.where(stop < len(at), at[np.minimum(stop, len(at) - 1)] + 1 if len(at) else 0, len(data))
    close = np.minimum(close, chunk.offsets[row[last] + 1])
    part = np.flatnonzero(~whole[opens[1:]])
    close[part] = starts[opens[part + 1]]
    bounds = np.searchsorted(row[opens], np.arange(chunk.rows + 1))
    close[bounds[1:][np.diff(bounds) > 0] - 1] = chunk.offsets[1:][np.diff(bounds) > 0]
    return close, last - opens + 1, span_hashes(data, starts[opens], ends[last]), bounds


def sentence_runs(documents: DataFrame, length: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, run, place) for every run of ``length`` consecutive sentences; place counts sentences from 0."""

    def cut(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                _, _, hashes, bounds = sentences(chunk)
                runs = gram_hashes(hashes, length)
                row = np.repeat(np.arange(chunk.rows), np.diff(bounds))
                inside = np.flatnonzero(row[: len(runs)] == row[length - 1 :][: len(runs)])
                place = inside - bounds[row[inside]]
                ids = batch.column(0).take(pa.array(chunk.first + row[inside]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs[inside].view(np.int64)), pa.array(place.astype(np.int32))], ["id", "run", "place"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(cut, f"id {kind}, run long, place int")


def repeated_runs(documents: DataFrame, length: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs): each text's runs of sentences, with their places, whose first place in the corpus is another.

    First is the smallest id, then the smallest place. Each run is counted before the shuffle and
    only those found more than once are joined back.
    """
    runs = sentence_runs(documents, length, id_col=id_col, text_col=text_col)
    counted = runs.groupBy("run").agg(F.count("*").alias("copies"), F.min(F.struct("id", "place")).alias("first"))
    found = cut_lineage(counted.where("copies > 1"))  # dealt out anew, so that Spark can split the places of a frequent run
    again = runs.join(found.select("run", "first"), "run").where(~F.struct("id", "place").eqNullSafe(F.col("first")))
    return again.groupBy("id").agg(F.collect_list(F.struct("place", "run")).alias("runs"))


def remove_repeats(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 3, min_words: int = 25) -> DataFrame:
    """``documents`` with repeated passages cut from the texts, plus ``removed_words`` and ``removed_sentences`` (int).

    Columns keep their names, order and values; those already named like the two new ones make way for them. A NULL text stays NULL. Rows that share an id are
    versions of one document, which are not compared at equal places: copies of a row stay alike.
    Rows with a NULL id count as versions of one document too. Up to LONGEST words
    stay at either end of a passage that starts or stops within a sentence.
    """
    documents = documents.drop("removed_words", "removed_sentences")
    runs = repeated_runs(documents, length, id_col=id_col, text_col=text_col)
    columns = documents.columns
    renamed = documents.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)))
    key, text = columns.index(id_col), columns.index(text_col)
    joined = renamed.join(runs, renamed[f"c{key}"].eqNullSafe(runs["id"]), "left").drop("id")

    def rewrite(batches):
        for batch in batches:
            texts, cuts = batch.column(text), batch.column(batch.num_columns - 1)
            words, pieces = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.int32)
            hit = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False))
            new = {}
            for row in hit.tolist():
                for chunk in chunks(texts.slice(row, 1)):
                    kept, words[row], pieces[row] = _without(chunk, *(cuts[row].values.field(i).to_numpy() for i in (0, 1)), length, min_words)
                    if pieces[row]:
                        new[row] = kept
            if new:
                mask = np.zeros(batch.num_rows, bool)
                mask[list(new)] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array([new[r] for r in sorted(new)], texts.type))
            yield pa.RecordBatch.from_arrays([*(texts if i == text else batch.column(i) for i in range(len(columns))), pa.array(words), pa.array(pieces)], names)

    names = [f"c{i}" for i in range(len(columns))] + ["removed_words", "removed_sentences"]
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, documents.schema)) + ", removed_words int, removed_sentences int"
    return joined.mapInArrow(rewrite, schema).toDF(*columns, "removed_words", "removed_sentences")


def _without(chunk: Chunk, places: np.ndarray, runs: np.ndarray, length: int, min_words: int) -> tuple[str, int, int]:
    """One text without its repeated passages of at least min_words words, and the words and sentences cut."""
    ends, words, hashes, _ = sentences(chunk)
    own = gram_hashes(hashes, length).view(np.int64)
    fits = places < len(own)
    places = places[fits][own[places[fits]] == runs[fits]]
    repeated = np.zeros(len(ends), bool)
    for j in range(length):
        repeated[places + j] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    total = np.concatenate([[0], np.cumsum(words)])
    passages = [(a, b) for a, b in edges.reshape(-1, 2) if total[b] - total[a] >= min_words]
    data, kept, at = chunk.data.tobytes(), [], 0
    for a, b in passages:
        kept.append(data[at : ends[a - 1] if a else 0])
        at = ends[b - 1]
    kept.append(data[at:])
    return b"".join(kept).decode("utf-8", "replace"), int(sum(total[b] - total[a] for a, b in passages)), int(sum(b - a for a, b in passages))
