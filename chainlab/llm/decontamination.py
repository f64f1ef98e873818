"""Benchmark items inside documents, also when edited, by a random-walk embedding and bit sampling.

Items and item-sized windows of a document are sequences of words. A shared random walk over each
sequence repeats or skips words by their hashes, which turns a small edit distance into a small
Hamming distance between the embedded sequences. Keys of a few sampled positions, repeated over
several walks, then find the windows close to an item with high probability, and an exact edit
distance decides.

Windows are only embedded where they can match at all: d edits break at most 3d of an item's
three-word runs, so a window with fewer shared runs than that leaves is further away than d.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chainlab.llm.text import ALNUM, LOWER, chunks, filter_batches, gram_hashes, mix, span_hashes, word_bounds

RUN = 3
WALKS = 4
KEYS_PER_WALK = 10
SAMPLED = 4
SIZE_RATIO = 1.25
_ODD = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0)


@dataclass(frozen=True)
class SizeClass:
    """Items of similar length with their sampled keys, one sorted table for all keys."""

    items: list[np.ndarray]
    numbers: np.ndarray
    shortest: int
    reach: int  # words in which a match shows its runs
    needed: int  # runs that the worst match still shares
    positions: np.ndarray
    keys: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class Benchmark:
    """A block of benchmark items, ready to be looked for."""

    ids: list
    runs: np.ndarray  # a table of bits: which hashed runs occur in an item
    classes: list[SizeClass]


def allowed_edits(words: int, similarity: float) -> int:
    """Word edits that still count as a match; few enough that an unbroken run remains."""
    return max(0, min(int((1 - similarity) * words + 1e-9), (words - RUN) // RUN))


def embed(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, walk: int, positions: np.ndarray) -> np.ndarray:
    """Words at the given steps of one random walk from each start; after the end comes a filler."""
    at, out = starts.copy(), np.empty((len(positions), len(starts)), np.uint64)
    wanted = {int(step): i for i, step in enumerate(positions)}
    last = len(words) - 1
    for step in range(int(positions.max()) + 1):
        word = np.where(at < ends, words[np.minimum(at, last)], _END)
        if step in wanted:
            out[wanted[step]] = word
        salt = np.uint64(((walk << 32) + 2 * step + 1) * int(_ODD) % (1 << 64))
        at = at + (((word ^ salt) * _ODD) >> np.uint64(63)).astype(np.int64)
    return out


def sampled_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """One row of keys for each walk and sample: the hash of the words at its positions."""
    rows = []
    for walk in range(WALKS):
        steps, place = np.unique(positions[walk], return_inverse=True)
        seen = embed(words, starts, ends, walk, steps)
        for j, sample in enumerate(place.reshape(positions[walk].shape)):
            key = np.full(len(starts), np.uint64(walk * KEYS_PER_WALK + j + 1))
            for i in sample:
                key = key * _ODD + seen[i]
            rows.append(mix(key))
    return np.array(rows)


def prepare(ids: list, texts: pa.Array, similarity: float) -> Benchmark:
    """Index a block of items. Items of fewer words than one run cannot show a leak and never match."""
    items = []
    for chunk in chunks(texts):
        data = LOWER[chunk.data]
        starts, ends, first = word_bounds(data, chunk.offsets, ALNUM)
        items += np.split(span_hashes(data, starts, ends), first[1:-1])
    usable = sorted((i for i in range(len(items)) if len(items[i]) >= RUN), key=lambda i: len(items[i]))
    runs = np.unique(np.concatenate([gram_hashes(items[i], RUN) for i in usable])) if usable else np.zeros(0, np.uint64)
    table = np.zeros(1 << max(16, int(32 * len(runs)).bit_length()), bool)
    table[runs >> np.uint64(65 - len(table).bit_length())] = True
    classes = []
    while usable:
        shortest = len(items[usable[0]])
        group = [i for i in usable if len(items[i]) <= SIZE_RATIO * shortest]
        usable = usable[len(group) :]
        longest = len(items[group[-1]])
        rng = np.random.default_rng(shortest)
        steps = max(SAMPLED, int(1.5 * shortest))
        positions = np.array([[rng.choice(steps, SAMPLED, replace=False) for _ in range(KEYS_PER_WALK)] for _ in range(WALKS)])
        words = np.concatenate([items[i] for i in group])
        ends = np.cumsum([len(items[i]) for i in group])
        keys = sampled_keys(words, ends - [len(items[i]) for i in group], ends, positions)
        owners = np.tile(np.arange(len(group)), len(keys))
        order = np.argsort(keys.ravel(), kind="stable")
        needed = min(len(items[i]) - RUN + 1 - RUN * allowed_edits(len(items[i]), similarity) for i in group)
        classes.append(SizeClass([items[i] for i in group], np.array(group), shortest, longest + allowed_edits(longest, similarity), max(1, needed), positions, keys.ravel()[order], owners[order]))
    return Benchmark(ids, table, classes)


def edit_distances(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of texts, the fewest edits that turn the item into some stretch of it, and where that stretch ends."""
    width = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), texts.shape[1] + 1), np.int64)
    for word in item:
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (texts != word))
        row = np.minimum.accumulate(new - width, axis=1) + width
    end = row.argmin(axis=1)
    return row[np.arange(len(row)), end], end


def _matches(column: pa.Array, benchmark: Benchmark, similarity: float) -> list[tuple[int, int, int, int]]:
    """(row, item number, last word of the match, edits) of the best match of each row and item."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    shift = np.uint64(65 - len(benchmark.runs).bit_length())
    for chunk in chunks(column) if benchmark.classes else ():
        data = LOWER[chunk.data]
        starts, ends, first = word_bounds(data, chunk.offsets, ALNUM)
        words = span_hashes(data, starts, ends)
        shared = np.concatenate([[0], np.cumsum(benchmark.runs[gram_hashes(words, RUN) >> shift], dtype=np.int32)]) if len(words) >= RUN else np.zeros(1, np.int32)
        for group in benchmark.classes:
            reach = group.reach - RUN + 1
            upper = np.concatenate([shared[reach:], np.full(min(reach, len(shared)), shared[-1])])[: len(shared)]
            windows = np.flatnonzero(upper - shared >= group.needed)
            if not len(windows):
                continue
            row = np.searchsorted(first, windows, side="right") - 1
            keys = sampled_keys(words, windows, first[row + 1], group.positions)
            low, high = (np.searchsorted(group.keys, keys.ravel(), side=side) for side in ("left", "right"))
            counts = high - low
            window = np.repeat(np.tile(np.arange(len(windows)), len(keys)), counts)
            owner = group.owners[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            places = np.unique(np.stack([owner, row[window], windows[window] // max(1, group.shortest // 2)]), axis=1)
            for item in np.unique(places[0]):
                wanted = group.items[item]
                _, at, block = places[:, places[0] == item]
                half = max(1, group.shortest // 2)
                index = (block * half - half)[:, None] + np.arange(3 * half + group.reach)
                inside = (index >= first[at][:, None]) & (index < first[at + 1][:, None])
                edits, end = edit_distances(wanted, np.where(inside, words[np.clip(index, 0, len(words) - 1)], _END))
                for i in np.flatnonzero(edits <= allowed_edits(len(wanted), similarity)):
                    pair = chunk.first + int(at[i]), int(group.numbers[item])
                    found = int(edits[i]), int(index[i, 0] + end[i] - 1 - first[at[i]])
                    best[pair] = min(best.get(pair, found), found)
    return [(row, item, last, edits) for (row, item), (edits, last) in sorted(best.items())]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, similarity: float, per_block: int) -> list:
    """The items in broadcast blocks of about per_block items each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    count = max(1, -(-items.count() // per_block))
    for i in range(count):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i).toArrow().combine_chunks()
        texts = block.column("text").combine_chunks() if block.num_rows else pa.array([], pa.string())
        yield spark.sparkContext.broadcast(prepare(block.column("id").to_pylist(), texts, similarity))


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               similarity: float = 0.8, items_per_block: int = 20_000) -> DataFrame:
    """(id, item id, last_word, edits, similarity) for each document and benchmark item it holds.

    A match has at most (1 - similarity) word edits per item word. The best match is reported, by
    its last word in the document, from 0. Large benchmarks are looked for in blocks of items.
    NULL and empty texts match nothing; repeated rows are reported once each.
    """
    kinds = documents.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"`{id_col}` {kinds[0]}, `{item_id_col}` {kinds[1]}, last_word int, edits int, similarity double"
    found = None
    for block in _blocks(benchmark, item_id_col, item_text_col, similarity, items_per_block):

        def search(batches, block=block):
            items = block.value
            lengths = {int(n): len(words) for group in items.classes for n, words in zip(group.numbers, group.items)}
            item_type = pa.int64() if kinds[1] == "bigint" else None
            for batch in batches:
                hits = _matches(batch.column(1), items, similarity)
                if hits:
                    row, item, last, edits = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array([items.ids[i] for i in item], item_type), pa.array(last, pa.int32()), pa.array(edits, pa.int32()),
                         pa.array([1 - e / lengths[i] for e, i in zip(edits, item)])], [id_col, item_id_col, "last_word", "edits", "similarity"])

        part = documents.select(id_col, text_col).mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def remove_leaks(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                 similarity: float = 0.8, items_per_block: int = 20_000) -> DataFrame:
    """``documents`` without the rows that hold a benchmark item; all columns stay as they are."""
    place = documents.columns.index(text_col)
    for block in _blocks(benchmark, item_id_col, item_text_col, similarity, items_per_block):

        def keep(batches, block=block):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in _matches(batch.column(place), block.value, similarity)]] = False
                yield batch.filter(pa.array(clean))

        documents = filter_batches(documents, keep)
    return documents
