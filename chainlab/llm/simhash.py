"""SimHash near-duplicates within a small Hamming distance, found by pigeonring filtering.

With a maximum distance t, a fingerprint is cut into t + 1 segments that form a ring. Two
fingerprints within t bits have a start segment from which every chain of l segments differs
in at most l - 1 bits, the chain's share of the budget. So the first segment of such a chain is
equal and the second differs in at most one bit: these two make the bucket keys, which each
fingerprint enters exactly and with every single bit of the second segment flipped. Members of
a bucket must pass the longer chains before their full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from chainlab.llm.graph import connected_components
from chainlab.llm.text import chunks
from chainlab.session import cut_lineage

BITS = 64
SEED = 42
BLOCK = 2048  # members of a bucket that are compared at once
_SHINGLES = 1 << 16


def fingerprint(text: bytes, words_each: int) -> int:
    """SimHash of UTF-8 text: a bit is set if more than half of the shingle hashes have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(words_each, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1 :]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _SHINGLES):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + _SHINGLES].tolist(), ends[i : i + _SHINGLES].tolist())]
        octets = np.array(part, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words_each: int = 4) -> DataFrame:
    """Per row: id and ``fingerprint`` (long). A NULL text counts as empty."""

    def compute(batches):
        for batch in batches:
            out = np.zeros(batch.num_rows, np.uint64)
            for chunk in chunks(batch.column(1)):
                data, ends = chunk.data.tobytes(), chunk.offsets.tolist()
                for row in range(chunk.rows):
                    out[chunk.first + row] = fingerprint(data[ends[row] : ends[row + 1]], words_each)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], [id_col, "fingerprint"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(compute, f"`{id_col}` {kind}, fingerprint long")


def _segments(distance: int) -> list[int]:
    """Bit masks of distance + 1 consecutive segments."""
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_keys(prints: DataFrame, distance: int) -> DataFrame:
    """(start, key, fingerprint) for each bucket that a fingerprint enters."""
    masks = _segments(distance)
    entries = []
    for start, mask in enumerate(masks):
        second = masks[(start + 1) % len(masks)] if distance else 0
        flips = [0] + [1 << bit for bit in range(BITS) if second >> bit & 1 and distance]
        entries += [f"struct({start} AS start, {_signed(mask | second)}L AS mask, {_signed(flip)}L AS flip)".replace(f"{-(1 << 63)}L", "shiftleft(1L, 63)") for flip in flips]
    keys = prints.select("fingerprint", F.expr(f"inline(array({', '.join(entries)}))"))
    return keys.select("start", F.expr("xxhash64(start, (fingerprint & mask) ^ flip)").alias("key"), "fingerprint")


def linked(a: np.ndarray, b: np.ndarray, start: np.ndarray | int, distance: int) -> np.ndarray:
    """Whether pairs pass every chain from their start segment; the last chain is the full distance."""
    masks = np.array(_segments(distance), np.uint64)
    differing = a ^ b
    passed, total = np.ones(differing.shape, bool), np.zeros(differing.shape, np.uint8)
    for length in range(1, len(masks) + 1):
        total = total + np.bitwise_count(differing & masks[(start + length - 1) % len(masks)])
        passed &= total <= length * distance // len(masks) if length < len(masks) else total <= distance
    return passed


def _forest(a: np.ndarray, b: np.ndarray, start: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same members as all links between blocks a and b, at most one a member."""
    members = np.unique(np.concatenate([a, b]))
    i, j = np.nonzero(linked(a[:, None], b[None, :], start, distance))
    i, j = np.searchsorted(members, a[i]), np.searchsorted(members, b[j])
    root = np.arange(len(members))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(members)))
    return members[moved], members[root[moved]]


_LINKS = "a long, b long, start int, left binary, right binary"


def _link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    n = len(a)
    return pa.RecordBatch.from_arrays(
        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], ["a", "b", "start", "left", "right"])


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets, from rows (start, key, fingerprint) sorted by start and key.

    Buckets of up to BLOCK members are compared here; pairs of blocks of larger ones are passed on.
    """
    held: list[tuple] = []  # pieces of the bucket that the last batch ended in

    def finish() -> Iterator[pa.RecordBatch]:
        members = np.unique(np.concatenate([x[2] for x in held]))
        start = int(held[0][0][0])
        held.clear()
        if len(members) < 2:
            return
        if len(members) <= BLOCK:
            yield _link_batch(*_forest(members, members, start, distance))
            return
        blocks = [members[i : i + BLOCK].tobytes() for i in range(0, len(members), BLOCK)]
        for i, left in enumerate(blocks):
            right = blocks[i:]
            none = pa.nulls(len(right), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array([start] * len(right), pa.int32()), pa.array([left] * len(right), pa.binary()), pa.array(right, pa.binary())], ["a", "b", "start", "left", "right"])

    for batch in batches:
        if not batch.num_rows:
            continue
        start, key = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        prints = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
        edges = np.flatnonzero((key[1:] != key[:-1]) | (start[1:] != start[:-1])) + 1
        if held and (held[-1][0][-1], held[-1][1][-1]) != (start[0], key[0]):
            yield from finish()
        bounds = np.concatenate([[0], edges, [len(key)]])
        if held:
            held.append((start[: bounds[1]], key[: bounds[1]], prints[: bounds[1]]))
            if len(bounds) == 2:
                continue
            yield from finish()
            bounds = bounds[1:]
        sizes = np.diff(bounds)[:-1]
        two = bounds[:-2][sizes == 2]
        pairs = linked(prints[two], prints[two + 1], start[two], distance) & (prints[two] != prints[two + 1])
        yield _link_batch(prints[two[pairs]], prints[two[pairs] + 1])
        for i in np.flatnonzero(sizes > 2):
            rows = slice(bounds[i], bounds[i + 1])
            held.append((start[rows], key[rows], prints[rows]))
            yield from finish()
        held.append((start[bounds[-2] :], key[bounds[-2] :], prints[bounds[-2] :]))
    if held:
        yield from finish()


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints which all pairs within ``distance`` bits connect.

    ``prints`` has distinct fingerprints. A bucket's links are thinned to a forest, and buckets with
    many members are compared in pairs of blocks spread over the cluster.
    """

    def compare(batches):
        for batch in batches:
            for start, left, right in zip(*(batch.column(i).to_pylist() for i in range(3))):
                a, b = _forest(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64), start, distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    buckets = bucket_keys(prints, distance).repartition("key").sortWithinPartitions("start", "key")
    found = cut_lineage(buckets.mapInArrow(lambda batches: _bucket_links(batches, distance), _LINKS))
    blocks = found.where("left IS NOT NULL").select("start", "left", "right").repartition(F.xxhash64("left", "right"))
    return found.where("left IS NULL").select("a", "b").union(blocks.mapInArrow(compare, "a long, b long")).distinct()


def near_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words_each: int = 4, distance: int = 4) -> DataFrame:
    """Per row: id, ``fingerprint`` (long) and ``component_id``, the smallest id linked to it, directly or through others.

    Texts without words share fingerprint 0 and are linked like any other. Rows with a NULL id keep
    their place; a component of such rows alone has a NULL component_id.
    """
    rows = cut_lineage(fingerprints(documents, id_col=id_col, text_col=text_col, words_each=words_each))
    distinct = rows.groupBy("fingerprint").agg(F.min(id_col).alias("lowest"))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    groups = placed.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return rows.join(placed.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")
