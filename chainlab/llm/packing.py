"""Packs tokenised documents into training sequences of a fixed capacity by patterns of lengths.

How documents fit together depends on their lengths alone. So the corpus is reduced to a histogram
of lengths, and patterns of a few lengths that fill a sequence exactly are repeated as often as a
non-negative least-squares fit to that histogram says. What rounding leaves over is packed best-fit
decreasing, for all documents of one length at once. This plan is as large as the number of
patterns, however many documents there are; each document then finds its place from its length and
its number among the documents of that length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from chainlab.session import cut_lineage

STEPS = 1500  # gradient steps of the fit; each takes milliseconds
_FLUSH = 1 << 22  # ids in one output batch

# How byte-level tokenizers split a text before they merge, and the characters that stand for bytes in
# their vocabularies: printable ones for themselves, the others for 256, 257 and so on in turn.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


# --- token ids ---------------------------------------------------------------------------------


def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids by the tokenizer with this JSON definition, without added special ids.

    A plain byte-level BPE tokenizer is handed to tiktoken, which gives the same ids several times
    faster. It merges the pair with the smallest new id first, so the merges must be listed in the
    order of their ids. Any other tokenizer encodes by itself.
    """
    parts = json.loads(definition)
    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    special = {token["content"]: token["id"] for token in parts.get("added_tokens", [])}
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not parts.get("normalizer")
             and model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(token[k] for token in parts.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word")))
    if plain:
        vocabulary = {word: i for word, i in model["vocab"].items() if word not in special}
        merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged == sorted(merged):
            ranks = {bytes(map(_BYTE_OF.__getitem__, word)): i for word, i in vocabulary.items()}
            fast = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
            return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _shared_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """One encoder a Python worker, which lives on from task to task."""
    return encoder(definition)


def encode_pieces(documents: DataFrame, definition: str, *, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per piece: id, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit).

    ``definition`` is the JSON text of a tokenizer. A document's ids end with ``end_id``. One of up to
    ``capacity`` ids is a single piece; a longer one is cut into pieces of that length, of which the
    first may be shorter. A NULL text counts as empty and has the end id alone; repeated rows and rows
    with a NULL id are encoded like any other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _shared_encoder(shared.value)
        rows: list[tuple[int, int, int, int, bytes]] = []

        def flush(names: pa.Array) -> pa.RecordBatch:
            which, piece, start, length, ids = zip(*rows)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [names.take(pa.array(which)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                [id_col, "piece", "start", "length", "ids"])

        for batch in batches:
            held = 0
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(row, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                held += len(ids)
                if held > _FLUSH:
                    yield flush(batch.column(0))
                    held = 0
            if rows:
                yield flush(batch.column(0))

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


# --- the plan ----------------------------------------------------------------------------------


@dataclass(frozen=True)
class Pattern:
    """Runs of (length, how many of it) in one sequence, and how many sequences look like that."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Every choice of up to three of the given lengths that adds up to the capacity, as rows in falling order; 0 stands for none."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = present[0] = True
    found = [np.zeros((0, 3), np.int64)]
    for longest in lengths:
        second = np.arange(min(longest, capacity - longest) + 1)
        third = capacity - longest - second
        fits = (third >= 0) & (third <= second) & present[second] & present[third]
        found.append(np.stack([np.full(fits.sum(), longest), second[fits], third[fits]], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to repeat each pattern (0 or more) so that the lengths used come closest to ``counts``, in least squares.

    Projected gradient steps with momentum; a step costs as much as there are patterns.
    """
    flat = patterns.ravel()

    def used(repeats: np.ndarray) -> np.ndarray:
        total = np.bincount(flat, np.repeat(repeats, patterns.shape[1]), len(counts))
        total[0] = 0.0
        return total

    vector = np.ones(len(patterns))
    curvature = 1.0
    for _ in range(30):
        vector = used(vector)[patterns].sum(axis=1)
        curvature = np.linalg.norm(vector)
        vector = vector / curvature
    best = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        slope = (used(ahead) - counts)[patterns].sum(axis=1)
        new = np.maximum(ahead - slope / (1.05 * curvature), 0.0)
        faster = (1.0 + np.sqrt(1.0 + 4.0 * momentum * momentum)) / 2.0
        ahead = new + (momentum - 1.0) / faster * (new - best)
        best, momentum = new, faster
    return best


def best_fit_rest(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each document, longest first, goes where the least room is left. Equal cases move together."""
    open_: dict[int, list[Pattern]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            group = open_[room].pop() if room in open_ else Pattern((), left)
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // length, left)
            filled = min(group.repeats, left // each)
            if group.runs and filled < group.repeats:
                open_.setdefault(room, []).append(Pattern(group.runs, group.repeats - filled))
            open_.setdefault(room - each * length, []).append(Pattern((*group.runs, (length, each)), filled))
            left -= filled * each
    return [group for groups in open_.values() for group in groups]


def plan(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that hold exactly ``counts[n]`` documents of each length n up to ``capacity``."""
    rest = np.array(counts, np.int64)
    patterns = exact_patterns(np.flatnonzero(rest[1:]) + 1, capacity)
    chosen = []
    if len(patterns):
        repeats = fit_repeats(patterns, rest.astype(float))
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] <= 0:
                break
            lengths, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            times = min(int(np.ceil(repeats[i])), int((rest[lengths] // each).min()))
            if times:
                rest[lengths] -= times * each
                chosen.append(Pattern(tuple(zip(lengths.tolist(), each.tolist())), times))
    return chosen + best_fit_rest(rest, capacity)


# --- places ------------------------------------------------------------------------------------


def _slots(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """For each run of each pattern, by length and first number: length, first number, how many a sequence, first sequence, offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, each in pattern.runs:
            rows.append((length, taken.get(length, 0), each, sequence, offset))
            taken[length] = taken.get(length, 0) + each * pattern.repeats
            offset += length * each
        sequence += pattern.repeats
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, *, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands, without gaps or overlaps.

    Any rows with a whole number ``length`` from 1 to ``capacity`` can be packed; the other columns
    are carried along, so leave out wide ones that are not needed. Repeated rows each get a place.
    """
    row, part = "__row", F.shiftright("__row", 33)
    rows = cut_lineage(pieces).withColumn(row, F.monotonically_increasing_id())
    numbered = rows.withColumns({"__part": part, "__nth": F.row_number().over(Window.partitionBy("length", part).orderBy(row)) - 1})
    sizes = rows.groupBy("length", part.alias("__part")).agg(F.count("*").alias("__n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("__n")).collect():  # at most one row a length
        counts[length] = n
    lengths, firsts, each, sequences, offsets = _slots(plan(counts, capacity))
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select("length", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__earlier"))
    slots = rows.sparkSession.sparkContext.broadcast((lengths, firsts, each, sequences, offsets, np.searchsorted(lengths, np.arange(capacity + 2))))
    ready = numbered.join(earlier, ["length", "__part"]).select(*pieces.columns, (F.col("__nth") + F.col("__earlier")).alias("__number"))

    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, each, sequences, offsets, edges = slots.value
        span = np.int64(1) << 40
        keys = lengths * span + firsts
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "__number"))
            slot = np.searchsorted(keys, length * span + number, side="right") - 1
            nth = number - firsts[slot]
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "__number"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequences[slot] + nth // each[slot]), pa.array(offsets[slot] + nth % each[slot] * length)], names)

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ready.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` (array) and ``lengths`` of the pieces in them, which attention must not cross."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("offset")
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), "<u4").astype(np.int64)
        return pa.table({"sequence_id": table["sequence_id"][:1], "ids": pa.array([ids]), "lengths": pa.array([table["length"].to_pylist()], pa.list_(pa.int64()))})

    wanted = packed.select("sequence_id", "offset", "length", "ids")
    return wanted.groupBy("sequence_id").applyInArrow(join, "sequence_id long, ids array<long>, lengths array<long>")
