"""Mines hard negatives by an inverted multi-index over whole-number vectors, without missing any.

Vectors are cut in two halves, each with a codebook of its own; a pair of codes is a cell. From an
anchor, no member of a cell can score more than the two halves' bounds together: the half product with
the code plus the half's length times the code's radius. A heap visits cells by falling bound. The
search goes over the cluster in two turns. First each anchor visits the few cells with the highest
bounds; what it finds there sets the score that others have to beat. Then it visits every further cell
whose bound reaches that score, and stops: what is left out is certified to be too low.

Cells and anchors meet in blocks of bounded size, so a cell or a vector that a large part of all rows
share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from chainlab.session import cut_lineage

CODES = 16  # codes of each half
SAMPLE = 10_000  # rows that the codebooks are fitted on; every row is indexed
FIRST = 4  # cells that an anchor visits before it has a score to beat
ROWS = 8192  # rows of a cell that are compared at once
ANCHORS = 512  # anchors that are compared at once


def fit_codebook(points: np.ndarray, codes: int = CODES, turns: int = 15) -> np.ndarray:
    """Centres of k-means over the rows of ``points``, from a fixed start."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:codes]]
    for _ in range(turns):
        code = nearest(points, centres)
        sums = np.stack([np.bincount(code, column, len(centres)) for column in points.T], axis=1)
        sizes = np.bincount(code, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2.0 * points @ centres.T, axis=1)


def visiting_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(bound, i, j) for all pairs of codes by falling first[i] + second[j], found one by one with a heap."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, reached = [(-(first[rows[0]] + second[columns[0]]), 0, 0)], np.zeros(len(rows), int)
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(rows[i]), int(columns[j])
        reached[i] = j + 1
        # A pair is next in line once its neighbours before it, in both directions, are behind us.
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and reached[a] == b and (a == 0 or reached[a - 1] > b):
                heappush(heap, (-(first[rows[a]] + second[columns[b]]), a, b))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64) if len(column) else np.zeros((0, 2))


@dataclass(frozen=True)
class Bounds:
    """The codebooks of both halves and how far from each code its members lie."""

    codebooks: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]

    def __call__(self, vector: np.ndarray) -> Iterator[np.ndarray]:
        """For each half, the most that a member of each code can add to the score."""
        half = self.codebooks[0].shape[1]
        for part, centres, radius in zip((vector[:half], vector[half:]), self.codebooks, self.radii):
            yield centres @ part + np.linalg.norm(part) * radius


class MultiIndex:
    """Rows (``id``, ``label``, ``vector``) in cells, kept as a table of blocks."""

    def __init__(self, rows: DataFrame):
        rows = cut_lineage(rows.select("id", "label", "vector"))
        sample = rows.orderBy(F.xxhash64("id", "vector")).select("vector").limit(SAMPLE).toPandas()["vector"]
        self.empty = sample.empty
        if self.empty:
            return
        points = np.stack(sample).astype(np.float64)
        half = points.shape[1] // 2
        codebooks = fit_codebook(points[:, :half]), fit_codebook(points[:, half:])

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = _matrix(batch.column(2))
                    codes, radii = [], []
                    for part, centres in zip((vectors[:, :half], vectors[:, half:]), codebooks):
                        code = nearest(part, centres)
                        codes.append(pa.array(code.astype(np.int32)))
                        radii.append(pa.array(np.linalg.norm(part - centres[code], axis=1)))
                    yield pa.RecordBatch.from_arrays([*batch.columns, *codes, *radii], ["id", "label", "vector", "i", "j", "near_i", "near_j"])

        coded = cut_lineage(rows.mapInArrow(assign, rows.select("*", *[F.lit(0).alias(c) for c in "ij"], *[F.lit(0.0).alias(f"near_{c}") for c in "ij"]).schema))
        cells = coded.groupBy("i", "j").agg(F.count("*").alias("n"), F.max("near_i").alias("near_i"), F.max("near_j").alias("near_j")).collect()
        radii = tuple(np.zeros(len(centres)) for centres in codebooks)
        self.blocks: dict[tuple[int, int], int] = {}  # how many blocks each cell has
        for cell in cells:  # at most CODES squared
            self.blocks[cell.i, cell.j] = -(-cell.n // ROWS)
            for radius, code, near in zip(radii, (cell.i, cell.j), (cell.near_i, cell.near_j)):
                radius[code] = max(radius[code], near)
        sizes = F.create_map(*[F.lit(x) for (i, j), n in self.blocks.items() for x in (i * CODES + j, n)])
        cell = F.col("i") * CODES + F.col("j")
        # The number of a row within its stored partition deals even equal rows evenly over the blocks of their cell.
        placed = coded.select(cell.alias("cell"), F.pmod(F.hash(F.monotonically_increasing_id()), sizes[cell]).alias("block"), F.struct("id", "label", "vector").alias("row"))
        self.table = cut_lineage(placed.groupBy("cell", "block").agg(F.collect_list("row").alias("rows")))

        self.bounds = Bounds(codebooks, radii)


_REQUEST = "id long, label long, vector array<double>, lows array<double>, highs array<double>, beat array<double>"
_FOUND = "anchor_id long, window int, id long, score long"


def _visits(index: MultiIndex, first: bool):
    """Blocks of anchors for each block of the cells that they visit in this turn."""
    bounds, blocks = index.bounds, index.blocks

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, ANCHORS):
                batch = whole.slice(low, ANCHORS)
                wanted: dict[tuple[int, int], list[int]] = {}
                for row, (vector, beat) in enumerate(zip(_matrix(batch.column(2)), batch.column(5).to_pylist())):
                    least, seen = min(beat, default=np.inf), 0
                    for bound, i, j in visiting_order(*bounds(vector)):
                        if (i, j) not in blocks:
                            continue
                        seen += 1
                        # Rounding may lower a bound by far less than one, and scores are whole numbers.
                        if bound + 0.5 < least or (first and seen > FIRST):
                            break
                        if first or seen > FIRST:
                            wanted.setdefault((i, j), []).append(row)
                for (i, j), rows in wanted.items():
                    taken = pa.Table.from_batches([batch.take(pa.array(rows))]).to_struct_array().combine_chunks()
                    lists = pa.ListArray.from_arrays(pa.array([0, len(taken)], pa.int32()), taken)
                    n = blocks[i, j]
                    yield pa.RecordBatch.from_arrays([pa.array([i * CODES + j] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.concat_arrays([lists] * n)], ["cell", "block", "anchors"])

    return visit


def _compare(most: int, same_label: bool):
    """The ``most`` best rows of a block for each window of each anchor, ties by id."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                anchors, rows = (batch.column(c)[at].values for c in (0, 1))
                own, names, labels = (np.asarray(a.field(f)) for a, f in ((anchors, "id"), (rows, "id"), (rows, "label")))
                scores = _matrix(anchors.field("vector")) @ _matrix(rows.field("vector")).T
                fits = (np.asarray(anchors.field("label"))[:, None] == labels) == same_label
                fits &= own[:, None] != names
                lows, highs, beat = (anchors.field(f).to_pylist() for f in ("lows", "highs", "beat"))
                for window in range(max(map(len, lows), default=0)):
                    low, high, least = (np.array([v[window] if window < len(v) else np.inf for v in values])[:, None] for values in (lows, highs, beat))
                    inside = np.where(fits & (scores >= np.maximum(low, least)) & (scores <= high), scores, -np.inf)
                    if inside.shape[1] > most:
                        best = np.partition(inside, -most, axis=1)[:, -most][:, None]
                        inside = np.where(inside >= best, inside, -np.inf)
                    a, b = np.nonzero(inside > -np.inf)
                    order = np.lexsort((names[b], -inside[a, b], a))
                    order = order[np.arange(len(a)) - np.searchsorted(a, a[order]) < most]
                    a, b = a[order], b[order]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[a]), pa.array(np.full(len(a), window, np.int32)), pa.array(names[b]), pa.array(inside[a, b].astype(np.int64))],
                        ["anchor_id", "window", "id", "score"])

    return compare


def search(index: MultiIndex, requests: DataFrame, most: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, id, score, place): for each window of each request its ``most`` best rows.

    ``requests`` has id, label, vector and the arrays ``lows`` and ``highs``, the windows that scores
    must lie in, ends included. Rows with the anchor's id are left out. Ties go to the smaller id.
    """
    window = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    best = lambda found: found.withColumn("place", F.row_number().over(window)).where(F.col("place") <= most)

    def turn(asked: DataFrame, first: bool) -> DataFrame:
        visits = asked.mapInArrow(_visits(index, first), f"cell int, block int, anchors array<struct<{_REQUEST.replace(' ', ':').replace(',:', ',')}>>")
        return visits.join(index.table, ["cell", "block"]).select("anchors", "rows").mapInArrow(_compare(most, same_label), _FOUND)

    asked = requests.select("id", "label", "vector", "lows", "highs", F.col("lows").alias("beat"))
    seen = cut_lineage(best(turn(asked, True)))
    full = seen.where(F.col("place") == most).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", F.col("score").cast("double")))).alias("scores"))
    beat = F.transform("lows", lambda low, i: F.greatest(low, F.coalesce(F.col("scores")[i], low)))
    again = asked.join(full, asked["id"] == full["anchor_id"], "left").select("id", "label", "vector", "lows", "highs", beat.alias("beat"))
    return best(seen.drop("place").union(turn(again, False)))


def hard_negatives(rows: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 5, least_share: float = 0.8) -> DataFrame:
    """Per anchor and positive the different-label rows that score almost as high as the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Both inputs have id, label and vector (an array of whole numbers), and the score
    is the inner product; ``anchors`` are some of ``rows``. An anchor's positives are the best other rows
    of its label. A negative scores from ``least_share`` of the positive's score up to all of it, so
    positives below zero have none. Equal scores go to the smaller id. Rows with a NULL id, label or
    vector, or with a NULL component, take no part. Ids are expected to be unique: rows that share an
    anchor's id are not compared with it.
    """
    usable = "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    plain = lambda df: df.where(usable).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    index = MultiIndex(plain(rows))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if index.empty:
        return rows.sparkSession.createDataFrame([], schema)
    anchors = cut_lineage(plain(anchors).repartition("id"))
    bound = lambda value: F.array(F.lit(value))
    found = search(index, anchors.select("*", bound(float("-inf")).alias("lows"), bound(float("inf")).alias("highs")), positives, True)
    found = cut_lineage(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("place") - 1).alias("window")))
    # Whole percents keep the comparison with the share exact.
    percent = round(least_share * 100)
    windows = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("p"))
    asked = anchors.join(windows, anchors["id"] == windows["anchor_id"]).select(
        "id", "label", "vector", F.transform("p.positive_score", lambda s: F.ceil(s * percent / 100).cast("double")).alias("lows"), F.col("p.positive_score").cast("array<double>").alias("highs"))
    near = search(index, asked, negatives, False)
    return near.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
