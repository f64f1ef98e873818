"""Order-dependent statistics without single-task windows.

A window partitioned by a group and ordered within it runs each group in one task; when one
group (one model, one account) holds a large share of the rows, that task is the whole job.
``running_sums`` computes running sums in a group-wise order with the work spread by ranges
of the order key instead:

1. ``repartitionByRange`` on (group, order) splits even one hot group across many tasks, using
   Spark's sampled range bounds; each partition is sorted (spilling if needed);
2. ``mapInPandas`` walks each partition in order and emits partition-local running sums and
   the partition id;
3. a small table of per-(partition, group) totals gives each partition its offset: the sum of
   the same group in earlier partitions (a window over at most partitions + groups rows);
4. local sums plus offsets are the global running sums.

The order must be total (include a unique key) so that every recomputation yields the same
sums. Positions (running count), lags (self-join on position) and exact quantiles (join on
the interpolation positions) all build on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def _same_key(batch: pd.DataFrame, group: list[str], key: tuple) -> np.ndarray:
    mask = np.ones(len(batch), dtype=bool)
    for g, v in zip(group, key):
        col = batch[g]
        mask &= (col.isna() & pd.isna(v)).to_numpy() if pd.isna(v) else (col == v).fillna(False).to_numpy()
    return mask


def _local_sums(group: list[str], values: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry_key, carry = None, np.zeros(len(values))
        for batch in batches:
            if batch.empty:
                continue
            vals = batch[values].astype(float).fillna(0.0)
            if group:
                cums = vals.groupby([batch[g] for g in group], sort=False, dropna=False).cumsum().to_numpy()
                first = tuple(batch[g].iloc[0] for g in group)
                if carry_key is not None and _same_key(batch, group, carry_key)[0]:
                    # Rows arrive sorted by group, so the carried group is the batch's first run of rows.
                    cums[_same_key(batch, group, first)] += carry
                last = tuple(batch[g].iloc[-1] for g in group)
            else:
                cums = vals.cumsum().to_numpy() + carry
                last = ()
            carry_key, carry = last, cums[-1].copy()
            res = batch.copy()
            for j, v in enumerate(values):
                res[f"{v}__local"] = cums[:, j]
            res["__pid"] = pid
            yield res

    return run


def running_sums(df: DataFrame, group: list[str], order: list[str], values: list[str],
                 suffix: str = "_cum", partitions: int | None = None) -> DataFrame:
    """Add ``<value><suffix>``: the running sum of each value within its group in ``order``.

    NULL values count as 0. ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *group, *order).sortWithinPartitions(*group, *order)
    fields = list(ordered.schema.fields) + [StructField(f"{v}__local", DoubleType()) for v in values] + [
        StructField("__pid", LongType())]
    local = ordered.mapInPandas(_local_sums(group, values), StructType(fields))
    last = F.struct(*order)
    totals = local.groupBy("__pid", *group).agg(*[F.max_by(f"{v}__local", last).alias(f"{v}__total") for v in values])
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid", *group, *[F.coalesce(F.sum(f"{v}__total").over(before), F.lit(0.0)).alias(f"{v}__offset") for v in values]
    )
    offsets = offsets.withColumnsRenamed({c: f"{c}__of" for c in ["__pid", *group]})
    same = F.lit(True)
    for c in ["__pid", *group]:  # NULL is a group of its own
        same = same & local[c].eqNullSafe(offsets[f"{c}__of"])
    joined = local.join(offsets, same).drop(*[f"{c}__of" for c in group], "__pid__of")
    return joined.withColumns(
        {f"{v}{suffix}": F.col(f"{v}__local") + F.col(f"{v}__offset") for v in values}
    ).drop("__pid", *[f"{v}__local" for v in values], *[f"{v}__offset" for v in values])


def with_position(df: DataFrame, group: list[str], order: list[str], out: str = "position") -> DataFrame:
    """0-based position of each row within its group in ``order`` (which must be total)."""
    counted = running_sums(df.withColumn("__one", F.lit(1.0)), group, order, ["__one"])
    return counted.withColumn(out, (F.col("__one_cum") - 1).cast("bigint")).drop("__one", "__one_cum")


def lagged_pairs(positioned: DataFrame, group: list[str], value_cols: list[str], lags: int | list[int],
                 position: str = "position") -> DataFrame:
    """Rows paired with the row ``k`` positions earlier in the same group, for each lag k.

    Output: group columns, ``lag``, the current values and ``<value>_prev``. A distributed
    equi-join on (group, position); each row is copied once per lag.
    """
    ks = list(range(1, lags + 1)) if isinstance(lags, int) else list(lags)
    cur = positioned.select(*group, position, *value_cols)
    prev = positioned.select(
        *group,
        F.explode(F.array(*[F.lit(k) for k in ks])).alias("lag"),
        position,
        *[F.col(c).alias(f"{c}_prev") for c in value_cols],
    ).withColumn(position, F.col(position) + F.col("lag"))
    return cur.join(prev, [*group, position], "inner")


def exact_quantiles(df: DataFrame, group: list[str], value: str, probabilities: dict[str, float],
                    tie: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, one column per name in ``probabilities``.

    Sorts each group by value (ties by ``tie``, which makes the order total), finds each row's
    position and keeps only the rows at the interpolation points; nothing gathers a group.
    """
    data = df.select(*group, value, *([tie] if tie else [])).filter(F.col(value).isNotNull())
    positioned = with_position(data, group, [value] + ([tie] if tie else []), "__pos")
    counts = data.groupBy(*group).agg(F.count("*").alias("__n"))
    wanted = counts.select(
        *group, "__n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), (F.lit(p) * (F.col("__n") - 1)).alias("h"))
            for name, p in probabilities.items()
        ])).alias("__q"),
    ).select(*group, F.col("__q.q").alias("q"), F.col("__q.h").alias("h"))
    points = wanted.select(*group, "q", "h", F.explode(F.array(F.floor("h"), F.ceil("h"))).alias("__pos")).distinct()
    hit = points.join(positioned.select(*group, "__pos", value), [*group, "__pos"], "inner")
    per = hit.groupBy(*group, "q", "h").agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")
    ).withColumn("val", F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo")))
    return per.groupBy(*group).pivot("q", list(probabilities)).agg(F.first("val"))


def _values_at(values: DataFrame, ranges: dict[int, tuple], n: int, buckets: int) -> dict[int, tuple[float, float]]:
    """The values at two neighbouring places, or twice at one, in the order of ``x`` for each of ``n`` series ``i``.

    ``ranges`` gives each series' lowest and highest value still in question and the wanted places among
    them. Each pass counts the values of every open series in equal buckets between its bounds and goes on
    with the bucket that holds the places, until the bounds meet. Only counts leave the tasks, at most
    ``buckets`` a series, and no values are sorted.
    """
    found: dict[int, tuple[float, float]] = {}
    while True:
        for i in [i for i, (low, high, *_) in ranges.items() if low == high]:
            found[i] = (ranges[i][0], ranges.pop(i)[0])
        if not ranges:
            return found
        low, high = (F.get(F.array(*[F.lit(ranges[i][k] if i in ranges else None).cast("double") for i in range(n)]), F.col("i")) for k in (0, 1))
        bucket = F.least(F.floor((F.col("x") - low) / (high - low) * buckets), F.lit(buckets - 1))
        counted = values.filter(F.col("x").between(low, high)).groupBy("i", bucket.alias("bucket")).agg(
            F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("i", "bucket").collect()
        passed = dict.fromkeys(ranges, 0)
        open_ = {}
        for r in counted:
            first, second = ranges[r.i][2] - passed[r.i], ranges[r.i][3] - passed[r.i]
            passed[r.i] += r.n
            if 0 <= first < r.n and second < r.n:
                if r.n <= 2:  # both values are known
                    found[r.i] = ((r.low, r.high)[first], (r.low, r.high)[second])
                else:
                    open_[r.i] = (r.low, r.high, first, second)
            elif 0 <= first < r.n:  # the last value here and the first one of the next bucket
                found[r.i] = (r.high, r.high)
            elif first == -1 and second == 0:
                found[r.i] = (found[r.i][0], r.low)
        ranges = open_


def _counts_by_bits(series: list[tuple[str, int]], known: int, bits: int):
    """Counts and bounds of each column's finite values that begin with the given ``known`` bits, by their next ``bits`` bits.

    A number's bits are taken such that they have the order of the numbers.
    """
    sign = np.uint64(1 << 63)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = len(series), 1 << bits
        n, low, high = np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            for j, (column, start) in enumerate(series):
                x = batch.column(column).to_numpy(zero_copy_only=False)
                x = x[np.isfinite(x)] + 0.0  # -0.0 becomes 0.0
                keys = x.view(np.uint64)
                keys = np.where(keys & sign, ~keys, keys | sign) >> np.uint64(64 - known - bits)
                if known:
                    within = keys >> np.uint64(bits) == np.uint64(start)
                    x, keys = x[within], keys[within]
                bucket = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
                n[j] += np.bincount(bucket, minlength=1 << bits)
                np.minimum.at(low[j], bucket, x)
                np.maximum.at(high[j], bucket, x)
        at = np.nonzero(n)
        yield pa.RecordBatch.from_pydict({"series": at[0], "bucket": at[1], "n": n[at], "low": low[at], "high": high[at]})

    return run


def exact_medians(df: DataFrame, columns: list[str], buckets: int = 8192) -> dict[str, float | None]:
    """The median of each numeric column over its finite values, None if it has none; all columns at once.

    Store ``df`` first if it is costly to compute: it is read in several passes, at most five however the
    values are spread. Each pass finds the next bits of the middle values, for the columns where these are
    not known yet. Only counts leave the tasks, at most ``buckets`` (a power of two) for a middle value.
    """
    middle = {(c, k): 0 for c in columns for k in (0, 1)}  # the first bits of the lower and of the upper middle value
    place: dict[tuple[str, int], int] = {}
    found: dict[tuple[str, int], float] = {}
    known = 0
    while middle:
        bits = min(buckets.bit_length() - 1, 64 - known)
        series = sorted({(c, start) for (c, _), start in middle.items()})
        names = {c: f"c{i}" for i, c in enumerate(dict.fromkeys(c for c, _ in series))}
        counted = df.select(*[F.col(c).cast("double").alias(name) for c, name in names.items()]).mapInArrow(
            _counts_by_bits([(names[c], start) for c, start in series], known, bits),
            "series bigint, bucket bigint, n bigint, low double, high double",
        ).groupBy("series", "bucket").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
        by_series = {series[j]: part.sort_values("bucket") for j, part in counted.groupby("series")}
        if not known:
            middle = {(c, k): 0 for c, k in middle if (c, 0) in by_series}
            place = {(c, k): (int(by_series[c, 0]["n"].sum()) - 1 + k) // 2 for c, k in middle}
        going_on = {}
        for (c, k), start in middle.items():
            part = by_series[c, start]
            upto = part["n"].cumsum().to_numpy()
            at = int(np.searchsorted(upto, place[c, k], side="right"))
            here = part.iloc[at]
            if here["low"] == here["high"]:
                found[c, k] = float(here["low"])
            else:
                place[c, k] -= int(upto[at - 1]) if at else 0
                going_on[c, k] = start << bits | int(here["bucket"])
        middle = going_on
        known += bits
    return {c: found[c, 0] / 2 + found[c, 1] / 2 if (c, 0) in found else None for c in columns}


def column_quantiles(df: DataFrame, columns: list[str], probabilities: dict[str, float], buckets: int = 256) -> dict[str, dict[str, float | None]]:
    """Linearly interpolated quantiles of each numeric column over its non-NULL values (NaN is the greatest), as {column: {name: value}}.

    ``df`` is computed once; its columns are kept in memory or on disk for the passes of the search,
    unless ``df`` is kept already.
    """
    kept = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    if not df.is_cached:
        kept.persist(StorageLevel.MEMORY_AND_DISK)
    series = [(c, name) for c in columns for name in probabilities]
    try:
        values = kept.select(F.posexplode(F.array(*[f"c{columns.index(c)}" for c, _ in series])).alias("i", "x")).filter("x IS NOT NULL")
        finite = F.abs("x") < float("inf")
        sizes = {r.i: r for r in values.groupBy("i").agg(
            F.count("*").alias("n"), F.count_if(finite).alias("finite"), F.count_if(F.col("x") == float("-inf")).alias("below"),
            F.count_if(F.isnan("x")).alias("nan"), F.min(F.when(finite, F.col("x"))).alias("low"),
            F.max(F.when(finite, F.col("x"))).alias("high")).collect()}
        places = {i: probabilities[series[i][1]] * (r.n - 1) for i, r in sizes.items()}
        ranges = {i: (r.low, r.high, *(min(max(place - r.below, 0), r.finite - 1) for place in (math.floor(places[i]), math.ceil(places[i]))))
                  for i, r in sizes.items() if r.finite}
        found = _values_at(values.filter(finite), ranges, len(series), buckets)
    finally:
        if not df.is_cached:
            kept.unpersist()

    def value(i: int) -> float | None:
        if i not in sizes:
            return None
        r, ends = sizes[i], []
        for k, place in enumerate((math.floor(places[i]), math.ceil(places[i]))):
            if r.below <= place < r.below + r.finite:
                ends.append(found[i][k])
            else:
                ends.append(float("-inf") if place < r.below else float("inf") if place < r.n - r.nan else float("nan"))
        low, high = ends
        return low if low == high else low + (places[i] - math.floor(places[i])) * (high - low)

    out: dict[str, dict[str, float | None]] = {c: {} for c in columns}
    for i, (c, name) in enumerate(series):
        out[c][name] = value(i)
    return out
