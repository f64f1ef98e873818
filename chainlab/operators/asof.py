"""As-of joins of snapshots to the latest bar already closed at snapshot time.

A bar dated d is visible from d at 16:00. For every distinct (symbol, as_of) snapshot, the
latest visible bar is found by merging the snapshot times into the symbol's bar timeline and
carrying the last bar forward: one window per symbol over bars plus snapshots, both of which
grow with time rather than with the number of quotes. Quotes then join their snapshot's bar
on (symbol, as_of), an equi-join Catalyst and AQE can plan as they see fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlab.config import BAR_CLOSE_HOUR


def bar_visible_at(bar_date_col: str = "bar_date"):
    return F.col(bar_date_col).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(BAR_CLOSE_HOUR))


def snapshot_bars(snapshots: DataFrame, bars: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """For each distinct (symbol, as_of), hist_bar_date of the latest visible bar and the ``carry`` columns as hist_*."""
    carry = ["close"] if carry is None else carry
    snaps = snapshots.select("symbol", "as_of").distinct()
    bar_events = bars.select(
        "symbol",
        bar_visible_at().alias("__t"),
        F.lit(0).alias("__is_snap"),
        F.struct(F.col("bar_date").alias("bar_date"), *[F.col(c) for c in carry]).alias("__bar"),
    )
    snap_events = snaps.select(
        "symbol", F.col("as_of").alias("__t"), F.lit(1).alias("__is_snap"),
        F.lit(None).cast(bar_events.schema["__bar"].dataType).alias("__bar"),
    )
    # At equal times the bar sorts first: a bar closing exactly at the snapshot time is visible.
    w = Window.partitionBy("symbol").orderBy("__t", "__is_snap").rowsBetween(Window.unboundedPreceding, 0)
    merged = bar_events.unionByName(snap_events).withColumn("__last", F.last("__bar", ignorenulls=True).over(w))
    out = merged.filter(F.col("__is_snap") == 1).select(
        "symbol", F.col("__t").alias("as_of"), F.col("__last.bar_date").alias("hist_bar_date"),
        *[F.col(f"__last.{c}").alias(f"hist_{c}") for c in carry],
    )
    return out


def asof_history_join(quotes: DataFrame, bars: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Quotes with hist_bar_date and hist_<carry> of the latest bar closed at their snapshot."""
    return quotes.join(snapshot_bars(quotes, bars, carry), ["symbol", "as_of"], "left")


def attach_spot(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """spot_used: the quote's own spot, else the latest visible close; spot_source says which."""
    df = asof_history_join(quotes, bars, ["close"])
    return df.withColumns(
        {
            "spot_used": F.coalesce(F.col("spot"), F.col("hist_close")),
            "spot_source": F.when(F.col("spot").isNotNull(), "quote").when(F.col("hist_close").isNotNull(), "bar"),
        }
    )
