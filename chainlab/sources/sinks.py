"""Scans with pushed-down selections, chain unions and the partitioned snapshot sink."""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlab.sources.ingest import clean_bars, clean_quotes, validate_bars
from chainlab.sources.readers import read_table


def scan_bars(spark: SparkSession, root: str, symbols, start=None, end=None) -> DataFrame:
    """Clean daily bars of the chosen symbols over [start, end], the filters applied at the scan.

    The symbol and date predicates are placed on the raw scan, where the parquet reader pushes
    them down; de-duplication runs per (symbol, bar_date), so filtering first is exact.
    """
    raw = read_table(spark, root, "daily_bars").filter(F.col("symbol").isin(list(symbols)))
    if start is not None:
        raw = raw.filter(F.col("bar_date") >= F.lit(start).cast("date"))
    if end is not None:
        raw = raw.filter(F.col("bar_date") <= F.lit(end).cast("date"))
    return clean_bars(raw)


def latest_bar_date(spark: SparkSession, root: str) -> dt.date | None:
    """The date of the latest valid bar of any symbol."""
    good = validate_bars(read_table(spark, root, "daily_bars")).filter(F.col("reject_reason").isNull())
    return good.agg(F.max("bar_date")).first()[0]


def period_start(end: dt.date | None, years: int = 0, months: int = 0, days: int = 0) -> dt.date | None:
    """The day that lies the given calendar period before ``end``; a day the month lacks gives its last day."""
    if end is None:
        return None
    count = end.year * 12 + end.month - 1 - 12 * years - months
    year, month = count // 12, count % 12 + 1
    return dt.date(year, month, min(end.day, calendar.monthrange(year, month)[1])) - dt.timedelta(days=days)


def scan_option_chain(spark: SparkSession, root: str, symbols: list[str] | None = None, expiration=None) -> DataFrame:
    """Clean calls and puts of one expiration per snapshot: the given one, else the nearest.

    The symbol filter is placed on the raw scan. The nearest expiration is found on the small
    table of distinct (symbol, as_of, expiration) and joined back, so no snapshot is sorted whole.
    """
    raw = read_table(spark, root, "option_quotes")
    if symbols is not None:
        raw = raw.filter(F.col("symbol").isin(list(symbols)))
    quotes = clean_quotes(raw, keep_extra=False)
    if expiration is not None:
        return quotes.filter(F.col("expiration") == F.lit(expiration).cast("date"))
    nearest = quotes.groupBy("symbol", "as_of").agg(F.min("expiration").alias("expiration"))
    return quotes.join(nearest, ["symbol", "as_of", "expiration"], "left_semi")


def union_chains(chains: list[DataFrame]) -> DataFrame:
    """Stack chain tables by column name; columns missing from a table are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), chains)


# Timestamps are written to CSV with microseconds so that a round trip is exact.
CSV_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_snapshots(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write a snapshot table partitioned by the given columns (parquet or csv with a header).

    Rows are clustered by the partition columns first, and large partition values are split over
    several tasks, so files are few and of even size; an empty table writes nothing.
    """
    if not df.take(1):
        return
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(header=True, **CSV_TIME_FORMATS).csv(path)
    else:
        writer.parquet(path)


def read_snapshots(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Read a snapshot table back, typed by ``schema`` (a StructType) when given.

    CSV files hold only the data columns, in order; the partition columns come from the folder
    names and are cast to their declared types.
    """
    if schema is None:
        reader = spark.read
        return reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    if fmt != "csv":
        return spark.read.schema(schema).parquet(path)
    parts = set(partition_by or [])
    data_schema = StructType([f for f in schema.fields if f.name not in parts])
    df = spark.read.schema(data_schema).options(header=True, **CSV_TIME_FORMATS).csv(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
