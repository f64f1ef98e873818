"""Typed scans of the landed tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parquet files). Every read
declares its schema, so projections and filters applied later reach the parquet scan as
``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chainlab.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a landed table with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan a landed table as a file stream; each new parquet file in its folder is new input."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if os.path.isfile(path):
        # A single landed file: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
