"""Reading the pipeline's input tables from a folder of Parquet files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def listing_snapshots(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Raw daily cards; one day's rows when ``day`` is given (the filter reaches the scan)."""
    df = read_table(spark, root, "listing_snapshots")
    if day is not None:
        return df.filter(F.col("snapshot_day") == F.lit(day))
    return df


def raw_fields(df: DataFrame) -> DataFrame:
    """The eight raw card fields, without the storage day."""
    return df.select("id", "link", "title", "price", "address", "metro", "parsed_at", "description")
