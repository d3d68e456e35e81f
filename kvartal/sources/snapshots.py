"""Raw and silver snapshot storage: one folder per day, replaced as a whole on rerun.

* raw:    ``<root>/year=YYYY/month=MM/day=DD/`` UTF-8 JSON Lines, every field written
          (NULL as ``null``), read back with a fixed schema that fails on malformed lines;
* silver: ``<root>/snapshot_day=YYYY-MM-DD/`` Parquet.

A day is *published* by appending a marker row to ``<root>/_commits`` once its gate has
passed. Markers are only ever appended; the latest one of a day counts, and one without a
path withdraws the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kvartal import schemas

COMMIT_DDL = "snapshot_day DATE, published_at TIMESTAMP_NTZ, rows BIGINT, path STRING"


def raw_day_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def write_raw(raw: DataFrame, root: str, day: dt.date) -> str:
    """Write one day's raw cards as JSON Lines, replacing whatever the day held."""
    path = raw_day_path(root, day)
    (
        raw.select(*schemas.RAW_COLUMNS)
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .json(path)
    )
    return path


def read_raw(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """One day's raw cards with the fixed raw schema; malformed lines fail the read."""
    return spark.read.schema(schemas.raw_schema()).option("mode", "FAILFAST").json(raw_day_path(root, day))


def silver_day_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/snapshot_day={day.isoformat()}"


def write_silver(silver: DataFrame, root: str, day: dt.date) -> str:
    """Replace one day's silver Parquet partition (the leaf folder, so an empty day clears it)."""
    path = silver_day_path(root, day)
    silver.select(*schemas.SILVER_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def write_silver_days(silver: DataFrame, root: str) -> None:
    """Write many days at once; only the days present in ``silver`` are replaced.

    Rows are written where they are: deduplication has already dealt them out by day and flat.
    """
    (
        silver.select("snapshot_day", *schemas.SILVER_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_day")
        .parquet(root)
    )


def read_silver(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Silver rows, of one day when given (partition pruning on ``snapshot_day``)."""
    if day is not None:
        return spark.read.parquet(silver_day_path(root, day))
    return spark.read.option("basePath", root).parquet(root)


def publish(spark: SparkSession, root: str, day: dt.date, path: str | None, rows: int | None,
            published_at: dt.datetime | None = None) -> None:
    """Append the publication marker of ``day``."""
    when = published_at or dt.datetime.now()
    marker = spark.createDataFrame([(day, when, rows, path)], COMMIT_DDL)
    marker.coalesce(1).write.mode("append").option("ignoreNullFields", False).json(f"{root.rstrip('/')}/_commits")


def publish_days(spark: SparkSession, root: str, days: list[tuple[dt.date, str, int]],
                 published_at: dt.datetime | None = None) -> None:
    """Append the publication markers of many days at once: (day, path, rows) each."""
    if not days:
        return
    when = published_at or dt.datetime.now()
    rows = [(d, when, n, p) for d, p, n in days]
    spark.createDataFrame(rows, COMMIT_DDL).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_commits")


def published_days(spark: SparkSession, root: str) -> DataFrame:
    """Publication markers of a snapshot root (empty when nothing was published)."""
    try:
        return spark.read.schema(COMMIT_DDL).json(f"{root.rstrip('/')}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_DDL)


def withdraw(spark: SparkSession, root: str, day: dt.date) -> None:
    """Append a marker without a path: what the day holds now isn't published."""
    publish(spark, root, day, None, None)


def is_published(spark: SparkSession, root: str, day: dt.date) -> bool:
    """Whether the latest marker of ``day`` names a path."""
    latest = published_days(spark, root).filter(F.col("snapshot_day") == F.lit(day)).agg(F.max_by("path", "published_at"))
    return latest.first()[0] is not None
