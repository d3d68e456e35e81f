"""One day's quality statistics as (day, stage, metric, value) rows, for alerting.

The stage results are one-row frames; ``unpivot`` turns each into name/value rows, and
the day's rows replace that day's partition of the metrics table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.operators import cleaning, quality
from kvartal.plans import daily
from kvartal.plans.layout import Layout
from kvartal.sources import snapshots, warehouse
from kvartal.sources.history_store import HistoryStore

RAW_RATES = ["unique_id_rate", "price_rate", "address_rate", "metro_rate", "description_rate"]
SILVER_COUNTS = ["raw_count", "silver_count", "removed"]
MERGE_NUMBERS = ["total_in_stage", "active_after_merge", "total_in_history", "delisted", "delisted_fraction"]


def _unpivot(one_row: DataFrame, stage: str, columns: list[str]) -> DataFrame:
    typed = one_row.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return typed.unpivot([], columns, "metric", "value").select(F.lit(stage).alias("stage"), "metric", "value")


def _checks_as_metrics(checks: DataFrame, stage: str, names: list[str]) -> DataFrame:
    return checks.filter(F.col("check").isin(names)).select(
        F.lit(stage).alias("stage"), F.col("check").alias("metric"), F.col("value").cast("double").alias("value")
    )


def run_metrics_day(spark: SparkSession, raw_day: DataFrame, day: dt.date, store: HistoryStore,
                    layout: Layout) -> DataFrame:
    raw_prof = quality.raw_profile(raw_day)
    raw_part = _unpivot(raw_prof, "raw", raw_prof.columns).unionByName(
        _checks_as_metrics(quality.raw_gate(raw_prof), "raw", RAW_RATES)
    )
    silver = spark.read.parquet(snapshots.write_silver(cleaning.build_silver(raw_day), layout.silver_attempt(), day))
    silver_prof = quality.silver_profile(silver)
    silver_part = _unpivot(silver_prof, "silver", silver_prof.columns).unionByName(
        _checks_as_metrics(daily.silver_gate_for(raw_day, silver), "silver", SILVER_COUNTS)
    )
    merged = daily.history_merge_day(spark, store, silver, day, layout)
    merge_part = _unpivot(merged.reconcile, "merge", MERGE_NUMBERS)
    rows = raw_part.unionByName(silver_part).unionByName(merge_part).withColumn("day", F.lit(day))
    warehouse.replace_partition(rows, layout.metrics, "day", day)
    back = warehouse.read_partitioned(spark, layout.metrics).filter(F.col("day") == F.lit(day))
    return back.select("day", "stage", "metric", "value")
