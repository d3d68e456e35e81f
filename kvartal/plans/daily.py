"""One day of the pipeline, stage by stage, each gated before it publishes.

pages --raw_ingest_day--> raw --silver_build_day--> silver --history_merge_day--> history
history --current_marts_refresh / district_history_day / price_model_train_day--> marts, model

Every stage writes its own table, checks what it wrote, and only then appends a
publication marker.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.operators import cleaning, extraction, history as hist, marts, model, quality
from kvartal.plans.layout import Layout
from kvartal.sources import snapshots, warehouse
from kvartal.sources.history_store import HistoryStore, Version


class DayOutOfOrder(ValueError):
    """A snapshot older than the history's latest date would invert validity intervals."""


# ---------------------------------------------------------------- raw

@dataclass
class RawResult:
    rows: DataFrame
    gate: DataFrame
    published: bool
    path: str


def raw_ingest_day(spark: SparkSession, pages: DataFrame, run_date: dt.date, layout: Layout) -> RawResult:
    """Fetched pages of one crawl run -> that day's raw JSON Lines, gated and published."""
    cards = extraction.extract_cards(pages)
    kept = extraction.first_seen_cards(cards)
    stamped = extraction.stamp_parsed_at(kept, pages, run_date)
    path = snapshots.write_raw(extraction.cards_to_raw(stamped), layout.raw, run_date)
    written = snapshots.read_raw(spark, layout.raw, run_date)
    gate = quality.raw_gate(quality.raw_profile(written))
    failed = quality.failed_errors(gate)
    if failed:
        snapshots.withdraw(spark, layout.raw, run_date)
    else:
        snapshots.publish(spark, layout.raw, run_date, path, written.count())
    return RawResult(written, gate, not failed, path)


# ---------------------------------------------------------------- silver

@dataclass
class SilverResult:
    rows: DataFrame
    gate: DataFrame
    published: bool
    failed: list[str]


def silver_gate_for(raw_day: DataFrame, silver: DataFrame) -> DataFrame:
    raw_count = raw_day.agg(F.count(F.lit(1)).alias("raw_count"))
    return quality.silver_gate(raw_count, quality.silver_profile(silver))


def silver_build_day(spark: SparkSession, raw_day: DataFrame, day: dt.date, layout: Layout) -> SilverResult:
    """Clean and deduplicate one day into a folder of its own, and gate what was written.

    Only a day that passes replaces its silver partition, so a failed rerun leaves the published
    rows as they were.
    """
    built = snapshots.write_silver(cleaning.build_silver(raw_day), layout.silver_attempt(), day)
    candidate = spark.read.parquet(built)
    gate = silver_gate_for(raw_day, candidate)
    failed = quality.failed_errors(gate)
    if failed:
        return SilverResult(candidate, gate, False, failed)
    path = snapshots.write_silver(candidate, layout.silver, day)
    written = snapshots.read_silver(spark, layout.silver, day)
    snapshots.publish(spark, layout.silver, day, path, written.count())
    return SilverResult(written, gate, True, failed)


# ---------------------------------------------------------------- history

@dataclass
class MergeResult:
    history: DataFrame
    reconcile: DataFrame
    set_aside: DataFrame
    version: Version | None
    kinds: dict
    failed: list[str]


RECONCILE_DDL = (
    "total_in_stage BIGINT, active_after_merge BIGINT, total_in_history BIGINT, delisted BIGINT, "
    "delisted_fraction DOUBLE, passed BOOLEAN"
)


def split_stage(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted stage rows, set-aside rows with the names of the rules they break)."""
    flagged = quality.with_stage_violations(cleaning.to_stage(silver))
    accepted = flagged.filter(F.size("violations") == 0).drop("violations")
    return accepted, flagged.filter(F.size("violations") > 0)


def history_merge_day(spark: SparkSession, store: HistoryStore, silver: DataFrame, day: dt.date,
                      layout: Layout, max_delisted_fraction: float | None = None) -> MergeResult:
    """Merge one day's silver into the history as a new committed version.

    Refused (history unchanged) for an empty stage or a day before the history's latest
    date. Stage rows breaking a warehouse rule are set aside (written to quarantine) and
    count as absent. The new version is written, reconciled from what was written
    (stage rows == active rows), and committed only when that holds. Otherwise the result
    names the failed checks, has no version, and its history is the one before the merge.
    """
    prev = store.current()
    if prev.last_date is not None and day < prev.last_date:
        raise DayOutOfOrder(f"{day} is before the history's latest date {prev.last_date}")
    accepted, set_aside = split_stage(silver)
    set_aside.write.mode("overwrite").parquet(warehouse.partition_path(layout.stage_rejects, "day", day))
    attempt = merge_stage(spark, store, accepted, hist.stage_stats(accepted), day, max_delisted_fraction)
    reconcile = spark.createDataFrame([attempt.figures], RECONCILE_DDL)
    if attempt.failed:
        return MergeResult(store.history(prev), reconcile, set_aside, None, attempt.kinds, attempt.failed)
    version = store.publish(attempt.draft)
    return MergeResult(store.history(version), reconcile, set_aside, version, attempt.kinds, [])


@dataclass
class MergeAttempt:
    """A merge as written, not committed yet; ``figures`` are those of ``RECONCILE_DDL``."""

    draft: Version
    figures: tuple
    kinds: dict
    failed: list[str]


def merge_stage(spark: SparkSession, store: HistoryStore, stage: DataFrame, stats: hist.StageStats, day: dt.date,
                max_delisted_fraction: float | None = None) -> MergeAttempt:
    """Write what ``stage`` makes of the current history, and reconcile the written rows with it."""
    prev = store.current()
    rows = hist.merge_rows(store.active(prev), stage, stats, prev.next_id)
    folder = store.new_folder(prev.version + 1)
    part = F.when(F.col("is_active"), F.lit("active")).otherwise(F.lit("closed"))
    rows.withColumn("part", part).write.partitionBy("part").parquet(folder)

    written = spark.read.parquet(folder)
    counts = {(r["part"], r["_kind"]): (r["n"], r["max_id"]) for r in
              written.groupBy("part", "_kind").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("max_id")).collect()}
    n_active = sum(n for (p, _), (n, _) in counts.items() if p == "active")
    n_closed = sum(n for (p, _), (n, _) in counts.items() if p == "closed")
    max_id = max([m for (_, m) in counts.values() if m is not None] + [prev.next_id - 1])
    kinds = {k: n for (_, k), (n, _) in counts.items()}
    delisted = kinds.get(hist.KIND_DELISTED, 0)
    failed = [] if stats.rows == n_active else ["active_after_merge"]
    fraction = delisted / prev.n_active if prev.n_active else None
    if max_delisted_fraction is not None and fraction is not None and fraction > max_delisted_fraction:
        failed.append("delisted_fraction")
    figures = (stats.rows, n_active, n_active + prev.n_closed_total + n_closed, delisted, fraction, not failed)
    last = max([d for d in (prev.last_date, stats.last_date) if d is not None], default=None)
    draft = store.draft(prev, folder, n_active, n_closed, max_id + 1, last, day)
    return MergeAttempt(draft, figures, kinds, failed)


def new_store(spark: SparkSession, layout: Layout, base_history_path: str) -> HistoryStore:
    store = HistoryStore(spark, layout.history)
    store.initialise(base_history_path)
    return store


# ---------------------------------------------------------------- marts

MART_NAMES = ("dm_district_current", "dm_metro_current", "dm_price_drops")


def current_marts_refresh(spark: SparkSession, history: DataFrame, layout: Layout,
                          updated_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the three current marts, each stamped with one refresh time.

    Returns (mart, rows, updated_at) read back from what was written.
    """
    when = updated_at or dt.datetime.now().replace(microsecond=0)
    built = {
        "dm_district_current": marts.district_current(history),
        "dm_metro_current": marts.metro_current(history),
        "dm_price_drops": marts.price_drops(history),
    }
    summaries = []
    for name, df in built.items():
        marts.stamp(df, when).write.mode("overwrite").parquet(layout.mart(name))
        back = spark.read.parquet(layout.mart(name))
        summaries.append(back.agg(F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("updated_at"))
                         .select(F.lit(name).alias("mart"), "rows", "updated_at"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def district_history_day(spark: SparkSession, history: DataFrame, report_date: dt.date, layout: Layout) -> DataFrame:
    """Replace one report date of the daily district mart and return that date's rows."""
    rows = marts.district_history_day(history, report_date)
    warehouse.replace_partition(rows, layout.district_history, "report_date", report_date)
    back = warehouse.read_partitioned(spark, layout.district_history).filter(
        F.col("report_date") == F.lit(report_date)
    )
    dupes = back.groupBy("report_date", "okrug", "district").count().filter("count > 1").limit(1).count()
    if dupes:
        raise quality.GateFailed("district_history", ["(report_date, okrug, district) not unique"])
    return back.select("report_date", "okrug", "district", "total_flats", "avg_price_per_meter", "median_price_per_meter")


# ---------------------------------------------------------------- model

@dataclass
class ModelResult:
    metrics: DataFrame
    gate: DataFrame
    evaluated: DataFrame
    split: DataFrame
    model: object
    published: bool
    model_path: str | None


def price_model_train_day(spark: SparkSession, history: DataFrame, day: dt.date, layout: Layout,
                          settings: model.TreeSettings = model.TreeSettings()) -> ModelResult:
    """Dated training set -> boosted trees -> held-out metrics -> gate -> stored model."""
    features = model.history_features(history).persist()
    warehouse.write_dataset(features, layout.datasets, day, "flat_hash", ["flat_hash"])
    split = model.train_test_split(features).persist()
    fitted = model.train_price_model(split, settings)
    evaluated = model.evaluate_model(fitted, split).persist()
    metrics = model.model_metrics(evaluated, features)
    gate = model.model_gate(metrics)
    failed = quality.failed_errors(gate)
    path = model.save_model(fitted, layout.models, day) if not failed else None
    return ModelResult(metrics, gate, evaluated, split, fitted, not failed, path)


# ---------------------------------------------------------------- whole day

RUN_DDL = "stage STRING, status STRING, detail STRING"


def daily_run_day(spark: SparkSession, pages: DataFrame, day: dt.date, layout: Layout,
                  store: HistoryStore, settings: model.TreeSettings = model.TreeSettings()) -> DataFrame:
    """Pages -> raw -> silver -> history -> marts -> model for one day; stops at a failed gate.

    Returns one row per stage reached: (stage, status, detail).
    """
    report = []

    def done(stage: str, status: str, detail: str = "") -> DataFrame:
        report.append((stage, status, detail))
        return spark.createDataFrame(report, RUN_DDL)

    raw = raw_ingest_day(spark, pages, day, layout)
    if not raw.published:
        return done("raw", "failed", ",".join(quality.failed_errors(raw.gate)))
    done("raw", "published", raw.path)
    silver = silver_build_day(spark, raw.rows, day, layout)
    if not silver.published:
        return done("silver", "failed", ",".join(silver.failed))
    done("silver", "published", layout.silver)
    try:
        merged = history_merge_day(spark, store, silver.rows, day, layout)
    except (DayOutOfOrder, hist.EmptyStage) as exc:
        return done("history", "failed", str(exc))
    if merged.failed:
        return done("history", "failed", ",".join(merged.failed))
    done("history", "published", f"version {merged.version.version}")
    current_marts_refresh(spark, merged.history, layout)
    done("marts", "published", ",".join(MART_NAMES))
    district_history_day(spark, merged.history, day, layout)
    done("district_history", "published", day.isoformat())
    trained = price_model_train_day(spark, merged.history, day, layout, settings)
    if not trained.published:
        return done("model", "failed", ",".join(quality.failed_errors(trained.gate)))
    return done("model", "published", trained.model_path or "")
