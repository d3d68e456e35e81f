"""Runs of one lasting warehouse, day after day.

A run takes a day's raw cards through the gates into silver and the stage, merges the stage into the history
that the last applied run left, and refreshes the marts. Everything is written to folders of the run's own.
One commit row of the history store then publishes the day's silver, stage, history and marts together, so a
run that fails or dies leaves all of them as they were, and the next day's run goes on from there.

Cleaning doesn't depend on the history, so the days that are due are cleaned in one pass. They are merged one
by one. Commits tell which days were applied, and a table of failed runs tells the rest, so a restart knows
what is still to do.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas
from kvartal.operators import cleaning, history as hist, marts, model, quality
from kvartal.plans import daily
from kvartal.plans.layout import Layout
from kvartal.plans.metrics import MERGE_NUMBERS, RAW_RATES, SILVER_COUNTS
from kvartal.sources import warehouse
from kvartal.sources.history_store import HistoryStore, Version

RUN_DDL = (
    "snapshot_day DATE, status STRING, failed_check STRING, raw_rows BIGINT, silver_rows BIGINT, stage_rows BIGINT, "
    "active_after BIGINT, history_rows BIGINT"
)
METRIC_DDL = "stage STRING, metric STRING, value DOUBLE"


@dataclass(frozen=True)
class DayRun:
    """What became of one run; the columns of ``RUN_DDL``."""

    snapshot_day: dt.date
    status: str
    failed_check: str | None
    raw_rows: int
    silver_rows: int | None
    stage_rows: int | None
    active_after: int
    history_rows: int


@dataclass
class DueDays:
    """Days that are cleaned and checked, but not merged: their figures, and where their rows lie."""

    folder: str
    raw: dict[dt.date, dict]
    silver: dict[dt.date, dict]
    stages: dict[dt.date, hist.StageStats]
    gates: dict[tuple[str, dt.date], dict]

    def failed_check(self, stage: str, day: dt.date) -> str | None:
        checks = self.gates.get((stage, day), {})
        return next((name for name, c in checks.items() if c["severity"] == "error" and not c["passed"]), None)


def _clean_days(raw: DataFrame, layout: Layout, check_raw: bool) -> DueDays:
    """Silver and stage of all days of ``raw``, written by day, with their profiles and gates."""
    day, spark = "snapshot_day", raw.sparkSession
    gates: dict[tuple[str, dt.date], dict] = {}

    def figures(profile: DataFrame) -> dict[dt.date, dict]:
        return {r[day]: r.asDict() for r in profile.collect()}  # one row for each day

    def check(stage: str, table: DataFrame) -> None:
        for row in table.collect():
            gates.setdefault((stage, row[day]), {})[row["check"]] = row

    def local(rows: dict[dt.date, dict], schema) -> DataFrame:
        return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows.values()], schema)

    profile = quality.raw_profile_by_day(raw)
    raw_figures = figures(profile)
    check("raw", quality.raw_gate(local(raw_figures, profile.schema), day))
    due = DueDays(layout.run_folder(), raw_figures, {}, {}, gates)
    passed = [d for d in raw_figures if not (check_raw and due.failed_check("raw", d))]

    silver = cleaning.latest_listing(
        cleaning.valid_listings(cleaning.parse_listings(raw.filter(F.col(day).isin(passed)))), day, "flat_hash"
    )
    silver = silver.select(day, *schemas.SILVER_COLUMNS)
    silver.write.partitionBy(day).parquet(f"{due.folder}/silver")
    silver = spark.read.schema(silver.schema).parquet(f"{due.folder}/silver")
    profile = quality.silver_profile(silver, day).withColumn("raw_count", F.lit(0).cast("bigint"))
    found = figures(profile)
    nothing = {c: 0 if c in ("total_rows", "all_districts", "okrugs") else None for c in profile.columns}
    due.silver = {d: {**nothing, **found.get(d, {}), day: d, "raw_count": raw_figures[d]["total_rows"]} for d in passed}
    check("silver", quality.silver_checks(local(due.silver, profile.schema), day))

    stage = quality.with_stage_violations(silver.select(day, *schemas.STAGE_COLUMNS), day)
    stage = stage.withColumn("accepted", F.size("violations") == 0)
    stage.write.partitionBy(day, "accepted").parquet(f"{due.folder}/stage")
    accepted = spark.read.schema(stage.schema).parquet(f"{due.folder}/stage").filter("accepted")
    stats = accepted.groupBy(day).agg(
        F.count(F.lit(1)).alias("n"), F.max("parsed_at").alias("end"), F.max(F.to_date("parsed_at")).alias("last")
    )
    due.stages = {r[day]: hist.StageStats(r["n"], r["end"], r["last"]) for r in stats.collect()}
    return due


def _day_metrics(due: DueDays, day: dt.date, merge: tuple | None) -> list[tuple[str, str, float | None]]:
    rows = []
    for stage, profiles, names in (("raw", due.raw, RAW_RATES), ("silver", due.silver, SILVER_COUNTS)):
        own = profiles.get(day, {})
        rows += [(stage, name, own[name]) for name in own if name not in ("snapshot_day", "raw_count")]
        rows += [(stage, name, due.gates[stage, day][name]["value"]) for name in names if (stage, day) in due.gates]
    rows += [("merge", *pair) for pair in zip(MERGE_NUMBERS, merge or (), strict=False)]
    return [(stage, name, None if value is None else float(value)) for stage, name, value in rows]


def _write_tables(built: dict[str, tuple[Callable[[], DataFrame], str]]) -> None:
    """Build and write small tables side by side, as their jobs are short and would wait for one another."""
    with ThreadPoolExecutor(len(built)) as pool:
        for done in [pool.submit(lambda make=make, to=to: make().write.mode("overwrite").parquet(to)) for make, to in built.values()]:
            done.result()


def _marts(history: DataFrame, day: dt.date, folder: str) -> dict[str, tuple[Callable[[], DataFrame], str]]:
    now = dt.datetime.now().replace(microsecond=0)
    built = {
        "dm_district_current": lambda: marts.stamp(marts.district_current(history), now),
        "dm_metro_current": lambda: marts.stamp(marts.metro_current(history), now),
        "dm_price_drops": lambda: marts.stamp(marts.price_drops(history), now),
        "dm_district_history": lambda: marts.district_history_day(history, day),
    }
    return {name: (make, f"{folder}/{name}") for name, make in built.items()}


def run_days(spark: SparkSession, raw: DataFrame, store: HistoryStore, layout: Layout, days: list[dt.date] | None = None,
             check_raw: bool = True, stop_at_failure: bool = False, refresh_marts: bool = True) -> list[DayRun]:
    """Run the given days of ``raw`` in ascending order, or all that have had no run yet.

    A day fails at its raw gate, its silver gate, an empty stage, a date before the history's latest one, or
    when the merged history doesn't match the stage. A failed day doesn't stop the next ones unless
    ``stop_at_failure`` is set. Running the latest applied day again changes nothing.
    """
    if days is None:
        done = {r["snapshot_day"] for r in read_runs(spark, store, layout).select("snapshot_day").collect()}
        days = [r[0] for r in raw.select("snapshot_day").distinct().collect() if r[0] not in done]
    if not days:
        return []
    due = _clean_days(raw.filter(F.col("snapshot_day").isin(days)), layout, check_raw)
    if missing := sorted(set(days) - set(due.raw)):
        raise ValueError(f"no raw rows are stored for {', '.join(map(str, missing))}")
    runs = []
    for day in sorted(set(days)):
        runs.append(_run_day(spark, store, layout, due, day, check_raw, refresh_marts))
        if stop_at_failure and runs[-1].status == "failed":
            break
    return runs


def _run_day(spark: SparkSession, store: HistoryStore, layout: Layout, due: DueDays, day: dt.date, check_raw: bool,
             refresh_marts: bool) -> DayRun:
    prev, stats = store.current(), due.stages.get(day)
    failed = (due.failed_check("raw", day) if check_raw else None) or due.failed_check("silver", day)
    if not failed and stats is None:
        failed = "stage_empty"
    if not failed and prev.last_date is not None and day < prev.last_date:
        failed = "day_order"
    attempt = None
    if not failed:
        stage_folder = f"{due.folder}/stage/snapshot_day={day}/accepted=true"
        attempt = daily.merge_stage(spark, store, spark.read.parquet(stage_folder), stats, day)
        failed = "reconcile" if attempt.failed else None
    raw_rows, silver_rows = due.raw[day]["total_rows"], due.silver.get(day, {}).get("total_rows")
    metrics = spark.createDataFrame(_day_metrics(due, day, attempt and attempt.figures), METRIC_DDL).coalesce(1)
    written = {"metrics": (lambda: metrics, warehouse.partition_path(layout.metrics, "day", day))}
    if failed:
        _write_tables(written)
        run = DayRun(day, "failed", failed, raw_rows, silver_rows, None, prev.n_active, prev.n_active + prev.n_closed_total)
        row = spark.createDataFrame([(*astuple(run), time.time_ns())], RUN_DDL + ", run_at BIGINT")
        row.coalesce(1).write.mode("append").parquet(layout.failed_runs)
        return run
    if refresh_marts:
        written |= _marts(store.history(attempt.draft), day, layout.run_folder())
    _write_tables(written)
    tables = {"silver": f"{due.folder}/silver/snapshot_day={day}", "stage": stage_folder}
    tables |= {name: to for name, (_, to) in written.items() if name != "metrics"}
    figures = {"raw_rows": raw_rows, "silver_rows": silver_rows, "stage_rows": stats.rows, "run_at": time.time_ns()}
    return _applied(store.publish(attempt.draft, tables, figures))


def _applied(v: Version) -> DayRun:
    counts = (v.figures[name] for name in ("raw_rows", "silver_rows", "stage_rows"))
    return DayRun(v.day, "applied", None, *counts, v.n_active, v.n_active + v.n_closed_total)


def read_runs(spark: SparkSession, store: HistoryStore, layout: Layout) -> DataFrame:
    """The last run of each day, with the columns of ``RUN_DDL``."""
    applied = [(*astuple(_applied(v)), v.figures["run_at"]) for v in store.versions() if v.figures]
    runs = spark.createDataFrame(applied, RUN_DDL + ", run_at BIGINT")
    runs.limit(0).write.mode("append").parquet(layout.failed_runs)  # the table is there before the first failure
    runs = runs.unionByName(spark.read.schema(runs.schema).parquet(layout.failed_runs))
    last = F.max_by(F.struct(*[c for c in runs.columns if c != "run_at"]), "run_at")
    return runs.groupBy("snapshot_day").agg(last.alias("run")).select("run.*")


def train_on_latest(spark: SparkSession, store: HistoryStore, layout: Layout,
                    settings: model.TreeSettings = model.TreeSettings()) -> daily.ModelResult:
    """Train and gate the price model on the present history, and add its errors to the day's metrics."""
    day = store.current().day or store.current().last_date
    trained = daily.price_model_train_day(spark, store.history(), day, layout, settings)
    found = trained.metrics.first().asDict()
    path = warehouse.partition_path(layout.metrics, "day", day)
    before = [tuple(r) for r in spark.read.schema(METRIC_DDL).parquet(path).filter("stage <> 'model'").collect()]
    rows = before + [("model", name, None if value is None else float(value)) for name, value in found.items()]
    warehouse.replace_partition(spark.createDataFrame(rows, METRIC_DDL).coalesce(1), layout.metrics, "day", day)
    return trained
