"""Runs of a lasting warehouse: what a failed, repeated or interrupted run leaves behind."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from kvartal.operators import marts
from kvartal.plans import daily, warehouse_runs
from kvartal.plans.layout import Layout
from kvartal.sources import tables

DAYS = [dt.date(2026, 3, d) for d in (24, 25, 26, 27)]  # too many okrugs on the third


def _start(spark, root):
    layout = Layout(tempfile.mkdtemp(prefix="kvartal-runs-"))
    return layout, daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))


def _versions(df):
    return sorted((r["flat_hash"], r["price"], r["effective_from"], r["effective_to"]) for r in df.collect())


@pytest.fixture(scope="module")
def whole(spark, data_root):
    root = f"{data_root}/sf0.01"
    layout, store = _start(spark, root)
    raw = tables.listing_snapshots(spark, root).filter(F.col("snapshot_day").isin(DAYS))
    return raw, layout, store, warehouse_runs.run_days(spark, raw, store, layout)


def test_a_failed_day_changes_nothing_and_the_next_goes_on(spark, whole):
    raw, layout, store, runs = whole
    assert [(r.snapshot_day, r.status, r.failed_check) for r in runs] == [
        (DAYS[0], "applied", None), (DAYS[1], "applied", None), (DAYS[2], "failed", "okrug_count"), (DAYS[3], "applied", None)
    ]
    assert all(r.stage_rows == r.active_after for r in runs if r.status == "applied")
    assert (runs[2].active_after, runs[2].history_rows) == (runs[1].active_after, runs[1].history_rows)
    assert [v.day for v in store.versions()[1:]] == [DAYS[0], DAYS[1], DAYS[3]]
    assert sorted(map(tuple, warehouse_runs.read_runs(spark, store, layout).collect())) == [
        tuple(vars(r).values()) for r in runs
    ]
    # What was published with the last commit belongs to its history.
    current = store.table("dm_district_current").drop("updated_at")
    assert sorted(map(str, current.collect())) == sorted(map(str, marts.district_current(store.history()).collect()))
    assert {r[0] for r in store.table_by_day("dm_district_history").select("report_date").distinct().collect()} == {DAYS[0], DAYS[1], DAYS[3]}
    assert store.table("stage").count() == runs[-1].stage_rows
    told = {r["day"]: r["n"] for r in spark.read.parquet(layout.metrics).groupBy("day").agg(F.count("*").alias("n")).collect()}
    assert told == {DAYS[0]: 25, DAYS[1]: 25, DAYS[2]: 20, DAYS[3]: 25}


def test_a_repeated_run_changes_nothing(spark, whole):
    raw, layout, store, runs = whole
    before = _versions(store.history())
    again = warehouse_runs.run_days(spark, raw, store, layout, DAYS[-1:])
    assert again == runs[-1:] and _versions(store.history()) == before
    assert warehouse_runs.run_days(spark, raw, store, layout) == []
    late = warehouse_runs.run_days(spark, raw, store, layout, DAYS[:1])
    assert late[0].failed_check == "day_order" and _versions(store.history()) == before
