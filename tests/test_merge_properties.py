"""Properties of the SCD2 merge on random small snapshots (made-up flats)."""

import datetime as dt
from decimal import Decimal
from functools import reduce

from hypothesis import given, settings, strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal import schemas
from kvartal.operators import history as hist

FLATS = ["a", "b", "c", "d"]
STAGE_DDL = (
    "flat_hash STRING, link STRING, title STRING, price BIGINT, is_apartament BOOLEAN, is_studio BOOLEAN, "
    "area DECIMAL(10,2), rooms_count INT, floor INT, total_floors INT, is_new_moscow BOOLEAN, address STRING, "
    "city STRING, okrug STRING, district STRING, metro_name STRING, metro_min INT, metro_type STRING, "
    "parsed_at TIMESTAMP_NTZ"
)

days = st.lists(
    st.dictionaries(st.sampled_from(FLATS), st.sampled_from([1_000_000, 2_000_000, 3_000_000]), min_size=1),
    min_size=1, max_size=4,
)


def _stage_rows(day_index, snapshot):
    base = dt.datetime(2026, 1, 1, 23, 0) + dt.timedelta(days=day_index)
    return [
        (f, f"https://x/{f}/{day_index}", f"title {day_index}", p, False, False, None, 1, 1, 5, False, "addr",
         "Москва", "ЦАО", "Арбат", None, None, None, base + dt.timedelta(minutes=FLATS.index(f)))
        for f, p in sorted(snapshot.items())
    ]


def _key(df):
    return sorted((r["flat_hash"], r["price"], r["effective_from"], r["effective_to"], r["is_active"]) for r in df.collect())


@settings(max_examples=4, deadline=None)
@given(days)
def test_batched_merge_equals_sequential_merges(spark, snapshots):
    history = spark.createDataFrame([], schemas.HISTORY_DDL)
    sequential = history
    ends, staged = [], []
    for i, snap in enumerate(snapshots, start=1):
        stage = spark.createDataFrame(_stage_rows(i, snap), STAGE_DDL)
        stats = hist.stage_stats(stage)
        ends.append(stats.max_parsed_at)
        staged.append(stage.withColumn("day_index", F.lit(i)))
        sequential = hist.scd2_merge(sequential, stage, stats=stats, id_base=1000 * i)
    all_stages = staged[0]
    for s in staged[1:]:
        all_stages = all_stages.unionByName(s)
    batched = hist.merge_days(history, all_stages, ends, 1).drop("_kind")
    assert _key(batched) == _key(sequential)

    active = sequential.filter("is_active").collect()
    assert len({r["flat_hash"] for r in active}) == len(active)
    assert {(r["flat_hash"], r["price"]) for r in active} == set(snapshots[-1].items())

    again = hist.scd2_merge(sequential, spark.createDataFrame(_stage_rows(len(snapshots), snapshots[-1]), STAGE_DDL))
    assert _key(again) == _key(sequential)


def test_batched_merge_tracks_several_columns(spark):
    """Made-up days on which a flat's area or price changes, or neither."""
    seen = [{"a": (1, 30), "b": (1, 40)}, {"a": (1, 31), "b": (1, 40)}, {"a": (2, 31)}, {"a": (2, 31), "b": (1, 41)}]
    tracked = ("price", "area")
    history, ends, staged = spark.createDataFrame([], schemas.HISTORY_DDL), [], []
    sequential = history
    for i, flats in enumerate(seen, start=1):
        rows = [(*r[:6], Decimal(flats[r[0]][1]), *r[7:]) for r in _stage_rows(i, {f: p for f, (p, _) in flats.items()})]
        stage = spark.createDataFrame(rows, STAGE_DDL)
        stats = hist.stage_stats(stage)
        ends.append(stats.max_parsed_at)
        staged.append(stage.withColumn("day_index", F.lit(i)))
        sequential = hist.scd2_merge(sequential, stage, tracked=tracked, stats=stats, id_base=1000 * i)
    batched = hist.merge_days(history, reduce(DataFrame.unionByName, staged), ends, 1, tracked=tracked).drop("_kind")
    assert _key(batched) == _key(sequential)
    assert sequential.count() == 5  # a: three versions, b: two
