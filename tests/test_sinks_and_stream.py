"""Round trips of the sinks, reruns, and the restartable marker stream."""

import datetime as dt
import os
import tempfile
from kvartal.sources import snapshots, tables

DAY = dt.date(2026, 3, 1)


def _scratch():
    return tempfile.mkdtemp(prefix="kvartal-sink-")


def test_raw_round_trip_and_rerun(spark, sf001):
    root = _scratch()
    day_rows = tables.raw_fields(tables.listing_snapshots(spark, sf001, DAY))
    other = dt.date(2026, 3, 2)
    snapshots.write_raw(tables.raw_fields(tables.listing_snapshots(spark, sf001, other)), root, other)
    path = snapshots.write_raw(day_rows.limit(5), root, DAY)
    assert path.endswith("year=2026/month=03/day=01")
    snapshots.write_raw(day_rows, root, DAY)
    back = snapshots.read_raw(spark, root, DAY)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, day_rows.collect()), key=repr)
    assert snapshots.read_raw(spark, root, other).count() == tables.listing_snapshots(spark, sf001, other).count()
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"description":null' in text


def _summary(df):
    return sorted((r["flat_hash"], r["price"], r["effective_from"], r["effective_to"]) for r in df.collect())
