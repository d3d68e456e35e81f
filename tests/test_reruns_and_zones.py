"""Results that must not depend on the session's time zone, on reruns or on what came before."""

import datetime as dt

import pytest

from kvartal import jobs
from kvartal.plans import daily
from kvartal.plans.layout import Layout
from kvartal.sources import snapshots, tables

DAY = dt.date(2026, 3, 1)


@pytest.mark.parametrize("job", ["scd2_merge", "flats_as_of", "history_constraint_violations"])
def test_zone_of_the_session_changes_nothing(spark, sf0001, job):
    found = []
    try:
        for zone in ("UTC", "Europe/Moscow"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(str, getattr(jobs, job)(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_failed_rerun_keeps_the_published_day(spark, sf0001, tmp_path):
    layout = Layout(str(tmp_path))
    raw = tables.raw_fields(tables.listing_snapshots(spark, sf0001, DAY))
    good = daily.silver_build_day(spark, raw, DAY, layout)
    rows = good.rows.count()
    assert good.published and rows > 0
    assert not daily.silver_build_day(spark, raw.limit(0), DAY, layout).published
    assert snapshots.read_silver(spark, layout.silver, DAY).count() == rows
    assert snapshots.is_published(spark, layout.silver, DAY)


def test_withdrawn_day_is_not_published(spark, tmp_path):
    root = str(tmp_path)
    snapshots.publish(spark, root, DAY, "somewhere", 1)
    assert snapshots.is_published(spark, root, DAY)
    snapshots.withdraw(spark, root, DAY)
    assert not snapshots.is_published(spark, root, DAY)
