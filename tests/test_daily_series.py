"""The daily district series over a range of dates, and its partitions in the mart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from kvartal.operators import marts
from kvartal.sources import tables

FIRST, LAST = dt.date(2025, 10, 2), dt.date(2026, 2, 28)


def test_range_equals_single_days(spark, sf001):
    history = tables.read_table(spark, sf001, "flat_versions")
    series = marts.district_history_range(history, FIRST, LAST).cache()
    for day in (FIRST, dt.date(2025, 12, 31), LAST):
        got = sorted(map(tuple, series.filter(F.col("report_date") == day).collect()), key=repr)
        assert got == sorted(map(tuple, marts.district_history_day(history, day).collect()), key=repr) != []
    assert series.count() == series.select("report_date", "okrug", "district").distinct().count()
    assert series.agg(F.min("report_date"), F.max("report_date")).first() == (FIRST, LAST)


def test_versions_are_not_repeated_by_day(spark):
    """Two versions of 200 days give rows for the dates, not for each version."""
    row = lambda i, d: (i, "ЮАО", d, 10_000_000 + i, 50, dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 7, 20, 9))
    kinds = "id long, okrug string, district string, price long, area int, effective_from timestamp_ntz, effective_to timestamp_ntz"
    history = spark.createDataFrame([row(1, None), row(2, None), row(3, "x")], kinds)
    got = marts.district_history_range(history, dt.date(2026, 1, 1), dt.date(2026, 3, 1)).collect()
    assert len(got) == 2 * 60
    assert {(r["district"], r["total_flats"], r["median_price_per_meter"]) for r in got} == {(None, 2, 200_000), ("x", 1, 200_000)}
