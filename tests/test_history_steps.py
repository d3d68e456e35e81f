"""The single steps on the history, its rules, and coverage of a crawl, on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from kvartal import schemas
from kvartal.operators import history as hist, marts, quality
from test_merge_properties import STAGE_DDL, _stage_rows

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)
T = [dt.datetime(2026, 1, d, 9) for d in range(1, 10)]


def version(i, flat, price, since, until=OPEN, **other):
    row = dict.fromkeys(schemas.HISTORY_COLUMNS)
    row |= {
        "id": i, "flat_hash": flat, "link": "https://x", "title": "flat", "price": price, "is_apartament": False,
        "is_studio": False, "area": Decimal(50), "rooms_count": 1, "floor": 2, "total_floors": 5, "is_new_moscow": False,
        "address": "addr", "city": "Москва", "okrug": "ЦАО", "district": "Арбат", "effective_from": since,
        "effective_to": until, "is_active": until == OPEN,
    }
    return tuple((row | other).values())


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        version(1, "a", 100, T[0], T[1]),
        version(2, "a", 200, T[1]),
        version(3, "b", 300, T[0]),
        version(4, "c", 400, T[0], metro_min=7, metro_type="transport"),
        version(5, "d", 500, T[0], T[2], metro_min=3, metro_type="walk"),
        version(6, "d", 450, T[3], T[4], metro_min=4, metro_type="walk"),
    ]
    return spark.createDataFrame(rows, schemas.HISTORY_DDL)


@pytest.fixture(scope="module")
def stage(spark):
    return spark.createDataFrame(_stage_rows(9, {"a": 200, "b": 350, "d": 450}), STAGE_DDL)  # at 2026-01-10 23:00 to 23:03


def test_closing_and_opening(history, stage):
    end = dt.datetime(2026, 1, 10, 23, 3)
    gone = hist.close_missing(history, stage).collect()
    assert [(r["id"], r["effective_to"], r["is_active"]) for r in gone] == [(4, end, False)]
    changed = hist.close_changed(history, stage).collect()
    assert [(r["id"], r["price"], r["effective_to"], r["is_active"]) for r in changed] == [(3, 300, end.replace(minute=1), False)]
    opened = sorted(hist.open_versions(history, stage).collect(), key=lambda r: r["flat_hash"])
    assert [(r["flat_hash"], r["price"], r["effective_to"], r["is_active"]) for r in opened] == [("b", 350, OPEN, True), ("d", 450, OPEN, True)]
    assert len({r["id"] for r in opened} - set(range(7))) == 2


def test_every_broken_rule_is_counted(spark):
    rows = [
        version(1, "a", 100, T[0], T[3]),
        version(2, "a", 100, T[2], T[5]),  # overlaps the first
        version(3, "a", 100, T[5]),
        version(4, "b", 100, T[0]),
        version(5, "b", 100, T[1]),  # a second active version, which overlaps
        version(6, "c" * 33, 100, T[0]),
        version(7, "d", 0, T[0]),
        version(8, "e", 100, T[0], floor=9),
        version(9, "f", 100, T[0], okrug="XX", metro_type="boat"),
        version(10, "g", 100, T[0], T[1], is_active=True),
        version(11, "h", 100, T[4], T[1]),
        version(12, "i", 100, T[0], title=None, district="x" * 101, metro_name="x" * 101, city="x" * 51),
        version(13, "j", 100, T[0], title="x" * 101),
        version(14, "k", 100, T[0], T[8]),  # the next two lie within it
        version(15, "k", 100, T[1], T[2]),
        version(16, "k", 100, T[3], T[4]),
    ]
    found = {r["rule"]: r["n_rows"] for r in quality.history_constraint_violations(spark.createDataFrame(rows, schemas.HISTORY_DDL)).collect()}
    assert found == {name: 1 for name in quality.HISTORY_RULES} | {"one_active_per_flat": 2, "version_overlap": 7}


def test_station_figures(spark):
    rows = [version(i, f"f{i}", 1000 * i, T[0], metro_name="Арбат", metro_min=i, metro_type="walk" if i % 2 else "transport") for i in range(1, 5)]
    rows += [version(9, "x", 100, T[0], metro_name="Ride", metro_min=5, metro_type="transport")] * 4
    got = marts.metro_current(spark.createDataFrame(rows, schemas.HISTORY_DDL), min_flats=3).collect()
    assert [tuple(r) for r in got] == [("Арбат", 4, 2500, 50, 50, Decimal("2.00"))]
