import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kvartal import schemas
from kvartal.operators import market_reports
from kvartal.operators.history import flats_as_of

OPEN = "9999-12-31 23:59:59"


def history(spark, rows):
    """Rows of (id, flat, price, from, to, walking minutes, way); the other columns are alike."""
    columns = [c.split()[0] for c in schemas.HISTORY_DDL.split(", ")]
    full = []
    for i, flat, price, start, end, minutes, way in rows:
        row = dict.fromkeys(columns) | {
            "id": i, "flat_hash": flat, "price": price, "area": Decimal(50), "metro_name": "Арбатская",
            "metro_min": minutes, "metro_type": way, "is_active": end == OPEN,
            "effective_from": dt.datetime.fromisoformat(start), "effective_to": dt.datetime.fromisoformat(end),
        }
        full.append(tuple(row[c] for c in columns))
    return spark.createDataFrame(full, schemas.HISTORY_DDL)


def test_lifetimes(spark):
    rows = [
        (1, "a", 1000, "2026-01-01 23:10", "2026-01-03 23:10", 5, "walk"),
        (2, "a", 900, "2026-01-03 23:10", "2026-01-05 23:10", 5, "walk"),  # repriced: the same listing
        (3, "a", 995, "2026-01-08 23:10", OPEN, 5, "walk"),  # back after a gap
        (4, "b", 700, "2026-01-09 10:00", "2026-01-09 20:00", 5, "walk"),  # never on the market at a day's end
        (5, "b", 700, "2026-01-11 10:00", OPEN, 5, "walk"),  # later than the day
    ]
    got = {r["flat_hash"]: tuple(r)[1:] for r in market_reports.flat_lifetimes(history(spark, rows), dt.date(2026, 1, 10)).collect()}
    assert got == {
        "a": (dt.date(2026, 1, 1), 7, 2, 2, 1000, 995, 5, Decimal("0.50"), True),
        "b": (dt.date(2026, 1, 9), 0, 0, 0, 700, 700, 0, Decimal("0.00"), False),
    }


def test_walk_premium(spark):
    flats = [(5, 6_000_000), (1, 8_000_000), (6, 5_000_000), (16, 4_000_000), (40, 5_000_000)]
    rows = [(i, str(i), price, "2026-01-01", OPEN, minutes, "walk") for i, (minutes, price) in enumerate(flats)]
    rows += [(8, "8", 99, "2026-01-01", OPEN, 3, "transport"), (9, "9", 99, "2026-01-01", "2026-01-02", 3, "walk")]
    got = {tuple(r)[1:] for r in market_reports.station_walk_premium(history(spark, rows)).collect()}
    assert got == {
        ("0-5", 2, 140_000, Decimal("55.56")),
        ("6-10", 1, 100_000, Decimal("11.11")),
        ("16+", 2, 90_000, Decimal("0.00")),
    }


def test_time_on_market(spark):
    rows = [
        (1, "z", 1, "2026-01-01 09:00", "2026-01-09 09:00", 5, "walk"),  # may have been listed before
        (2, "a", 1, "2026-01-02 09:00", "2026-01-04 09:00", 5, "walk"),  # 2 days
        (3, "a", 1, "2026-01-06 09:00", "2026-01-07 09:00", 5, "walk"),  # 3 days, as it is repriced
        (4, "a", 2, "2026-01-07 09:00", "2026-01-09 09:00", 5, "walk"),
        (5, "b", 1, "2026-01-07 09:00", OPEN, 5, "walk"),  # 4 days so far
        (6, "n", 1, "2026-01-05 09:00", OPEN, 5, "walk"),  # without district
        (7, "b", 1, "2026-01-12 09:00", OPEN, 5, "walk"),  # later than the day
    ]
    versions = history(spark, rows).withColumn("district", F.when(F.col("flat_hash") != "n", "Арбат"))
    got = {r["district"]: tuple(r)[2:] for r in market_reports.district_time_on_market(versions, dt.date(2026, 1, 10)).collect()}
    assert got == {"Арбат": (3, 2, 3), None: (1, 0, None)}


def test_price_index_moves_only_with_repeat_flats(spark):
    rows = [
        (1, "a", 100, "2026-01-01 09:00", "2026-01-03 09:00", 5, "walk"),
        (2, "a", 200, "2026-01-03 09:00", "2026-01-04 09:00", 5, "walk"),
        (3, "b", 900, "2026-01-02 09:00", "2026-01-04 09:00", 5, "walk"),  # new flats don't move it
        (4, "b", 450, "2026-01-06 09:00", OPEN, 5, "walk"),  # back after two dates without any flat
        (5, "c", 0, "2026-01-01 09:00", OPEN, 5, "walk"),  # no price
        (6, "b", 1, "2026-01-06 08:00", "2026-01-07 09:00", 5, "walk"),  # started earlier than 4
    ]
    index = market_reports.district_price_index(history(spark, rows), dt.date(2026, 1, 1), dt.date(2026, 1, 7))
    got = {r["report_date"].day: (r["repeat_flats"], round(r["price_index"], 6)) for r in index.collect()}
    assert got == {1: (0, 100), 2: (1, 100), 3: (2, 141.421356), 6: (1, 70.710678), 7: (1, 70.710678)}
