"""Marts built from the price history.

* district statistics of the current market, and of the market on given dates;
* station statistics of the current market;
* active flats whose price dropped against their previous version.

Averages of price per m2 are means of exact per-row decimal quotients, rounded once
(halves away from zero); medians are exact, from double-precision quotients (the mean of
the two middle values for even counts), rounded halves to even. Medians use the
distributed ``exact_median`` so a district holding a large share of the market does not
end up in one task; ``approx`` uses Spark's mergeable quantile sketch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal import config
from kvartal.functions.rounding import mean_half_away, percent_half_away, price_per_meter_double, price_per_meter_exact
from kvartal.functions.wall_clock import wall_clock
from kvartal.operators.history import active_flats, alive_between
from kvartal.operators.quantiles import changes, exact_median, join_on_groups, medians_over_time

DISTRICT_KEYS = ["okrug", "district"]


def _with_ppm(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_ppm_exact": price_per_meter_exact(F.col("price"), F.col("area")),
            "_ppm": price_per_meter_double(F.col("price"), F.col("area")),
        }
    )


def _price_stats(group_cols: list[str], with_prices: bool) -> list:
    aggs = [
        F.count(F.lit(1)).cast("int").alias("total_flats"),
        F.sum("_ppm_exact").alias("_ppm_sum"),
        F.count("_ppm_exact").alias("_ppm_n"),
    ]
    if with_prices:
        aggs += [
            F.sum(F.col("price").cast("decimal(38,0)")).alias("_price_sum"),
            F.count("price").alias("_price_n"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        ]
    return aggs


def _median(df: DataFrame, group_cols: list[str], approx: bool) -> DataFrame:
    if approx:
        return df.groupBy(*group_cols).agg(
            F.percentile_approx("_ppm", 0.5, 10000).alias("_median")
        )
    return exact_median(df, group_cols, "_ppm", "_median")


def _finish(stats: DataFrame, med: DataFrame, group_cols: list[str]) -> DataFrame:
    out = join_on_groups(stats, med, group_cols)
    return out.withColumns(
        {
            "avg_price_per_meter": mean_half_away(F.col("_ppm_sum"), F.col("_ppm_n")).cast("bigint"),
            "median_price_per_meter": F.bround(F.col("_median"), 0).cast("bigint"),
        }
    )


def district_stats(rows: DataFrame, approx: bool = False) -> DataFrame:
    """Per (okrug, district): count, average and median ppm, average and range of price."""
    df = _with_ppm(rows)
    stats = df.groupBy(*DISTRICT_KEYS).agg(*_price_stats(DISTRICT_KEYS, True))
    out = _finish(stats, _median(df, DISTRICT_KEYS, approx), DISTRICT_KEYS)
    return out.select(
        "okrug", "district", "total_flats",
        mean_half_away(F.col("_price_sum"), F.col("_price_n")).cast("bigint").alias("avg_price"),
        "avg_price_per_meter", "median_price_per_meter", "min_price", "max_price",
    )


def district_current(history: DataFrame, approx: bool = False) -> DataFrame:
    """District statistics of the active versions (the current market)."""
    return district_stats(active_flats(history), approx)


def metro_current(history: DataFrame, min_flats: int = config.MIN_STATION_FLATS) -> DataFrame:
    """Per station with more than ``min_flats`` active flats and a walking average."""
    df = _with_ppm(active_flats(history).filter(F.col("metro_name").isNotNull()))
    walk = F.when((F.col("metro_type") == "walk") & F.col("metro_min").isNotNull(), F.col("metro_min"))
    stats = df.groupBy("metro_name").agg(
        *_price_stats(["metro_name"], True),
        F.sum(walk.cast("decimal(38,0)")).alias("_walk_sum"),
        F.count(walk).alias("_walk_n"),
    )
    out = _finish(stats, _median(df, ["metro_name"], False), ["metro_name"])
    out = out.withColumn("avg_walking_min", mean_half_away(F.col("_walk_sum"), F.col("_walk_n"), 2).cast("decimal(12,2)"))
    return out.filter((F.col("total_flats") > min_flats) & F.col("avg_walking_min").isNotNull()).select(
        "metro_name", "total_flats",
        mean_half_away(F.col("_price_sum"), F.col("_price_n")).cast("bigint").alias("avg_price"),
        "avg_price_per_meter", "median_price_per_meter", "avg_walking_min",
    )


def district_history_day(history: DataFrame, report_date: dt.date) -> DataFrame:
    """District ppm statistics of the versions alive on ``report_date``."""
    start = dt.datetime.combine(report_date, dt.time())
    alive = history.filter(alive_between(start, start + dt.timedelta(days=1)))
    df = _with_ppm(alive)
    stats = df.groupBy(*DISTRICT_KEYS).agg(*_price_stats(DISTRICT_KEYS, False))
    out = _finish(stats, _median(df, DISTRICT_KEYS, False), DISTRICT_KEYS)
    return out.select(
        F.lit(report_date).cast("date").alias("report_date"),
        "okrug", "district", "total_flats", "avg_price_per_meter", "median_price_per_meter",
    )


def live_spans(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Versions alive in [first, last], with the dates ``since`` and ``until`` (excluded) cut to that range."""
    end_bound = dt.datetime.combine(first + dt.timedelta(days=1), dt.time())
    start_bound = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return history.filter(
        (F.col("effective_from") < wall_clock(start_bound)) & (F.col("effective_to") >= wall_clock(end_bound))
    ).withColumns({
        "since": F.greatest(F.to_date("effective_from"), F.lit(first)),
        "until": F.least(F.to_date("effective_to"), F.lit(last + dt.timedelta(days=1))),
    }).filter("since < until")


def district_history_range(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The daily district series for every date of [first, last].

    Versions aren't repeated for each day. They change a district's counts and sums on the day they come
    and on the day they go, running totals follow, and each state lasts until the next change.
    """
    named = F.to_json(F.struct(*DISTRICT_KEYS)).alias("group")  # either may be NULL
    spans = _with_ppm(live_spans(history, first, last)).select(
        named, "since", "until", F.col("_ppm").alias("value"), F.coalesce("_ppm_exact", F.lit(0)).alias("_exact"),
        F.col("_ppm_exact").isNotNull().cast("int").alias("_priced"),
    )
    moved = changes(spans, "group", total_flats=F.lit(1), _ppm_sum=F.col("_exact"), _ppm_n=F.col("_priced"))
    by_group = Window.partitionBy("group").orderBy("date")
    totals = {c: F.sum(c).over(by_group) for c in ("total_flats", "_ppm_sum", "_ppm_n")}
    states = moved.select("group", "date", F.lead("date").over(by_group).alias("_next"), *[t.alias(c) for c, t in totals.items()])
    states = states.filter("total_flats > 0").join(medians_over_time(spans, "_median"), ["group", "date"], "left")
    keys = F.from_json("group", "okrug string, district string")
    return states.select(
        F.explode(F.sequence("date", F.date_sub("_next", 1))).alias("report_date"),
        *[keys[c].alias(c) for c in DISTRICT_KEYS],
        F.col("total_flats").cast("int").alias("total_flats"),
        mean_half_away(F.col("_ppm_sum"), F.col("_ppm_n")).cast("bigint").alias("avg_price_per_meter"),
        F.bround("_median", 0).cast("bigint").alias("median_price_per_meter"),
    )


def price_drops(history: DataFrame, min_drop: int = config.MIN_PRICE_DROP) -> DataFrame:
    """Active flats more than ``min_drop`` roubles below their previous version.

    The previous price comes from ``lag`` over each flat's versions by start time, across
    delisting gaps; the filters run after the window, as the semantics require.
    """
    w = Window.partitionBy("flat_hash").orderBy("effective_from", "id")
    df = history.select(
        "flat_hash", "link", "district", "area", "rooms_count", "is_active",
        F.coalesce(F.lag("price").over(w), F.col("price")).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    drop = F.col("old_price") - F.col("new_price")
    kept = df.filter(F.col("is_active") & (F.col("new_price") < F.col("old_price")) & (drop > min_drop))
    pct = percent_half_away(drop, F.col("old_price"))
    return kept.select(
        "flat_hash", "link", "district", "area", "rooms_count", "old_price", "new_price",
        pct.cast("decimal(6,2)").alias("drop_percent"), drop.alias("drop_abs"),
    ).orderBy(F.col("drop_percent").desc())


def snapshot_district_stats(stage: DataFrame) -> DataFrame:
    """District statistics of one day's stage taken as the first history."""
    return district_stats(stage)


def stamp(df: DataFrame, updated_at: dt.datetime) -> DataFrame:
    """Add the refresh time ``updated_at`` (one value for the whole run)."""
    return df.withColumn("updated_at", wall_clock(updated_at))
