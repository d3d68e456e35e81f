"""Type-2 (SCD2) price history: selection, the three merge steps and the merge itself.

A history row is one price version of a physical flat, valid on
``[effective_from, effective_to)``; the open version ends at ``9999-12-31 23:59:59`` and
is the only active one. Each daily stage (one row per flat) is taken as the whole
market: absent flats are delisted, flats with another price are repriced.

The merge touches only the active versions: one full outer join of the active rows and
the stage, shuffled on the flat key (both sides hold at most one row per key, so no key
is hot), emits for every key the closed and/or open rows. Closed versions never change
and are carried over without being read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal import config, schemas
from kvartal.functions.rounding import percent_half_away
from kvartal.functions.wall_clock import wall_clock


def _open_end() -> Column:
    return wall_clock(config.OPEN_END)


def active_flats(history: DataFrame) -> DataFrame:
    """The current market: the open version of every listed flat."""
    return history.filter(F.col("is_active"))


def alive_between(day_start: dt.datetime, day_end: dt.datetime) -> Column:
    """Versions with date(effective_from) <= day < date(effective_to), as bare bounds."""
    return (F.col("effective_from") < wall_clock(day_end)) & (
        F.col("effective_to") >= wall_clock(day_end)
    )


def flats_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Versions on the market on calendar ``day``, comparing dates of the timestamps.

    Written as timestamp bounds (start before the next midnight, end at or after it) so
    the filter reaches the Parquet scan.
    """
    next_midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return history.filter(alive_between(dt.datetime.combine(day, dt.time()), next_midnight))


def history_as_stood(history: DataFrame, day: dt.date) -> DataFrame:
    """The history at the end of ``day``: later versions are gone, and those closed since are open."""
    midnight = wall_clock(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    reopened = F.col("effective_to") >= midnight
    return history.filter(F.col("effective_from") < midnight).withColumns({
        "effective_to": F.when(reopened, _open_end()).otherwise(F.col("effective_to")),
        "is_active": reopened | F.col("is_active"),
    })


def latest_version(history: DataFrame) -> DataFrame:
    """Per flat with a metro time, its version with the greatest ``effective_to``."""
    w = Window.partitionBy("flat_hash").orderBy(F.col("effective_to").desc(), F.col("effective_from").desc())
    return (
        history.filter(F.col("metro_min").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn")
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Every version next to the previous version of the same flat (by start time)."""
    w = Window.partitionBy("flat_hash").orderBy("effective_from", "id")
    prev = history.select(
        "flat_hash", "effective_from", "is_active",
        F.col("price").alias("new_price"),
        F.lag("price").over(w).alias("old_price"),
        F.lag("effective_to").over(w).alias("_prev_to"),
    ).filter(F.col("old_price").isNotNull())
    change = F.col("new_price") - F.col("old_price")
    pct = percent_half_away(change, F.col("old_price"))
    return prev.select(
        "flat_hash", "effective_from", "old_price", "new_price",
        change.alias("change_abs"),
        pct.cast("decimal(12,2)").alias("change_percent"),
        (F.col("_prev_to") < F.col("effective_from")).alias("relisted"),
        "is_active",
    )


# ---------------------------------------------------------------- the merge

@dataclass(frozen=True)
class StageStats:
    """Snapshot-wide figures the merge needs, read with one small aggregate."""

    rows: int
    max_parsed_at: dt.datetime | None
    last_date: dt.date | None


def stage_stats(stage: DataFrame) -> StageStats:
    row = stage.agg(
        F.count(F.lit(1)).alias("n"),
        F.max("parsed_at").alias("t"),
        F.max(F.to_date("parsed_at")).alias("d"),
    ).first()
    return StageStats(int(row["n"]), row["t"], row["d"])


class EmptyStage(ValueError):
    """An empty snapshot would delist the whole market; it is refused."""


def _require_rows(stats: StageStats) -> None:
    if stats.rows == 0 or stats.max_parsed_at is None:
        raise EmptyStage("the stage is empty; refusing to delist every active flat")


def close_missing(history: DataFrame, stage: DataFrame, key: str = "flat_hash",
                  stats: StageStats | None = None) -> DataFrame:
    """Active versions of flats absent from the stage, closed at the stage's latest time."""
    stats = stats or stage_stats(stage)
    _require_rows(stats)
    gone = active_flats(history).join(stage.select(key), key, "left_anti")
    return gone.withColumns(
        {"effective_to": wall_clock(stats.max_parsed_at), "is_active": F.lit(False)}
    ).select(*history.columns)


def _tracked_differs(left: str, right: str, tracked: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for c in tracked:
        out = out | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def close_changed(history: DataFrame, stage: DataFrame, key: str = "flat_hash",
                  tracked: tuple[str, ...] = ("price",)) -> DataFrame:
    """Active versions whose tracked value differs in the stage, closed at that row's time."""
    s = stage.select(F.col(key), *[F.col(c).alias(f"_s_{c}") for c in tracked], F.col("parsed_at").alias("_s_parsed_at"))
    a = active_flats(history).select(*history.columns, *[F.col(c).alias(f"_a_{c}") for c in tracked])
    joined = a.join(s, key, "inner").filter(_tracked_differs("_a_", "_s_", tracked))
    return joined.withColumns(
        {"effective_to": F.col("_s_parsed_at"), "is_active": F.lit(False)}
    ).select(*history.columns)


def next_id_base(history: DataFrame) -> int:
    """Smallest id above every id in ``history``."""
    top = history.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def with_new_ids(df: DataFrame, base: int, order_key: str = "flat_hash") -> DataFrame:
    """Assign unique ids >= ``base`` to new versions without a global sort.

    ``monotonically_increasing_id`` is unique across partitions; sorting each partition
    by the key first makes the numbering repeatable for the same partition contents.
    """
    return df.sortWithinPartitions(order_key).withColumn(
        "id", F.lit(base).cast("bigint") + F.monotonically_increasing_id()
    )


def _version_from_stage(prefix: str = "") -> list[Column]:
    cols = {c: F.col(f"{prefix}{c}") for c in schemas.VERSION_VALUE_COLUMNS}
    cols["effective_from"] = F.col(f"{prefix}parsed_at")
    cols["effective_to"] = _open_end()
    cols["is_active"] = F.lit(True)
    return [cols[c].alias(c) for c in schemas.HISTORY_COLUMNS if c != "id"]


def open_versions(history: DataFrame, stage: DataFrame, key: str = "flat_hash",
                  tracked: tuple[str, ...] = ("price",), id_base: int | None = None) -> DataFrame:
    """New versions for stage flats that are new, relisted or repriced."""
    a = active_flats(history).select(F.col(key), *[F.col(c).alias(f"_a_{c}") for c in tracked], F.lit(True).alias("_has_active"))
    s = stage.select(*[F.col(c) for c in stage.columns], *[F.col(c).alias(f"_s_{c}") for c in tracked])
    joined = s.join(a, key, "left").filter(
        F.col("_has_active").isNull() | _tracked_differs("_a_", "_s_", tracked)
    )
    base = id_base if id_base is not None else next_id_base(history)
    return with_new_ids(joined.select(*_version_from_stage()), base).select(*schemas.HISTORY_COLUMNS)


# Kinds of rows a merge emits, per flat key.
KIND_DELISTED = "delisted"      # active, absent from the stage: closed at the snapshot time
KIND_REPRICED_OLD = "repriced_old"  # active, other price in the stage: closed at the row time
KIND_REPRICED = "repriced"      # the new version of a repriced flat
KIND_OPENED = "opened"          # a stage flat with no active version (new or relisted)
KIND_UNCHANGED = "unchanged"    # active and same price: kept as it is


def merge_rows(active: DataFrame, stage: DataFrame, stats: StageStats, id_base: int,
               key: str = "flat_hash", tracked: tuple[str, ...] = ("price",)) -> DataFrame:
    """All rows the merge produces from the active versions and the stage.

    Columns: the 22 history columns plus ``_kind`` (see ``KIND_*``). Rows with
    ``is_active`` false are the newly closed versions; the rest are the new active set.
    """
    _require_rows(stats)
    a = active.select(*[F.col(c).alias(f"a_{c}") for c in schemas.HISTORY_COLUMNS])
    s = stage.select(*[F.col(c).alias(f"s_{c}") for c in schemas.STAGE_COLUMNS])
    joined = a.join(s, F.col(f"a_{key}") == F.col(f"s_{key}"), "full_outer")

    in_a = F.col(f"a_{key}").isNotNull()
    in_s = F.col(f"s_{key}").isNotNull()
    changed = in_a & in_s & _tracked_differs("a_", "s_", tracked)
    snapshot_end = wall_clock(stats.max_parsed_at)

    def from_active(effective_to: Column, is_active: Column, kind: str) -> Column:
        cols = {c: F.col(f"a_{c}") for c in schemas.HISTORY_COLUMNS}
        cols["effective_to"] = effective_to
        cols["is_active"] = is_active
        return F.struct(*[cols[c].alias(c) for c in schemas.HISTORY_COLUMNS], F.lit(kind).alias("_kind"))

    def from_stage(kind: Column) -> Column:
        return F.struct(F.lit(None).cast("bigint").alias("id"), *_version_from_stage("s_"), kind.alias("_kind"))

    candidates = F.array(
        F.when(in_a & ~in_s, from_active(snapshot_end, F.lit(False), KIND_DELISTED)),
        F.when(changed, from_active(F.col("s_parsed_at"), F.lit(False), KIND_REPRICED_OLD)),
        F.when(in_a & in_s & ~changed, from_active(F.col("a_effective_to"), F.lit(True), KIND_UNCHANGED)),
        F.when(in_s & (~in_a | changed), from_stage(F.when(changed, F.lit(KIND_REPRICED)).otherwise(F.lit(KIND_OPENED)))),
    )
    rows = joined.select(F.inline(F.filter(candidates, lambda x: x.isNotNull())))
    new_id = F.lit(id_base).cast("bigint") + F.monotonically_increasing_id()
    return rows.sortWithinPartitions(key).withColumn("id", F.coalesce(F.col("id"), new_id))


def scd2_merge(history: DataFrame, stage: DataFrame, key: str = "flat_hash",
               tracked: tuple[str, ...] = ("price",), stats: StageStats | None = None,
               id_base: int | None = None) -> DataFrame:
    """The whole history after applying one stage: closed rows carried over untouched,
    active rows replaced by the merge's output."""
    stats = stats or stage_stats(stage)
    base = id_base if id_base is not None else next_id_base(history)
    closed = history.filter(~F.col("is_active"))
    merged = merge_rows(active_flats(history), stage, stats, base, key, tracked).drop("_kind")
    return closed.select(*schemas.HISTORY_COLUMNS).unionByName(merged.select(*schemas.HISTORY_COLUMNS))


# ---------------------------------------------------------------- many days at once

def _observations(history: DataFrame, stages: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Each flat's rows in day order with run flags (see ``merge_days``)."""
    row_cols = schemas.HISTORY_COLUMNS
    row_type = "struct<" + ",".join(f"{c}:{history.schema[c].dataType.simpleString()}" for c in row_cols) + ">"
    values = F.struct(*[F.col(c).cast(history.schema[c].dataType).alias(c) for c in tracked]).alias("_values")
    value_type = history.select(values).schema["_values"].dataType
    old = history.filter(~F.col("is_active")).select(
        F.col(key), F.lit(-1).alias("_i"), F.lit(None).cast(value_type).alias("_values"),
        F.lit(None).cast("timestamp_ntz").alias("_from"), F.lit(None).cast(row_type).alias("_row"),
    )
    active = history.filter(F.col("is_active")).select(
        F.col(key), F.lit(0).alias("_i"), values,
        F.col("effective_from").alias("_from"), F.struct(*[F.col(c) for c in row_cols]).alias("_row"),
    )
    observed = stages.select(
        F.col(key), F.col("day_index").cast("int").alias("_i"), values,
        F.col("parsed_at").alias("_from"),
        F.struct(F.lit(None).cast("bigint").alias("id"), *_version_from_stage()).cast(row_type).alias("_row"),
    )
    w = Window.partitionBy(key).orderBy("_i")
    obs = old.unionByName(active).unionByName(observed).withColumns(
        {
            "_prev_i": F.lag("_i").over(w),
            "_prev_values": F.lag("_values").over(w),
            "_next_i": F.lead("_i").over(w),
            "_next_values": F.lead("_values").over(w),
            "_next_from": F.lead("_from").over(w),
        }
    ).filter(F.col("_i") >= 0)
    continues = (F.col("_prev_i") == F.col("_i") - 1) & F.col("_prev_values").eqNullSafe(F.col("_values"))
    goes_on = (F.col("_next_i") == F.col("_i") + 1) & F.col("_next_values").eqNullSafe(F.col("_values"))
    return obs.withColumns(
        {"_start": F.coalesce(~continues, F.lit(True)), "_last": F.coalesce(~goes_on, F.lit(True))}
    )


def merge_days(history: DataFrame, stages: DataFrame, snapshot_ends: list[dt.datetime], id_base: int,
               key: str = "flat_hash", tracked: tuple[str, ...] = ("price",)) -> DataFrame:
    """Apply the stages of days 1..n (column ``day_index``) to ``history`` in one pass.

    Equivalent to merging the days one after another, but planned as one shuffle on the
    flat key and window functions over each flat's rows in day order: its closed
    versions (day -1), its active version (day 0) and its stage rows. A *run* is a
    stretch of consecutive days with equal tracked values; each run is one version, valid from its
    first row's ``parsed_at`` (or kept as it is when it continues the active version)
    until the next day's reprice time, the snapshot end of the first day the flat is
    absent, or open when it reaches the last day. A flat has at most one row per day, so
    window partitions stay small whatever the skew of other columns.

    ``snapshot_ends[i - 1]`` is the latest ``parsed_at`` of day i's stage. Returns the
    rows the batch produces: the new active set and every newly closed version, with
    ``_kind``. Closed versions of ``history`` pass through untouched and are not returned.
    """
    n = len(snapshot_ends)
    row_cols = schemas.HISTORY_COLUMNS
    obs = _observations(history, stages, key, tracked)
    w = Window.partitionBy(key).orderBy("_i")
    ends = F.array(*[wall_clock(t) for t in snapshot_ends])
    close_at = (
        F.when(F.col("_i") == n, _open_end())
        .when(F.col("_next_i") == F.col("_i") + 1, F.col("_next_from"))
        .otherwise(F.element_at(ends, F.col("_i") + 1))
    )
    obs = obs.withColumns(
        {
            "_run": F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_close": F.when(F.col("_last"), close_at),
        }
    )
    runs = obs.groupBy(key, "_run").agg(
        F.min_by("_row", "_i").alias("_row"),
        F.min("_i").alias("_first"),
        F.max("_close").alias("_close"),
        F.min_by("_prev_i", "_i").alias("_prev_i"),
    )
    is_open = F.col("_close") == _open_end()
    kind = (
        F.when(F.col("_first") == 0, F.when(is_open, F.lit(KIND_UNCHANGED)).otherwise(F.lit(KIND_DELISTED)))
        .when(F.col("_prev_i") == F.col("_first") - 1, F.lit(KIND_REPRICED))
        .otherwise(F.lit(KIND_OPENED))
    )
    out = runs.select(
        *[F.col("_row")[c].alias(c) for c in row_cols if c not in ("effective_to", "is_active")],
        F.col("_close").alias("effective_to"),
        is_open.alias("is_active"),
        kind.alias("_kind"),
    )
    new_id = F.lit(id_base).cast("bigint") + F.monotonically_increasing_id()
    return out.sortWithinPartitions(key).withColumn("id", F.coalesce(F.col("id"), new_id)).select(*row_cols, "_kind")


DAY_CHANGES_DDL = (
    "day_index INT, new_flats BIGINT, relisted BIGINT, repriced BIGINT, delisted BIGINT, "
    "unchanged BIGINT, active_after BIGINT"
)


def merge_day_changes(history: DataFrame, stages: DataFrame, n: int, key: str = "flat_hash",
                      tracked: tuple[str, ...] = ("price",)) -> DataFrame:
    """Per applied day: new, relisted, repriced, delisted, unchanged and active flats.

    A stage row starting a run is *repriced* when the flat was listed the day before,
    *new* when the flat has no earlier row at all, else *relisted*; a run ending on day
    i - 1 without a reprice on day i is *delisted* on day i.
    """
    obs = _observations(history, stages, key, tracked)
    day = F.col("_i")
    listed_before = F.col("_prev_i") == day - 1
    per_row = obs.select(
        F.when(day >= 1, day).alias("_day"),
        (F.col("_start") & (day >= 1) & F.col("_prev_i").isNull()).alias("_new"),
        (F.col("_start") & (day >= 1) & F.col("_prev_i").isNotNull() & ~F.coalesce(listed_before, F.lit(False))).alias("_relisted"),
        (F.col("_start") & (day >= 1) & F.coalesce(listed_before, F.lit(False))).alias("_repriced"),
        (~F.col("_start") & (day >= 1)).alias("_unchanged"),
        F.when(F.col("_last") & (day < n) & ~F.coalesce(F.col("_next_i") == day + 1, F.lit(False)), day + 1).alias("_gone_on"),
    )
    listed = per_row.filter(F.col("_day").isNotNull()).groupBy(F.col("_day").alias("day_index")).agg(
        F.count_if("_new").alias("new_flats"),
        F.count_if("_relisted").alias("relisted"),
        F.count_if("_repriced").alias("repriced"),
        F.count_if("_unchanged").alias("unchanged"),
        F.count(F.lit(1)).alias("active_after"),
    )
    gone = per_row.filter(F.col("_gone_on").isNotNull()).groupBy(F.col("_gone_on").alias("day_index")).agg(
        F.count(F.lit(1)).alias("delisted")
    )
    days = listed.join(gone, "day_index", "full_outer")
    return days.select(
        F.col("day_index").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("new_flats", "relisted", "repriced", "delisted", "unchanged", "active_after")],
    )
