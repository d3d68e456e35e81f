"""Data-quality profiles, gates and rule checks between pipeline stages.

Profiles are single aggregations (one pass, partial aggregation); gates turn a one-row
profile into a table ``(check, value, threshold, severity, passed)`` without leaving the
JVM. Only that one-row table ever reaches the driver, when a job asks whether to publish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal import config, schemas
from kvartal.functions.wall_clock import wall_clock


class GateFailed(RuntimeError):
    """Raised when an error-level check of a gate fails."""

    def __init__(self, gate: str, failed: list[str], detail: str = ""):
        self.gate = gate
        self.failed = failed
        super().__init__(f"{gate} gate failed: {', '.join(failed)}{(' ' + detail) if detail else ''}")


def _filled(c: str) -> Column:
    return F.count_if(F.col(c).isNotNull() & (F.col(c) != ""))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct non-null ids, and rows with each key field non-null and non-empty."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("id").alias("unique_ids"),
        _filled("price").alias("valid_prices"),
        _filled("address").alias("valid_addresses"),
        _filled("metro").alias("valid_metro"),
        _filled("description").alias("valid_description"),
    )


def raw_profile_by_day(raw: DataFrame, day_col: str = "snapshot_day") -> DataFrame:
    """raw_profile for every stored day at once."""
    return raw.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("id").alias("unique_ids"),
        _filled("price").alias("valid_prices"),
        _filled("address").alias("valid_addresses"),
        _filled("metro").alias("valid_metro"),
        _filled("description").alias("valid_description"),
    )


def _check(name: str, value: Column, threshold, severity: str, op: str) -> Column:
    v = value.cast("double")
    t = F.lit(threshold).cast("double")
    if op == ">=":
        passed = F.coalesce(v >= t, F.lit(False))
    elif op == "<=":
        passed = F.coalesce(v <= t, F.lit(False))
    else:
        passed = F.lit(True)
    return F.struct(
        F.lit(name).alias("check"), v.alias("value"), t.alias("threshold"),
        F.lit(severity).alias("severity"), passed.alias("passed"),
    )


def checks_table(profile: DataFrame, checks: list[Column], *keys: str) -> DataFrame:
    """Explode each row of a profile into one row per check, in the listed order."""
    return profile.select(*keys, F.inline(F.array(*checks)))


def _rate(num: str, den: str = "total_rows") -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def raw_gate(profile: DataFrame, *keys: str) -> DataFrame:
    """Checks on a raw profile: rows present, id uniqueness, price and address coverage.

    With ``keys``, such as the day, the profile has a row for each of their values.
    """
    return checks_table(
        profile,
        [
            _check("rows_present", F.col("total_rows"), config.RAW_MIN_ROWS, "error", ">="),
            _check("unique_id_rate", _rate("unique_ids"), config.RAW_MIN_UNIQUE_ID_RATE, "error", ">="),
            _check("price_rate", _rate("valid_prices"), config.RAW_MIN_PRICE_RATE, "error", ">="),
            _check("address_rate", _rate("valid_addresses"), config.RAW_MIN_ADDRESS_RATE, "error", ">="),
            _check("metro_rate", _rate("valid_metro"), None, "info", "report"),
            _check("description_rate", _rate("valid_description"), None, "info", "report"),
        ],
        *keys,
    )


def silver_profile(silver: DataFrame, *keys: str) -> DataFrame:
    """Rows, district (by name alone) and okrug cardinalities, area and price ranges, for each of ``keys``."""
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("district").alias("all_districts"),
        F.count_distinct("okrug").alias("okrugs"),
        F.min("area").alias("min_area"),
        F.max("area").alias("max_area"),
        F.min("price").alias("min_price"),
    )


def silver_gate(raw_count: DataFrame, profile: DataFrame) -> DataFrame:
    """Checks on silver: row loss against raw, okrug count, area and price ranges.

    ``raw_count`` is a one-row frame with column ``raw_count``.
    """
    return silver_checks(raw_count.crossJoin(profile))


def silver_checks(both: DataFrame, *keys: str) -> DataFrame:
    """The silver gate from a profile that has ``raw_count`` beside it."""
    removed = F.col("raw_count") - F.col("total_rows")
    removed_percent = F.try_divide(removed.cast("double") * 100, F.col("raw_count").cast("double"))
    return checks_table(
        both,
        [
            _check("silver_present", F.col("total_rows"), config.SILVER_MIN_ROWS, "error", ">="),
            _check("removed_percent", removed_percent, config.SILVER_MAX_REMOVED_PERCENT, "error", "<="),
            _check("okrug_count", F.col("okrugs"), config.SILVER_MAX_OKRUGS, "error", "<="),
            _check("min_area", F.col("min_area"), config.SILVER_MIN_AREA, "error", ">="),
            _check("min_price", F.col("min_price"), config.SILVER_MIN_PRICE, "error", ">="),
            _check("district_count", F.col("all_districts"), config.SILVER_MAX_DISTRICTS, "warning", "<="),
            _check("max_area", F.col("max_area"), config.SILVER_MAX_AREA, "warning", "<="),
            _check("raw_count", F.col("raw_count"), None, "info", "report"),
            _check("silver_count", F.col("total_rows"), None, "info", "report"),
            _check("removed", removed, None, "info", "report"),
        ],
        *keys,
    )


def failed_errors(checks: DataFrame) -> list[str]:
    """Names of failed error-level checks, in check order (a tiny driver-side read)."""
    rows = checks.filter((F.col("severity") == "error") & ~F.col("passed")).select("check").collect()
    return [r["check"] for r in rows]


# ---------------------------------------------------------------- warehouse rules

def _length_rules() -> list[tuple[str, Column]]:
    return [
        (f"{c}_length", F.coalesce(F.char_length(c) > n, F.lit(False)))
        for c, n in config.LENGTH_LIMITS.items()
    ]


def _domain_rules() -> list[tuple[str, Column]]:
    return [
        ("okrug_domain", F.coalesce(~F.col("okrug").isin(*config.OKRUGS), F.lit(False))),
        ("metro_type_domain", F.coalesce(~F.col("metro_type").isin(*config.METRO_TYPES), F.lit(False))),
        ("price_positive", F.coalesce(F.col("price") <= 0, F.lit(False))),
        ("floor_order", F.coalesce(F.col("floor") > F.col("total_floors"), F.lit(False))),
    ]


STAGE_REQUIRED = [
    "flat_hash", "link", "title", "price", "is_apartament", "is_studio", "area", "rooms_count",
    "floor", "total_floors", "is_new_moscow", "address", "city", "okrug", "parsed_at",
]
HISTORY_OPTIONAL = {"district", "metro_name", "metro_min", "metro_type"}


def _any_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def stage_rules(stage: DataFrame) -> list[tuple[str, Column]]:
    """(rule, breaks) pairs for stage rows; needs column ``_flat_rows`` (rows per flat)."""
    return (
        [("required", _any_null(STAGE_REQUIRED))]
        + _length_rules()
        + _domain_rules()
        + [("one_row_per_flat", F.col("_flat_rows") > 1)]
    )


def with_stage_violations(stage: DataFrame, *keys: str) -> DataFrame:
    """Stage rows with ``violations``: the names of the warehouse rules each row breaks.

    ``keys`` tell several stages apart, such as those of different days.

    Rows per flat are counted with a window on ``flat_hash``; when the stage comes
    straight from deduplication it is already partitioned on that key, so no extra
    shuffle is planned.
    """
    counted = stage.withColumn("_flat_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys, "flat_hash")))
    rules = stage_rules(counted)
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return counted.withColumn("violations", F.filter(flagged, lambda x: x.isNotNull())).drop("_flat_rows")


def accepted_stage(stage: DataFrame) -> DataFrame:
    """Stage rows that break no warehouse rule."""
    return with_stage_violations(stage).filter(F.size("violations") == 0).drop("violations")


def rule_counts(flagged: DataFrame, rule_names: list[str]) -> DataFrame:
    """(rule, n_rows) for every rule, 0 when nothing breaks it, from a ``violations`` column."""
    counts = flagged.agg(
        *[F.count_if(F.array_contains("violations", r)).alias(r) for r in rule_names]
    )
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in rule_names]))
    )


STAGE_RULES = [
    "required", "flat_hash_length", "title_length", "district_length", "metro_name_length",
    "city_length", "okrug_domain", "metro_type_domain", "price_positive", "floor_order",
    "one_row_per_flat",
]

HISTORY_RULES = [
    "required", "flat_hash_length", "title_length", "district_length", "metro_name_length",
    "city_length", "okrug_domain", "metro_type_domain", "price_positive", "floor_order",
    "one_active_per_flat", "active_flag", "interval_order", "version_overlap",
]


def stage_constraint_violations(stage: DataFrame) -> DataFrame:
    """Per warehouse rule, how many stage rows the history table would reject."""
    return rule_counts(with_stage_violations(stage), STAGE_RULES)


def history_constraint_violations(history: DataFrame) -> DataFrame:
    """Per warehouse rule, how many history rows break it, type-2 invariants included.

    The per-flat rules sort each flat's versions by start (one shuffle on flat_hash) and
    compare every version with its neighbours: it overlaps another exactly when it starts
    before the latest end seen so far for that flat, or ends after the next one starts.
    """
    required = [c for c in schemas.HISTORY_COLUMNS if c not in HISTORY_OPTIONAL]
    by_flat = Window.partitionBy("flat_hash")
    ordered = by_flat.orderBy("effective_from", "effective_to", "id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    df = history.withColumns(
        {
            "_active_rows": F.count_if(F.col("is_active")).over(by_flat),
            "_max_end_before": F.max("effective_to").over(before),
            "_next_start": F.lead("effective_from").over(ordered),
        }
    )
    open_end = wall_clock(config.OPEN_END)
    rules = (
        [("required", _any_null(required))]
        + _length_rules()
        + _domain_rules()
        + [
            ("one_active_per_flat", F.coalesce(F.col("is_active") & (F.col("_active_rows") > 1), F.lit(False))),
            ("active_flag", F.coalesce(F.col("is_active") != (F.col("effective_to") == open_end), F.lit(False))),
            ("interval_order", F.coalesce(F.col("effective_to") < F.col("effective_from"), F.lit(False))),
            (
                "version_overlap",
                F.coalesce(F.col("effective_from") < F.col("_max_end_before"), F.lit(False))
                | F.coalesce(F.col("_next_start") < F.col("effective_to"), F.lit(False)),
            ),
        ]
    )
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return rule_counts(df.withColumn("violations", F.filter(flagged, lambda x: x.isNotNull())), HISTORY_RULES)
