"""Schemas of the pipeline's tables, as Spark DDL and column lists."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_DDL = (
    "id BIGINT, link STRING, title STRING, price STRING, address STRING, metro STRING, "
    "parsed_at STRING, description STRING"
)
RAW_COLUMNS = ["id", "link", "title", "price", "address", "metro", "parsed_at", "description"]

SILVER_COLUMNS = [
    "id", "link", "title", "is_apartament", "is_studio", "area", "rooms_count", "floor",
    "total_floors", "price", "address", "city", "okrug", "district", "is_new_moscow",
    "metro_name", "metro_min", "metro_type", "parsed_at", "description", "flat_hash",
]

STAGE_COLUMNS = [
    "flat_hash", "link", "title", "price", "is_apartament", "is_studio", "area", "rooms_count",
    "floor", "total_floors", "is_new_moscow", "address", "city", "okrug", "district",
    "metro_name", "metro_min", "metro_type", "parsed_at",
]

# Stage columns that a history version copies (everything but parsed_at).
VERSION_VALUE_COLUMNS = [c for c in STAGE_COLUMNS if c != "parsed_at"]

HISTORY_COLUMNS = [
    "id", "flat_hash", "link", "title", "price", "is_apartament", "is_studio", "area",
    "rooms_count", "floor", "total_floors", "is_new_moscow", "address", "city", "okrug",
    "district", "metro_name", "metro_min", "metro_type", "effective_from", "effective_to",
    "is_active",
]

HISTORY_DDL = (
    "id BIGINT, flat_hash STRING, link STRING, title STRING, price BIGINT, is_apartament BOOLEAN, "
    "is_studio BOOLEAN, area DECIMAL(10,2), rooms_count INT, floor INT, total_floors INT, "
    "is_new_moscow BOOLEAN, address STRING, city STRING, okrug STRING, district STRING, "
    "metro_name STRING, metro_min INT, metro_type STRING, effective_from TIMESTAMP_NTZ, "
    "effective_to TIMESTAMP_NTZ, is_active BOOLEAN"
)

FEATURE_COLUMNS = [
    "price_per_meter", "is_apartament", "is_studio", "area", "rooms_count", "floor",
    "total_floors", "is_first_floor", "is_last_floor", "is_new_moscow", "okrug", "district",
    "metro_min", "rel_floor", "area_per_room", "is_high_rise",
]

# Model inputs: treated as categories, and as numbers.
CATEGORY_FEATURES = [
    "okrug", "district", "is_apartament", "is_studio", "is_new_moscow", "is_first_floor",
    "is_last_floor", "is_high_rise",
]
NUMBER_FEATURES = ["area", "rooms_count", "floor", "total_floors", "metro_min", "rel_floor", "area_per_room"]


def raw_schema() -> T.StructType:
    """The fixed schema of a raw JSON Lines snapshot."""
    return T.StructType(
        [T.StructField("id", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:]]
    )
