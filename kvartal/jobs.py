"""Ready-to-run jobs over a folder of input tables: ``job(spark, tables_root) -> DataFrame``.

Each job reads the pipeline's input tables (``listing_snapshots``, ``search_pages``,
``flat_versions``, ``search_urls``, ``snapshot_commits``, ``pages``) from
``tables_root``, runs one stage or operator with its default parameters, and returns the
result. Jobs that publish tables write under a fresh run folder of the session's
warehouse (see ``kvartal.session``), so runs never interfere with each other. The marker
stream keeps its tables and goes on from them.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas, session
from kvartal.functions import listing_fields as L
from kvartal.operators import cleaning, extraction, history as hist, market_reports, marts, model, quality
from kvartal.plans import backfill, daily, metrics, warehouse_runs
from kvartal.plans.layout import Layout
from kvartal.sources import snapshots, tables, warehouse
from kvartal.streaming import snapshot_stream

DEFAULT_DAY = dt.date(2026, 3, 1)
GATE_CHECK_DAY = dt.date(2026, 3, 26)
AS_OF_DAY = dt.date(2026, 2, 15)
HISTORY_REPORT_DAY = dt.date(2026, 2, 28)
RUN_DATE = dt.date(2026, 3, 29)
RANGE_FIRST = dt.date(2025, 10, 2)
RANGE_LAST = dt.date(2026, 2, 28)
ROLLBACK_DAY = dt.date(2026, 1, 31)
MODEL_DAY = dt.date(2026, 2, 28)

# The jobs shrink trees less and wait shorter for a gain than the defaults do: about 15 trees instead of
# some hundred, each of which is a few Spark jobs.
JOB_TREES = model.TreeSettings(step_size=0.2, patience=3)


def _layout(spark: SparkSession, job: str) -> Layout:
    return Layout(session.run_folder(spark, job))


def _lasting_layout(spark: SparkSession, kind: str, root: str) -> Layout:
    """The same folder each time for the same input tables."""
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return Layout(f"{session.warehouse_root(spark)}/{kind}/{name}")


def _snapshots(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return tables.listing_snapshots(spark, root, day)


def _raw_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    return tables.raw_fields(_snapshots(spark, root, day))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "flat_versions")


def _silver(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The silver rows of ``day``, written once, as several later steps read them."""
    layout = _layout(spark, "silver")
    return spark.read.parquet(snapshots.write_silver(cleaning.build_silver(_raw_day(spark, root, day)), layout.silver, day))


def _stage(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The accepted stage of ``day``: cleaned, projected, rule-breaking rows set aside."""
    return quality.accepted_stage(cleaning.to_stage(_silver(spark, root, day)))


# ---------------------------------------------------------------- parsing

def base_columns(spark: SparkSession, root: str) -> DataFrame:
    raw = _snapshots(spark, root)
    return cleaning.base_columns(raw).select(
        "snapshot_day", "id", "link", "title", "address", "parsed_at", "description"
    )


def _distinct(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return _snapshots(spark, root).select(*cols).distinct()


def title_flags(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root, "title").select(
        "title", L.is_apartament("title").alias("is_apartament"), L.is_studio("title").alias("is_studio")
    )


def parse_area(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root, "title").select("title", L.parse_area("title").alias("area"))


def parse_rooms(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root, "title").select("title", L.parse_rooms("title").alias("rooms_count"))


def parse_floors(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root, "title").select(
        "title", L.parse_floor("title").alias("floor"), L.parse_total_floors("title").alias("total_floors")
    )


def parse_price(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root, "price").select(
        F.col("price").alias("price_text"), L.parse_price("price").alias("price")
    )


def parse_geo(spark: SparkSession, root: str) -> DataFrame:
    okrug = L.parse_okrug("address")
    return _distinct(spark, root, "address").select(
        "address",
        L.parse_city("address").alias("city"),
        okrug.alias("okrug"),
        L.parse_district("address", okrug).alias("district"),
        L.new_moscow_flag(okrug).alias("is_new_moscow"),
    )


def parse_metro(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root, "metro").select(
        "metro",
        L.parse_metro_name("metro").alias("metro_name"),
        L.parse_metro_min("metro").alias("metro_min"),
        L.parse_metro_type("metro").alias("metro_type"),
    )


def flat_key(spark: SparkSession, root: str) -> DataFrame:
    df = _distinct(spark, root, "address", "title")
    norm = L.normalise_address("address")
    return df.select(
        "address", "title", norm.alias("norm_address"),
        L.flat_hash(norm, L.parse_floor("title"), L.parse_total_floors("title"), L.parse_rooms("title")).alias("flat_hash"),
    )


# ---------------------------------------------------------------- cleaning

def valid_listings(spark: SparkSession, root: str) -> DataFrame:
    parsed = cleaning.parse_listings(_snapshots(spark, root))
    return cleaning.valid_listings(parsed).select("snapshot_day", *schemas.SILVER_COLUMNS)


def rejected_listings(spark: SparkSession, root: str) -> DataFrame:
    """Rejected cards with reasons, written to the quarantine table and read back."""
    raw = _snapshots(spark, root).withColumns({"_price_text": F.col("price"), "_link_text": F.col("link")})
    rejected = cleaning.rejected_listings(cleaning.parse_listings(raw)).select(
        "snapshot_day", "id", F.col("_link_text").alias("link"), "title", F.col("_price_text").alias("price"),
        "address", "reasons",
    )
    layout = _layout(spark, "rejected_listings")
    rejected.write.mode("overwrite").partitionBy("snapshot_day").parquet(layout.rejected_listings)
    back = spark.read.schema(rejected.schema).parquet(layout.rejected_listings)  # nothing may be rejected
    return back.select("snapshot_day", "id", "link", "title", "price", "address", "reasons")


def latest_listing(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.build_silver(_raw_day(spark, root, DEFAULT_DAY))


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    valid = cleaning.valid_listings(cleaning.parse_listings(_raw_day(spark, root, DEFAULT_DAY)))
    return cleaning.duplicate_listings(valid)


def to_stage(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.to_stage(cleaning.build_silver(_raw_day(spark, root, DEFAULT_DAY)))


def stage_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    stage = cleaning.to_stage(cleaning.build_silver(_raw_day(spark, root, GATE_CHECK_DAY)))
    return quality.stage_constraint_violations(stage)


# ---------------------------------------------------------------- quality

def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_profile(_raw_day(spark, root, DEFAULT_DAY))


def raw_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_gate(quality.raw_profile(_raw_day(spark, root, DEFAULT_DAY)))


def raw_profile_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_profile_by_day(_snapshots(spark, root))


def silver_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.silver_profile(cleaning.build_silver(_raw_day(spark, root, DEFAULT_DAY)))


def silver_gate(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw_day(spark, root, GATE_CHECK_DAY)
    return daily.silver_gate_for(raw, cleaning.build_silver(raw))


def history_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.history_constraint_violations(_history(spark, root))


# ---------------------------------------------------------------- pages

def _pages(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    df = tables.read_table(spark, root, "search_pages")
    if run_date is not None:
        df = df.filter(F.col("run_date") == F.lit(run_date))
    return df


def page_status(spark: SparkSession, root: str) -> DataFrame:
    return extraction.page_status(_pages(spark, root)).drop("cards")


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_cards(_pages(spark, root))


def link_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return extraction.link_listing_ids(_snapshots(spark, root))


def first_seen_cards(spark: SparkSession, root: str) -> DataFrame:
    return extraction.first_seen_cards(extraction.extract_cards(_pages(spark, root, RUN_DATE)))


def stamp_parsed_at(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root, RUN_DATE)
    kept = extraction.first_seen_cards(extraction.extract_cards(pages))
    return extraction.stamp_parsed_at(kept, pages, RUN_DATE).select("page_id", "card_pos", "fetched_at", "parsed_at")


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    return extraction.crawl_coverage(_pages(spark, root), tables.read_table(spark, root, "search_urls"))


def shared_pages_status(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.read_table(spark, root, "pages")
    return extraction.page_status(pages).select("page_id", "is_blocked", "n_cards", "cards")


def raw_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "raw_snapshot_export")
    snapshots.write_raw(_raw_day(spark, root, DEFAULT_DAY), layout.raw, DEFAULT_DAY)
    return snapshots.read_raw(spark, layout.raw, DEFAULT_DAY)


def raw_ingest_day(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "raw_ingest_day")
    return daily.raw_ingest_day(spark, _pages(spark, root, RUN_DATE), RUN_DATE, layout).rows


# ---------------------------------------------------------------- history

def active_flats(spark: SparkSession, root: str) -> DataFrame:
    return hist.active_flats(_history(spark, root))


def flats_as_of(spark: SparkSession, root: str) -> DataFrame:
    return hist.flats_as_of(_history(spark, root), AS_OF_DAY)


def close_missing(spark: SparkSession, root: str) -> DataFrame:
    return hist.close_missing(_history(spark, root), _stage(spark, root, DEFAULT_DAY))


def close_changed(spark: SparkSession, root: str) -> DataFrame:
    return hist.close_changed(_history(spark, root), _stage(spark, root, DEFAULT_DAY))


def open_versions(spark: SparkSession, root: str) -> DataFrame:
    return hist.open_versions(_history(spark, root), _stage(spark, root, DEFAULT_DAY))


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    return hist.scd2_merge(_history(spark, root), _stage(spark, root, DEFAULT_DAY))


def merge_reconcile(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "merge_reconcile")
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    return daily.history_merge_day(spark, store, _silver(spark, root, DEFAULT_DAY), DEFAULT_DAY, layout).reconcile


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return hist.price_changes(_history(spark, root))


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    return hist.latest_version(_history(spark, root))


# ---------------------------------------------------------------- day jobs

def silver_build_day(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "silver_build_day")
    return daily.silver_build_day(spark, _raw_day(spark, root, DEFAULT_DAY), DEFAULT_DAY, layout).rows


def history_merge_day(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "history_merge_day")
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    silver = daily.silver_build_day(spark, _raw_day(spark, root, DEFAULT_DAY), DEFAULT_DAY, layout)
    if not silver.published:
        raise quality.GateFailed("silver", silver.failed)
    merged = daily.history_merge_day(spark, store, silver.rows, DEFAULT_DAY, layout)
    if merged.failed:
        raise quality.GateFailed("merge_reconcile", merged.failed)
    return merged.history


def history_rollback(spark: SparkSession, root: str) -> DataFrame:
    """The stored history after it was taken back to the end of a day."""
    store = daily.new_store(spark, _layout(spark, "history_rollback"), tables.table_path(root, "flat_versions"))
    store.rollback(ROLLBACK_DAY)
    return store.history()


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "history_backfill")
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    return backfill.history_backfill(spark, _snapshots(spark, root), store, layout).history


def daily_market_changes(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "daily_market_changes")
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    return backfill.history_backfill(spark, _snapshots(spark, root), store, layout).changes


def silver_backfill(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "silver_backfill")
    built = backfill.silver_backfill(spark, _snapshots(spark, root), layout)
    if not built.passed_days:
        return built.rows
    return snapshots.read_silver(spark, layout.silver).select("snapshot_day", *schemas.SILVER_COLUMNS)


def snapshot_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    """History after all markers; each folder of tables has one lasting history, which a rerun resumes."""
    layout = _lasting_layout(spark, "streams", root)
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    snapshot_stream.snapshot_stream_apply(
        spark, root, "snapshot_commits.parquet", _snapshots(spark, root), store, layout,
        f"{layout.root}/_stream_checkpoint",
    )
    return store.history()


def warehouse_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """What became of each day's run; each folder of tables has one lasting warehouse, which a rerun continues."""
    layout = _lasting_layout(spark, "warehouses", root)
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    runs = warehouse_runs.run_days(spark, _snapshots(spark, root), store, layout)
    if any(run.status == "applied" for run in runs):
        warehouse_runs.train_on_latest(spark, store, layout, JOB_TREES)
    return warehouse_runs.read_runs(spark, store, layout)


def current_marts_refresh(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "current_marts_refresh")
    return daily.current_marts_refresh(spark, _history(spark, root), layout)


def district_history_day(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "district_history_day")
    return daily.district_history_day(spark, _history(spark, root), HISTORY_REPORT_DAY, layout)


def daily_run_day(spark: SparkSession, root: str) -> DataFrame:
    """Crawl run of 2026-03-29 end to end, on top of the history built from stored days."""
    layout = _layout(spark, "daily_run_day")
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    backfill.history_backfill(spark, _snapshots(spark, root), store, layout)
    return daily.daily_run_day(spark, _pages(spark, root, RUN_DATE), RUN_DATE, layout, store, JOB_TREES)


# ---------------------------------------------------------------- marts

def _rebuilt(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write the whole mart, stamped with the time of the run, and return its rows."""
    path = _layout(spark, name).mart(name)
    stamped = marts.stamp(rows, dt.datetime.now().replace(microsecond=0))
    stamped.write.mode("overwrite").parquet(path)
    return spark.read.schema(stamped.schema).parquet(path).select(rows.columns)


def district_current(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, "dm_district_current", marts.district_current(_history(spark, root)))


def district_current_approx(spark: SparkSession, root: str) -> DataFrame:
    return marts.district_current(_history(spark, root), approx=True)


def metro_current(spark: SparkSession, root: str) -> DataFrame:
    return _rebuilt(spark, "dm_metro_current", marts.metro_current(_history(spark, root)))


def price_drops(spark: SparkSession, root: str) -> DataFrame:
    # Files aren't read back in order.
    return _rebuilt(spark, "dm_price_drops", marts.price_drops(_history(spark, root))).orderBy(F.desc("drop_percent"))


def district_history_range(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "district_history_range")
    rows = marts.district_history_range(_history(spark, root), RANGE_FIRST, RANGE_LAST)
    dates = [RANGE_FIRST + dt.timedelta(days=n) for n in range((RANGE_LAST - RANGE_FIRST).days + 1)]
    warehouse.replace_partitions(rows, layout.district_history, "report_date", dates)
    return warehouse.read_partitioned(spark, layout.district_history, rows.schema).select(
        "report_date", "okrug", "district", "total_flats", "avg_price_per_meter", "median_price_per_meter"
    )


def district_history_range_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same series, not stored. Its medians are exact, which is within any tolerance and costs no more."""
    return marts.district_history_range(_history(spark, root), RANGE_FIRST, RANGE_LAST)


def flat_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return market_reports.flat_lifetimes(_history(spark, root), HISTORY_REPORT_DAY)


def district_time_on_market(spark: SparkSession, root: str) -> DataFrame:
    return market_reports.district_time_on_market(_history(spark, root), HISTORY_REPORT_DAY)


def district_price_index(spark: SparkSession, root: str) -> DataFrame:
    return market_reports.district_price_index(_history(spark, root), RANGE_FIRST, RANGE_LAST)


def station_walk_premium(spark: SparkSession, root: str) -> DataFrame:
    return market_reports.station_walk_premium(_history(spark, root))


def snapshot_district_stats(spark: SparkSession, root: str) -> DataFrame:
    return marts.snapshot_district_stats(_stage(spark, root, DEFAULT_DAY))


def mart_table_reload(spark: SparkSession, root: str) -> DataFrame:
    started = dt.datetime.now().replace(microsecond=0)
    rows = marts.stamp(marts.district_current(_history(spark, root)), started)
    name = "dm_district_current"
    return warehouse.refresh_table(rows, name, f"{session.warehouse_root(spark)}/tables/{name}")


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "run_metrics")
    store = daily.new_store(spark, layout, tables.table_path(root, "flat_versions"))
    return metrics.run_metrics_day(spark, _raw_day(spark, root, DEFAULT_DAY), DEFAULT_DAY, store, layout)


# ---------------------------------------------------------------- model

def price_features(spark: SparkSession, root: str) -> DataFrame:
    return model.history_features(_history(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return model.train_test_split(model.history_features(_history(spark, root))).select("flat_hash", "split")


def training_dataset_export(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "training_dataset_export")
    path = warehouse.write_dataset(model.history_features(_history(spark, root)), layout.datasets, MODEL_DAY,
                                   "flat_hash", ["flat_hash"])
    return warehouse.read_dataset(spark, path).select(*schemas.FEATURE_COLUMNS)


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    split = model.train_test_split(model.history_features(_history(spark, root)))
    encoder = Pipeline(stages=model.encode_features()).fit(model.model_input(split.filter(F.col("split") != "test")))
    encoded = encoder.transform(model.model_input(split))
    return encoded.select("flat_hash", "split", vector_to_array("features").alias("features"))


def _trained(spark: SparkSession, root: str) -> daily.ModelResult:
    layout = _layout(spark, "price_model_train_day")
    return daily.price_model_train_day(spark, _history(spark, root), MODEL_DAY, layout, JOB_TREES)


def price_model_train_day(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root).metrics


def market_valuation(spark: SparkSession, root: str) -> DataFrame:
    return model.market_valuation(_history(spark, root), JOB_TREES)


def train_price_model(spark: SparkSession, root: str) -> DataFrame:
    fitted = _trained(spark, root).model
    trees = fitted.stages[-1]
    rows = [(i, float(w), t.numNodes, t.depth) for i, (w, t) in enumerate(zip(trees.treeWeights, trees.trees))]
    return spark.createDataFrame(rows, "tree INT, weight DOUBLE, nodes INT, depth INT")


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root).evaluated


def model_gate(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root).gate


def save_model(spark: SparkSession, root: str) -> DataFrame:
    trained = _trained(spark, root)
    layout = _layout(spark, "save_model")
    model.save_model(trained.model, layout.models, MODEL_DAY)
    reloaded = model.load_model(layout.models, MODEL_DAY)
    test = trained.split.filter(F.col("split") == "test")
    before = model.predict(trained.model, test).select("flat_hash", F.col("prediction").alias("prediction_before"))
    after = model.predict(reloaded, test).select("flat_hash", F.col("prediction").alias("prediction_after"))
    return before.join(after, "flat_hash")

