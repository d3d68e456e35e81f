"""Publication markers consumed as a stream: each newly published day goes into history.

A micro-batch holding part of a day's cards would delist the rest of the market, so the
stream carries *markers*, not cards: ``readStream`` over the marker table, and
``foreachBatch`` applies each success marker's whole day as a batch job, in
``commit_id`` order. Progress lives in two places that agree by construction: the
streaming checkpoint (which marker files were consumed) and the history store (the
last applied day). A batch replayed after a crash finds its days already applied and
skips them, so no day is applied twice and a restart resumes after the last applied day.

Markers are skipped and reported when they failed, repeat an applied day, or arrive
after a later day (a late publication). A failed gate stops the stream; history stays
at the last applied day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kvartal.plans import warehouse_runs
from kvartal.plans.day_reports import report_days
from kvartal.plans.layout import Layout
from kvartal.sources.history_store import HistoryStore

MARKER_DDL = (
    "commit_id BIGINT, snapshot_day DATE, published_at TIMESTAMP_NTZ, attempt INT, status STRING, path STRING"
)


@dataclass
class StreamReport:
    applied: list[dt.date] = field(default_factory=list)
    skipped: list[tuple[int, dt.date, str]] = field(default_factory=list)
    stopped_at: dt.date | None = None
    reason: str | None = None


class StreamStopped(RuntimeError):
    """Raised inside a batch to stop the stream at a failed gate."""


def apply_markers(spark: SparkSession, markers: DataFrame, raw: DataFrame, store: HistoryStore,
                  layout: Layout, report: StreamReport, refresh_marts: bool = True) -> None:
    """Apply one batch of markers in commit order (markers are small control rows).

    The days a batch may apply are chosen first (success markers strictly after the last
    applied day, in commit order). Each of them is then a run of its own, which commits its history and
    marts before the next one starts; the first failed gate ends the batch.
    """
    rows = markers.select("commit_id", "snapshot_day", "status").orderBy("commit_id").collect()
    current = store.current()
    last = current.day or current.last_date
    days, skipped = [], len(report.skipped)
    for r in rows:
        day = r["snapshot_day"]
        if r["status"] != "success":
            report.skipped.append((r["commit_id"], day, "failed attempt"))
        elif last is not None and day <= last:
            report.skipped.append((r["commit_id"], day, f"not after last applied day {last}"))
        else:
            days.append(day)
            last = day
    report_days(spark, layout, "marker_stream", [(d, "skipped", why) for _, d, why in report.skipped[skipped:]])
    if not days:
        return
    runs = warehouse_runs.run_days(spark, raw, store, layout, days, check_raw=False, stop_at_failure=True,
                                   refresh_marts=refresh_marts)
    report.applied.extend(run.snapshot_day for run in runs if run.status == "applied")
    report_days(spark, layout, "marker_stream", [(run.snapshot_day, run.status, run.failed_check) for run in runs])
    if runs[-1].status == "failed":
        report.stopped_at, report.reason = runs[-1].snapshot_day, f"failed check: {runs[-1].failed_check}"
        raise StreamStopped(report.reason)


def snapshot_stream_apply(spark: SparkSession, markers_root: str, markers_glob: str, raw: DataFrame,
                          store: HistoryStore, layout: Layout, checkpoint: str,
                          refresh_marts: bool = True) -> StreamReport:
    """Run the marker stream until every available marker is consumed (``availableNow``)."""
    report = StreamReport()
    stream = (
        spark.readStream.schema(MARKER_DDL)
        .option("pathGlobFilter", markers_glob)
        .option("maxFilesPerTrigger", 1)
        .parquet(markers_root)
    )

    def batch(df: DataFrame, _epoch: int) -> None:
        apply_markers(spark, df, raw, store, layout, report, refresh_marts)

    query = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if report.stopped_at is None:
            raise
        del exc
    return report
