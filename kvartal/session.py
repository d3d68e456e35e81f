"""Session-level settings: where jobs write, and lineage checkpoints.

Every location is a Hadoop URI taken from the session, so the same code runs on a
laptop and on a cluster whose warehouse lives in an object store.

* ``spark.kvartal.warehouse`` - root of the pipeline's tables; when unset, a ``kvartal``
  folder under ``spark.sql.warehouse.dir`` (the cluster's shared warehouse).
* ``spark.checkpoint.dir`` - shared folder for reliable checkpoints; read from the
  session and only filled in (under the warehouse) when the session leaves it unset.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_KEY = "spark.kvartal.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Root URI under which the pipeline keeps its tables."""
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if not root:
        base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = base.rstrip("/") + "/kvartal"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: ``<warehouse>/runs/<job>/<time>-<token>``.

    Jobs that build tables from scratch write there, so a run never touches the output of
    another run and never needs to delete anything it did not make.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, filled in under the warehouse only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
