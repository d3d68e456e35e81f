"""Exact top-k search by inner product over an index of distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.shared import stored
from kvartal.llm.vectors import as_matrix, usable_vectors

#: Vectors chosen by a hash of their id as the centres of the index. Any choice gives exact results.
PIVOTS = 64
#: Vectors in one annulus at most.
ANNULUS = 1024

_BLOCK = (
    "block long, pivot int, nearest double, farthest double, most_norm double, vec_ids binary, vectors binary, "
    "query_ids binary, queries binary, floors binary, least_floor double, most_query_norm double, "
    "least_to_pivot array<double>, most_to_pivot array<double>"
)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; doubles hold them unless the vectors are huge."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    kind = np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the ``k`` rows with the largest product.

    Components become ``floor(scale * x)``; equal scores go to the smaller ``vec_id``. A row is no
    result of its own query. All rows are indexed and all can be found.

    The index sorts vectors by nearest pivot and distance to it, and cuts them into annuli. A query
    first sees the annulus it lies in, which gives it a floor for its k-th score. By the triangle
    inequality the distance to an annulus, and so the best score in it, is bounded; only annuli
    whose bound reaches the floor are read. Queries and annuli meet in blocks.

    Rows without id or vector, or with a null or non-finite component, take no part. Shorter vectors
    are filled up with zeros. Repeated rows are found as often as they occur, except by themselves.
    """
    rows, size = usable_vectors(vectors.withColumn("vec_id", F.col("vec_id").cast("long")))
    if not size:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    integers = F.transform("embedding", lambda x: F.floor(x * F.lit(scale)).cast("double"))
    rows = rows.select("vec_id", integers.alias("embedding"), is_query.alias("is_query"))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").collect()
    pivots = np.array([r[0] + [0.0] * (size - len(r[0])) for r in chosen])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.column(1), size)
            distances = _distances(matrix, pivots)
            pivot = distances.argmin(axis=1)
            packed = pa.array([row.tobytes() for row in matrix.astype(np.int64)], pa.binary())
            columns = [batch.column(0), batch.column(2), pa.array(pivot.astype(np.int32)), pa.array(distances.min(axis=1))]
            yield pa.RecordBatch.from_arrays([*columns, packed], ["vec_id", "is_query", "pivot", "distance", "vector"])

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows > ANNULUS:
                same = int(np.searchsorted(held["pivot"].to_numpy()[:ANNULUS], held["pivot"][0].as_py(), side="right"))
                yield annulus(number, held.slice(0, same))
                number, held = number + 1, held.slice(same)
        while held is not None and held.num_rows:
            same = int(np.searchsorted(held["pivot"].to_numpy(), held["pivot"][0].as_py(), side="right"))
            yield annulus(number, held.slice(0, same))
            number, held = number + 1, held.slice(same)

    def annulus(number: int, part: pa.Table) -> pa.RecordBatch:
        part = part.sort_by("vec_id")  # so that a stable sort by score keeps ties in order
        ids, distance = part["vec_id"].to_numpy(), part["distance"].to_numpy()
        matrix = np.frombuffer(b"".join(part["vector"].to_pylist()), np.int64).reshape(len(ids), size)
        own = np.flatnonzero(part["is_query"].to_numpy())
        scores = np.where(ids[own][:, None] == ids, np.iinfo(np.int64).min, _products(matrix[own], matrix))
        floors = np.full(len(own), -np.inf)
        if len(own) and len(ids) > k:
            floors = np.partition(scores, -k, axis=1)[:, -k].astype(float)
            floors[floors == float(np.iinfo(np.int64).min)] = -np.inf
        norms, to_pivots = (matrix.astype(float) ** 2).sum(axis=1), _distances(matrix[own].astype(float), pivots)
        row = {
            "block": number,
            "pivot": part["pivot"][0].as_py(),
            "nearest": distance.min(),
            "farthest": distance.max(),
            "most_norm": norms.max(),
            "vec_ids": ids.tobytes(),
            "vectors": matrix.tobytes(),
            "query_ids": ids[own].tobytes(),
            "queries": matrix[own].tobytes(),
            "floors": floors.tobytes(),
            "least_floor": floors.min(initial=np.inf),
            "most_query_norm": norms[own].max(initial=0),
            "least_to_pivot": to_pivots.min(axis=0, initial=np.inf).tolist(),
            "most_to_pivot": to_pivots.max(axis=0, initial=0).tolist(),
        }
        kinds = {"pivot": pa.int32()} | {x: pa.binary() for x in ("vec_ids", "vectors", "query_ids", "queries", "floors")}
        return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(n)) for n, v in row.items()], list(row))

    keyed = rows.mapInArrow(key, "vec_id long, is_query boolean, pivot int, distance double, vector binary")
    order = ["pivot", "distance", "vec_id"]
    index = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(annuli, _BLOCK), "annuli")

    asked = index.where(F.length("query_ids") > 0)
    asked_bounds = asked.select(
        F.col("block").alias("asked"), "least_floor", "most_query_norm", "least_to_pivot", "most_to_pivot"
    )
    bounds = index.select("block", "pivot", "nearest", "farthest", "most_norm")
    gap = F.greatest(
        F.lit(0.0),
        F.get("least_to_pivot", F.col("pivot")) - F.col("farthest"),
        F.col("nearest") - F.get("most_to_pivot", F.col("pivot")),
    )
    # 2 * product = |q|^2 + |v|^2 - |q - v|^2; the slack covers rounding.
    best = (F.col("most_query_norm") + F.col("most_norm") - gap * gap) / 2
    reach = best * (1 + 1e-9) + 1 >= F.col("least_floor")
    # One row for each block of queries and annulus within reach, not for each query and vector.
    pairs = asked_bounds.crossJoin(bounds).where(reach).select("asked", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = np.frombuffer(row["vec_ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(-1, size)
                scores = _products(np.frombuffer(row["queries"], np.int64).reshape(-1, size), vectors)
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                found = np.take_along_axis(scores, best, axis=1)
                good = (found >= np.frombuffer(row["floors"])[:, None]) & (ids[best] != queries[:, None])
                query, place = np.nonzero(good)
                columns = [queries[query], ids[best[query, place]], found[query, place]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    met = pairs.join(asked.select(F.col("block").alias("asked"), "query_ids", "queries", "floors"), "asked")
    met = met.join(index.select("block", "vec_ids", "vectors"), "block").drop("asked", "block")
    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    in_order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
