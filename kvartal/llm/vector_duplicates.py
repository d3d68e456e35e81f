"""Near-duplicate vectors by buckets of random projections, each compared in full."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.components import connected_components, local_components
from kvartal.llm.shared import per_group, stored
from kvartal.llm.vectors import as_matrix, usable_vectors

#: The chance that a pair at the threshold shares no bucket in any pass, at most.
MISSED = 1e-4
#: Most sign bits of a bucket's key, and the passes that run in one job.
MOST_BITS, PASSES_AT_ONCE = 40, 8
#: Vectors that tell how full buckets get.
SAMPLE = 1024
#: What it costs to send a vector to a bucket, in compared pairs.
SEND_COST = 2000
#: Vectors of one block of a bucket; larger buckets are compared block by block.
BUCKET_BLOCK = 8192
#: Vectors of a block that are compared with another at once.
STRIP = 256
#: Vectors of one block when all vectors of a component have to be compared.
BLOCK = 512


def plan_passes(sample: np.ndarray, n: int, least_cosine: float) -> tuple[int, int]:
    """The sign bits of a key and the number of passes that find the pairs of ``n`` vectors most cheaply.

    Two vectors agree in a sign with a chance of 1 - angle / pi, whatever lies around them. So the bits
    alone tell how many passes are needed, and the sample's angles how many pairs share a bucket.
    Without bits all vectors are in one bucket, and one pass misses nothing.
    """
    agree = 1 - np.arccos(np.clip(sample @ sample.T, -1, 1)) / np.pi
    agree = agree[~np.eye(len(sample), dtype=bool)]
    linked = 1 - math.acos(least_cosine) / math.pi
    costs = []
    for bits in range(MOST_BITS + 1):
        passes = math.ceil(math.log(MISSED) / math.log(max(1 - linked**bits, 1e-300)))
        pairs = n * n * float((agree**bits).mean()) if len(agree) else 0.0
        costs.append((passes * (pairs / 2 + SEND_COST * (n + pairs / BUCKET_BLOCK)), bits, passes))
    return min(costs)[1:]


def spanning_links(matrix: np.ndarray, a: np.ndarray, b: np.ndarray, least_cosine: float) -> np.ndarray:
    """The smallest row linked to each by the pairs of a row in ``a`` and one in ``b``."""
    roots = np.arange(len(matrix))
    for start in range(0, len(a), STRIP):
        strip, others = a[start : start + STRIP], b[start:] if a is b else b
        x, y = np.nonzero(matrix[strip] @ matrix[others].T >= least_cosine)
        x, y = strip[x], others[y]
        new = roots[x] != roots[y]
        if new.any():
            x, y = np.append(x[new], np.arange(len(roots))), np.append(y[new], roots)
            roots = local_components(len(roots), x, y)
    return roots


def link_vectors(vectors: DataFrame, least_cosine: float = 0.9, seed: int = 5) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, embedding``.

    In each pass the signs of random projections deal the vectors into buckets, and all vectors of a
    bucket are compared, large ones block by block. A pair at the threshold has a chance of ``MISSED``
    to share no bucket, however many other vectors lie close to it, and nearer pairs a smaller one; small tables are
    one bucket. Linked pairs of all passes make the components, and ``n_links`` counts all vectors
    of the component with at least ``least_cosine``. A dense group costs up to the square of its size.

    Equal vectors are one vector with a weight. Members of a component close enough to its first
    vector are all linked with each other, so a large tight group is counted and not compared.

    Null and zero vectors, and ones with null or non-finite components, link with nothing. Rows
    that share an id are each other's copies if their vectors are equal. Rows without id are left out.
    """
    spark = vectors.sparkSession
    rows, size = usable_vectors(vectors)
    everyone = vectors.select(F.col("vec_id").cast("long")).where("vec_id is not null")
    alone = everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not size:
        return alone

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.column(1), size)
            matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), 1e-300)  # squares stay finite
            norms = np.linalg.norm(matrix, axis=1)
            some = norms > 0
            packed = [row.tobytes() for row in (matrix[some] / norms[some, None]) + 0.0]
            ids = batch.column(0).filter(pa.array(some))
            yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], ["vec_id", "vector"])

    units = stored(rows.mapInArrow(unit, "vec_id long, vector binary"), "unit-vectors")
    distinct = stored(
        units.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors"
    )

    some = distinct.orderBy(F.xxhash64("first")).limit(SAMPLE).select("vector").collect()
    sample = np.frombuffer(b"".join(r["vector"] for r in some)).reshape(-1, size)
    bits, n_passes = plan_passes(sample, distinct.count(), least_cosine)

    def deal(batches: Iterator[pa.RecordBatch], passes: range) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, size)
            for number in passes:
                signs = matrix @ np.random.default_rng([seed, number]).standard_normal((size, bits)) > 0
                keys = signs @ (np.int64(1) << np.arange(bits, dtype=np.int64)) + (np.int64(number) << np.int64(MOST_BITS))
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(1), batch.column(0)], ["bucket", "first", "vector"])

    def compare(_: int, rows: pa.Table) -> pa.Table | None:
        ids, lower = rows["first"].to_numpy(), rows["lower"].to_numpy()
        matrix = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(-1, size)
        a, b = np.flatnonzero(lower), np.flatnonzero(~lower)
        # A spanning tree of what is linked here says as much as all the pairs.
        roots = spanning_links(matrix, a, b if len(b) else a, least_cosine)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    links = None
    for start in range(0, n_passes, PASSES_AT_ONCE):
        passes = range(start, min(n_passes, start + PASSES_AT_ONCE))
        dealt = distinct.select("vector", "first").mapInArrow(
            lambda batches, passes=passes: deal(batches, passes), "bucket long, first long, vector binary"
        )
        large = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_BLOCK).alias("blocks")).where("blocks > 1")
        blocks = F.coalesce("blocks", F.lit(1).cast("long"))
        placed = dealt.join(F.broadcast(large), "bucket", "left").withColumn("blocks", blocks)
        placed = placed.withColumn("block", F.pmod(F.xxhash64("first"), "blocks"))
        # Every two blocks of a bucket meet in one cell, and each block meets itself in another.
        cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
            F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
            "first",
            (F.col("block") <= F.col("other")).alias("lower"),
            "vector",
        )
        found = stored(per_group(cells, "cell", compare, "a long, b long").distinct(), "vector-links")
        links = found if links is None else links.union(found)

    members = connected_components(links).withColumnRenamed("node", "first")
    grouped = distinct.join(members, "first", "left").withColumn("component", F.coalesce("component", "first"))
    linked = _count_links(grouped, size, least_cosine)
    own = units.join(linked, "vector").select("vec_id", "n_links", F.col("component").alias("component_id"))
    return own.union(alone.join(own.select("vec_id"), "vec_id", "left_anti"))


def _count_links(grouped: DataFrame, size: int, least_cosine: float) -> DataFrame:
    """``vector, component, n_links`` from ``vector, first, copies, component``."""
    # Two vectors within half the angle of a third are within the angle of each other.
    core_cosine = math.sqrt((1 + least_cosine) / 2) + 1e-9
    centres = grouped.where("first = component").select("component", F.col("vector").alias("centre"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch.column(i).to_pylist())).reshape(-1, size) for i in (0, 1)]
            core = np.einsum("ij,ij->i", *sides) >= core_cosine
            names = ["vector", "first", "copies", "component", "core"]
            columns = [batch.column(0), *[batch.column(i) for i in (2, 3, 4)], pa.array(core)]
            yield pa.RecordBatch.from_arrays(columns, names)

    placed = stored(
        grouped.join(centres, "component")
        .select("vector", "centre", "first", "copies", "component")
        .mapInArrow(place, "vector binary, first long, copies long, component long, core boolean"),
        "vector-groups",
    )
    totals = placed.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_copies"),
        F.sum(F.when(~F.col("core"), 1).otherwise(0)).alias("outside"),
        F.count("*").alias("members"),
    )
    sized = placed.join(totals, "component")
    in_core = sized.select(
        "vector", "component", "first", F.when(F.col("core"), F.col("core_copies")).otherwise(F.lit(0)).alias("n")
    )
    # Components with vectors outside the core: every block of those meets every block of members.
    blocks = F.ceil(F.col("members") / BLOCK)
    spread = sized.where("outside > 0").withColumn("block", F.pmod(F.xxhash64("first"), blocks)).withColumn("blocks", blocks)
    meet = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    outside = spread.where(~F.col("core")).withColumn("other", meet).withColumn("cell", F.xxhash64("component", "block", "other"))
    inside = spread.withColumn("other", meet).withColumn("cell", F.xxhash64("component", "other", "block"))
    columns = ["cell", "component", "first", "copies", "core", "vector"]
    both = outside.select(*columns, F.lit(True).alias("asks")).union(inside.select(*columns, F.lit(False)))

    def compare(_: int, rows: pa.Table) -> pa.Table | None:
        asks, core = rows["asks"].to_numpy(), rows["core"].to_numpy()
        component, first, copies = (rows[x].to_numpy() for x in ("component", "first", "copies"))
        matrix = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(-1, size)
        near = (matrix[asks] @ matrix[~asks].T >= least_cosine) & (component[asks][:, None] == component[~asks])
        near |= first[asks][:, None] == first[~asks]  # rounding must not part a vector from itself
        counted = np.concatenate([near @ copies[~asks], np.where(core[~asks], copies[asks] @ near, 0)])
        ids = np.concatenate([first[asks], first[~asks]])
        return pa.table({"first": ids[counted > 0], "n": counted[counted > 0]})

    more = per_group(both, "cell", compare, "first long, n long")
    total = more.groupBy("first").agg(F.sum("n").alias("more"))
    counts = in_core.join(total, "first", "left")
    return counts.select("vector", "component", (F.col("n") + F.coalesce("more", F.lit(0)) - 1).alias("n_links"))
