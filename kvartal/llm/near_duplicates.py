"""Near-duplicate texts by b-bit MinHash, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.components import connected_components, local_components
from kvartal.llm.shared import TextBlock, mix, per_group, stored, text_blocks, worker_cache

#: Minima of a signature, and how many of them make a band. At a similarity of 0.75 two texts share
#: no band once in 200,000 times.
HASHES, BAND = 128, 4
#: Low bits kept of each minimum.
BITS = 4
#: Pairs whose estimate is this far below the threshold (over 4 standard errors) aren't confirmed.
SLACK = 0.18
#: Texts of one block; larger buckets are compared block by block.
BLOCK = 1024

_ODD = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: TextBlock, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words."""
    words, starts = block.words()
    joined = words.copy()
    for i in range(1, min(width, len(words))):
        joined[: len(words) - i] = mix(joined[: len(words) - i] + np.uint64(i)) + words[i:]
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:  # the whole sequence is one shingle; its length keeps it apart from others
            whole = words[a : a + 1] * np.uint64(b - a + 1)
            for i in range(a + 1, b):
                whole = mix(whole) + words[i : i + 1]
            yield whole
        else:
            yield words[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i : i + 2048, None] * _ODD).min(axis=0), out=least)
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minimum, packed into 64-bit words."""
    low = mix(least) & np.uint64((1 << BITS) - 1)
    per_word = 64 // BITS
    return (low.reshape(-1, per_word) << (np.arange(per_word, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)


def estimates(signatures: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs, corrected for minima that agree in the kept bits by chance."""
    lowest = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    differ = np.zeros((len(signatures), len(signatures)), np.int64)
    for word in signatures.T:
        other = word[:, None] ^ word
        for shift in range(1, BITS):
            other |= (other >> np.uint64(shift)) & lowest
        differ += np.bitwise_count(other & lowest)
    chance = 2.0**-BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def link_texts(docs: DataFrame, least_percent: int = 75, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of texts that share most of their shingles.

    Words are runs without white space, lower-cased within A-Z. Two texts are linked if at least
    ``least_percent`` of all their distinct shingles are in both.

    Texts with equal sets are one text from then on. Bands of full minima give candidate buckets,
    and packed low bits tell which texts of a bucket may have a partner. The sets of those are read
    again and compared exactly. Equal buckets, as the bands of two copies make them, are compared
    once. Tasks return links that span what they found, never all pairs. Buckets larger than a
    block are compared block by block, so no task holds a whole group, and none is cut short.

    Texts without words, null ones too, have no shingles and link with nothing. Rows that share an id
    are one document with the shingles of any of its texts: ids are meant to be unique. Rows without
    id are left out. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache("near duplicates")  # frees what an earlier step keeps, such as token ids
        band = np.arange(HASHES // BAND, dtype=np.uint64)
        for batch in batches:
            sizes, sums, packed, bands = [], [], [], []
            for block in text_blocks(batch.column(1)):
                for shingles in shingle_sets(block, width):
                    sizes.append(len(shingles))
                    sums.append(mix(shingles).sum(dtype=np.uint64).tobytes() + (shingles * shingles).sum(dtype=np.uint64).tobytes())
                    least = minima(shingles)
                    packed.append(signature(least).tobytes())
                    keys = mix(mix(least).reshape(-1, BAND) * _ODD[:BAND]).sum(axis=1, dtype=np.uint64)
                    bands.append(mix(keys + band).view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.binary()), pa.array(packed, pa.binary())]
            offsets = np.arange(len(bands) + 1, dtype=np.int32) * len(band)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([*columns, keys], ["doc_id", "n_shingles", "set_key", "signature", "bands"])

    kinds = "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"
    sketches = stored(rows.mapInArrow(sketch, kinds), "sketches")
    # Equal sets: two sums over all shingles and their number agree.
    same = ["n_shingles", "set_key"]
    firsts = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    distinct = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min_by(F.struct("doc_id", "signature", "bands"), "doc_id").alias("x"))
    distinct = distinct.select(F.xxhash64(*same).alias("set"), "x.*")
    # Most buckets hold one text or repeat another bucket, so signatures join only what is left of them.
    members = distinct.select("set", F.explode("bands").alias("bucket"))

    # Buckets with equal members have equal sums; the first of them stands for all.
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.sum(F.col("set").cast("decimal(38,0)")).alias("total"),
        F.min("set").alias("least"),
    )
    chosen = buckets.where("texts > 1").groupBy("texts", "total", "least").agg(F.min("bucket").alias("bucket"))
    chosen = chosen.select("bucket", F.ceil(F.col("texts") / BLOCK).alias("blocks"))
    inside = members.join(chosen, "bucket").withColumn("block", F.pmod("set", "blocks"))
    inside = inside.join(distinct.select("set", "doc_id", "signature"), "set")
    # Every two blocks of a bucket meet in one cell.
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = inside.withColumn("other", meets).select(
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "doc_id", "signature"
    )
    least = least_percent / 100 - SLACK

    def promising(cell: int, part: pa.Table) -> pa.Table | None:
        """The texts of a cell that may have a partner, split where no pair is likely."""
        ids = part["doc_id"].to_numpy()
        near = estimates(np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)) >= least
        np.fill_diagonal(near, False)
        some = near.any(axis=1)
        if not some.any():
            return None
        parts = local_components(len(ids), *np.nonzero(near))
        names = mix(np.uint64(cell % 2**64) + ids[parts[some]].astype(np.uint64)).view(np.int64)
        return pa.table({"cell": names, "doc_id": ids[some]})

    likely = stored(per_group(cells, "cell", promising, "cell long, doc_id long"), "candidates")
    # The same few texts meet in several cells; once is enough.
    sums = likely.groupBy("cell").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("total"))
    once = likely.join(sums.groupBy("n", "total").agg(F.min("cell").alias("cell")).select("cell"), "cell")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for block in text_blocks(batch.column(1)) for s in shingle_sets(block, width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    wanted = rows.join(once.select("doc_id").distinct(), "doc_id", "left_semi")
    compared = once.join(wanted.mapInArrow(sets, "doc_id long, shingles binary"), "doc_id")

    def confirm(_: int, part: pa.Table) -> pa.Table | None:
        ids = part["doc_id"].to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in found])
        common = shared_counts(found)
        a, b = np.nonzero(np.triu(100 * common >= least_percent * (sizes[:, None] + sizes - common), 1))
        roots = local_components(len(ids), a, b)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    links = per_group(compared.select("cell", "doc_id", "shingles"), "cell", confirm, "a long, b long")
    groups = connected_components(links)
    named = firsts.join(groups.withColumnRenamed("node", "first"), "first", "left")
    named = named.select(*same, F.coalesce("component", "first").alias("component_id"))
    return (
        sketches.select("doc_id", *same)
        .join(named, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two of the sets share, by products of slices of their incidence matrix."""
    elements = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(elements)
    elements, owners = elements[order], owners[order]
    new = np.ones(len(elements), bool)
    new[1:] = elements[1:] != elements[:-1]
    number = np.cumsum(new) - 1
    often = np.bincount(number)[number] > 1  # the others are in no intersection
    owners = owners[often]
    number = np.unique(number[often], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, number.max(initial=-1) + 1, columns):
        a, b = np.searchsorted(number, [start, start + columns])
        held = np.zeros((len(sets), min(columns, number[-1] + 1 - start)), np.float32)
        held[owners[a:b], number[a:b] - start] = 1
        common += (held @ held.T).astype(np.int64)
    np.fill_diagonal(common, [len(x) for x in sets])
    return common
