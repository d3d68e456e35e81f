"""Remove passages that occur earlier, by sorting the suffixes that share a difference-cover sample.

A suffix array over all texts would bring repeated passages together, but it needs every suffix
next to its text. Here only suffixes that can be repeated are sorted, one bucket at a time:

1. Positions of a difference cover are named by a hash of the bytes there. Two equal passages,
   wherever they lie, have a sample at the same distance from their start, so both hold its name.
   Suffixes near no repeated name are settled without being sorted.
2. Long ties are settled by runs: the candidate suffixes of a text are cut into runs at places that
   their bytes determine, so copies are cut alike, and a run that occurs earlier is done.
3. The suffixes left go to buckets by the leading bits of their passage's hash, and each bucket is
   sorted by itself.

Texts are written once to a table bucketed by chunk. What the buckets find out comes back as one bit
for each name, run or suffix, and meets the texts where they lie, without moving them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.llm.shared import TextBlock, per_group, stored, text_blocks

#: Every difference modulo 57 is one of two of these numbers.
MODULUS, COVER = 57, np.array([0, 1, 3, 13, 32, 36, 43, 52])
#: Runs of candidate suffixes are cut at one in so many, on average.
RUN = 32
#: Bytes of text in a chunk, and in the chunks of one table bucket.
CHUNK_BYTES, TABLE_BUCKET_BYTES = 4 << 20, 16 << 20
#: Bytes of text whose names, runs or suffixes make one bucket for sorting.
SORT_BUCKET_BYTES = 8 << 20

_NO_ID = np.iinfo(np.int64).max


class Chunk:
    """Some texts end to end in the order of their ids, with hashes of any part."""

    def __init__(self, row: dict, length: int):
        data = np.frombuffer(row["texts"], np.uint8)
        self.starts = np.frombuffer(row["starts"], np.int64)
        self.doc_ids = row["doc_ids"]
        self.order = np.array([_NO_ID if i is None else i for i in self.doc_ids], np.int64)
        self.data, self.length = data, length
        self.prefix = TextBlock(data, self.starts, 0).prefix_hash()
        self.owner = np.repeat(np.arange(len(self.doc_ids), dtype=np.int32), np.diff(self.starts))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return TextBlock.substring_hash(self.prefix, start, end)

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cover, counted in each text, and the names there."""
        size = self.length - MODULUS + 1
        longest = int(np.diff(self.starts).max(initial=0))
        cover = (np.arange(0, longest + 1, MODULUS)[:, None] + COVER).ravel()
        counts = np.searchsorted(cover, np.diff(self.starts) - size, side="right").tolist()
        parts = [cover[:n] + start for n, start in zip(counts, self.starts.tolist(), strict=False)]
        at = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return at, self.hashes(at, at + size)

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Where passages start that hold one of the repeated samples."""
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, np.maximum(repeated - MODULUS + 1, self.starts[self.owner[repeated]]), 1)
        np.add.at(change, repeated + 1, -1)
        at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        return at[at + self.length <= self.starts[self.owner[at] + 1]]


def _pack(keys: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each integer, all first bytes first, so that zeros lie together."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(np.uint64).ravel()


def _edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket's part of the sorted keys begins, and the end."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def _ask(chunk: int, keys: np.ndarray, bits: int, width: int, order: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket with the chunk's sorted distinct keys in it."""
    edges = _edges(keys, bits)
    used = np.flatnonzero(np.diff(edges)).tolist()
    packed = [_pack(keys[edges[i] : edges[i + 1]], width) for i in used]
    orders = [None if order is None else _pack(order[edges[i] : edges[i + 1]], 8) for i in used]
    columns = [pa.array(used, pa.int64()), pa.array([chunk] * len(used), pa.int64())]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(packed, pa.binary()), pa.array(orders, pa.binary())], ["bucket", "chunk", "keys", "orders"]
    )


def _answer(asked: DataFrame, width: int) -> DataFrame:
    """For each chunk and key: does another chunk have the key (in a document that comes earlier)?"""

    def sort(bucket: int, rows: pa.Table) -> pa.Table:
        parts = [_unpack(x, width) for x in rows["keys"].to_pylist()]
        keys = np.concatenate(parts)
        place = np.argsort(keys)
        new = np.ones(len(keys), bool)
        new[1:] = keys[place[1:]] != keys[place[:-1]]
        group, firsts = np.cumsum(new) - 1, np.flatnonzero(new)
        flags = np.zeros(len(keys), bool)
        if rows["orders"].null_count:
            flags[place] = np.diff(np.append(firsts, len(keys)))[group] > 1
        else:
            orders = np.concatenate([_unpack(x, 8).view(np.int64) for x in rows["orders"].to_pylist()])[place]
            flags[place] = np.minimum.reduceat(orders, firsts)[group] < orders
        cuts = np.cumsum([len(x) for x in parts])[:-1]
        packed = [np.packbits(x).tobytes() for x in np.split(flags, cuts)]
        return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "flags": pa.array(packed, pa.binary())})

    found = per_group(asked, "bucket", sort, "chunk long, bucket long, flags binary")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "flags")).alias("answers"))


def _flags(answers: list[dict] | None, keys: np.ndarray, bits: int) -> np.ndarray:
    """The answers in the order of the sorted distinct keys."""
    edges, flags = _edges(keys, bits), np.zeros(len(keys), bool)
    for part in answers or []:
        a, b = edges[part["bucket"]], edges[part["bucket"] + 1]
        flags[a:b] = np.unpackbits(np.frombuffer(part["flags"], np.uint8), count=b - a)
    return flags


def _earlier(keys: np.ndarray, order: np.ndarray, row: np.ndarray, answers: list[dict] | None, bits: int) -> np.ndarray:
    """Which of a chunk's keys, given in order of position, occur earlier in any chunk."""
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    first = first[which]
    inside = (order[first] < order) | ((row[first] == row) & (first < np.arange(len(keys))))
    return inside | _flags(answers, distinct, bits)[which]


def drop_repeated_passages(docs: DataFrame, length: int = 100, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_bytes, span_starts, span_ends, kept`` for every row, and its ``carried`` columns.

    Texts are UTF-8 bytes. A byte is removed if it lies in a string of ``length`` bytes that also
    starts earlier: in a document with a smaller id, or before it in the same one. All strings are
    judged on the input. Spans are the maximal removed runs, and ``kept`` the other bytes; a cut may
    fall within a character.

    Null texts are empty. Rows without id come last; they and rows that share an id count as one
    place in the order, so none of them is earlier than another. An empty table gives no rows.
    ``length`` has to be 72 or more.

    Carried columns travel with the texts, which spares joining the result with the documents again.
    """
    if length < MODULUS + 15:
        raise ValueError(f"passages need at least {MODULUS + 15} bytes")
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(size // SORT_BUCKET_BYTES).bit_length())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch.column(1), CHUNK_BYTES):
                part = batch.slice(block.first_row, len(block)).sort_by([("doc_id", "ascending")])  # nulls last
                ordered = next(text_blocks(part.column(1), len(block.data) + 1))
                values = [number, part.column(0).to_pylist(), ordered.starts.tobytes(), ordered.data.tobytes()]
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                columns = [pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)]
                columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in part.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "doc_ids", "starts", "texts", *part.schema.names[2:]])
                number += 1

    table = f"passages_{uuid.uuid4().hex}"
    about = [F.struct(*carried).alias("about")] if carried else []
    about_kind = f", about array<{docs.select(*carried).schema.simpleString()}>" if carried else ""
    chunks = docs.select(F.col("doc_id").cast("long"), "text", *about).mapInArrow(
        cut, "chunk long, doc_ids array<long>, starts binary, texts binary" + about_kind
    )
    writer = chunks.write.option("compression", "zstd").bucketBy(int(size // TABLE_BUCKET_BYTES) + 8, "chunk")
    writer.format("parquet").saveAsTable(table)
    texts = spark.table(table)

    def over_chunks(rows: DataFrame, work: Callable[[dict, Chunk], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                plain = batch.select([name for name in batch.schema.names if name != "about"])
                for i in range(batch.num_rows):
                    row = plain.slice(i, 1).to_pylist()[0]
                    if carried:
                        row["about"] = batch.column("about")[i].values
                    yield from work(row, Chunk(row, length))

        return rows.mapInArrow(run, schema)

    def with_answers(rows: DataFrame, answers: DataFrame, name: str) -> DataFrame:
        return rows.join(answers.withColumnRenamed("answers", name).hint("shuffle_hash"), "chunk", "left")

    keys = "bucket long, chunk long, keys binary, orders binary"

    def ask_names(row: dict, chunk: Chunk) -> Iterator[pa.RecordBatch]:
        yield _ask(row["chunk"], np.unique(chunk.names()[1]), bits, 6)

    def find_runs(row: dict, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Candidate suffixes, their passages' hashes, and where runs of them begin."""
        at = np.frombuffer(row["candidates"], np.int64).reshape(-1, 2)
        at = np.concatenate([np.arange(a, b) for a, b in at.tolist()]) if len(at) else np.zeros(0, np.int64)
        hashes = chunk.hashes(at, at + length)
        new = (hashes % np.uint64(RUN)) == 0
        new[:1] = True
        new[1:] |= (at[1:] != at[:-1] + 1) | (chunk.owner[at[1:]] != chunk.owner[at[:-1]])
        return at, hashes, np.flatnonzero(new)

    def run_keys(chunk: Chunk, at: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = np.append(runs[1:], len(at))[: len(runs)] - 1
        return chunk.hashes(at[runs], at[last] + length), chunk.owner[at[runs]]

    def find_candidates(row: dict, chunk: Chunk) -> Iterator[pa.RecordBatch]:
        at, names = chunk.names()
        distinct, which, count = np.unique(names, return_inverse=True, return_counts=True)
        repeated = (_flags(row["names"], distinct, bits) | (count > 1))[which]
        found = chunk.candidates(at[repeated])
        jumps = np.flatnonzero(np.diff(found) != 1) + 1
        ranges = np.stack([found[np.append(0, jumps)], found[np.append(jumps - 1, -1)] + 1], axis=1) if len(found) else found
        columns = [pa.array([row["chunk"]]), pa.array([ranges.astype(np.int64).tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "candidates"])

    def ask_runs(row: dict, chunk: Chunk) -> Iterator[pa.RecordBatch]:
        at, _, runs = find_runs(row, chunk)
        hashes, owner = run_keys(chunk, at, runs)
        distinct, first = np.unique(hashes, return_index=True)
        yield _ask(row["chunk"], distinct, bits, 8, chunk.order[owner[first]])

    def open_suffixes(row: dict, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All candidates, their hashes, and which are in runs that don't occur earlier."""
        at, hashes, runs = find_runs(row, chunk)
        keys, owner = run_keys(chunk, at, runs)
        done = _earlier(keys, chunk.order[owner], owner, row["runs"], bits)
        return at, hashes, ~np.repeat(done, np.diff(np.append(runs, len(at))))

    def ask_suffixes(row: dict, chunk: Chunk) -> Iterator[pa.RecordBatch]:
        at, hashes, left = open_suffixes(row, chunk)
        distinct, first = np.unique(hashes[left], return_index=True)
        yield _ask(row["chunk"], distinct, bits, 8, chunk.order[chunk.owner[at[left][first]]])

    def remove(row: dict, chunk: Chunk) -> Iterator[pa.RecordBatch]:
        at, hashes, left = open_suffixes(row, chunk)
        owner = chunk.owner[at[left]]
        repeated = ~left
        repeated[left] = _earlier(hashes[left], chunk.order[owner], owner, row["suffixes"], bits)
        change = np.zeros(len(chunk.data) + 1, np.int32)
        change[at[repeated]] += 1
        change[at[repeated] + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        columns: list[list] = [[] for _ in range(5)]
        for doc_id, a, b in zip(chunk.doc_ids, chunk.starts.tolist(), chunk.starts[1:].tolist(), strict=False):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
            kept = chunk.data[a:b][~own] if len(edges) else chunk.data[a:b]
            for column, value in zip(columns, (doc_id, b - a, edges[::2], edges[1::2], kept.tobytes()), strict=True):
                column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
        names = ["doc_id", "n_bytes", "span_starts", "span_ends", "kept"]
        if carried:
            arrays, names = [*arrays, row["about"]], [*names, "about"]
        yield pa.RecordBatch.from_arrays(arrays, names)

    names = _answer(over_chunks(texts, ask_names, keys), 6)
    ranges = over_chunks(with_answers(texts, names, "names"), find_candidates, "chunk long, candidates binary")
    state = texts.join(stored(ranges, "candidates").hint("shuffle_hash"), "chunk")
    runs = stored(_answer(over_chunks(state, ask_runs, keys), 8), "runs")
    state = with_answers(state, runs, "runs")
    suffixes = stored(_answer(over_chunks(state, ask_suffixes, keys), 8), "suffixes")
    state = with_answers(state, suffixes, "suffixes")
    out = "doc_id long, n_bytes long, span_starts array<long>, span_ends array<long>, kept binary"
    if not carried:
        return over_chunks(state, remove, out)
    found = over_chunks(state, remove, f"{out}, about {docs.select(*carried).schema.simpleString()}")
    return found.select(*[c for c in found.columns if c != "about"], "about.*")


@F.pandas_udf(T.StringType())
def kept_text(kept: pd.Series, span_starts: pd.Series, span_ends: pd.Series) -> pd.Series:
    """The ``kept`` bytes as text, without the parts of characters that cuts went through."""

    def join(data: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
        gone = np.cumsum(ends - starts)
        cuts = [0, *(starts - np.append(0, gone[:-1])).tolist(), len(data)] if len(starts) else [0, len(data)]
        return "".join(data[a:b].decode("utf-8", "ignore") for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    return pd.Series([join(*row) for row in zip(kept, span_starts, span_ends, strict=True)], dtype=object)
