"""Helpers shared by the operators: stored intermediate tables, text blocks and per-group tasks."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.session import ensure_checkpoint_dir

#: Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Byte values that stand between words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Length of the tables of powers, and bytes that are hashed at a time.
_STEP, _SEGMENT = 4096, 1 << 19


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    This cuts the lineage and keeps Python stages from running again when several later steps
    use the rows; a lost executor costs nothing, as the files are in shared storage.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def worker_cache(step: str) -> dict:
    """Objects of ``step`` that live in the Python worker process, across its tasks.

    Workers go on to other steps, so what another step left is dropped. Otherwise the memory of all would add up.
    """
    name = "kvartal_worker_cache"
    steps = sys.modules.setdefault(name, types.ModuleType(name)).__dict__.setdefault("steps", {})
    for other in steps.keys() - {step}:
        del steps[other]
    return steps.setdefault(step, {})


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a smaller hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables ``low, high`` with ``base**i = low[i % STEP] * high[i // STEP]`` for ``i`` up to ``n``."""
    tables = []
    for factor, size in ((base, _STEP), (pow(base, _STEP, 2**64), n // _STEP + 1)):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


class TextBlock:
    """Some consecutive texts of a batch as one byte array; ``starts`` has one more entry than texts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, first_row: int):
        self.data, self.starts, self.first_row = data, starts, first_row

    def __len__(self) -> int:
        return len(self.starts) - 1

    def prefix_hash(self) -> np.ndarray:
        """Running polynomial hash; ``substring_hash`` turns it into hashes of parts."""
        return _prefix_hash(self.data)

    @staticmethod
    def substring_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        low, high = _power_tables(_INVERSE, len(prefix))
        inverse = low[start % _STEP] * high[start // _STEP]
        return mix((prefix[end] - prefix[start]) * inverse + (end - start).astype(np.uint64))

    def words(self, apart: np.ndarray = SPACE, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words in order, and where each text's words start.

        ``apart`` tells for each byte value whether it stands between words. With ``lower``, A-Z are
        lower-cased.
        """
        begin, end = self.word_bounds(apart)
        hashes = np.empty(len(begin), np.uint64)
        first = 0
        while first < len(begin):  # segments end with a word, so that long texts need little more memory
            last = max(first + 1, int(np.searchsorted(end, begin[first] + _SEGMENT, side="right")))
            part = self.data[begin[first] : end[last - 1]]
            prefix = _prefix_hash(_LOWER[part] if lower else part)
            hashes[first:last] = self.substring_hash(prefix, begin[first:last] - begin[first], end[first:last] - begin[first])
            first = last
        return hashes, np.searchsorted(begin, self.starts)

    def word_bounds(self, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends; no word goes on in the next text."""
        word = ~apart[self.data]
        filled = np.diff(self.starts) > 0
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        firsts, lasts = self.starts[:-1][filled], self.starts[1:][filled] - 1
        first[firsts], last[lasts] = word[firsts], word[lasts]
        return np.flatnonzero(first), np.flatnonzero(last) + 1


def _prefix_hash(data: np.ndarray) -> np.ndarray:
    low, high = _power_tables(_BASE, len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    whole = len(data) // _STEP * _STEP
    np.multiply(data[:whole].reshape(-1, _STEP), low, out=out[1 : whole + 1].reshape(-1, _STEP))
    out[1 : whole + 1].reshape(-1, _STEP)[:] *= high[: whole // _STEP, None]
    out[whole + 1 :] = data[whole:] * low[: len(data) - whole] * high[whole // _STEP]
    return np.cumsum(out, out=out)


def text_blocks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``most_bytes``; null is the empty text.

    A text is never cut: one longer than the limit is a block of its own.
    """
    column = texts.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.null_count:  # null slots may have any extent
        lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
        if lengths.sum() != offsets[-1] - offsets[0]:
            column = column.fill_null(b"")
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        stop = min(stop, len(column))
        yield TextBlock(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row)
        row = stop


def per_group(
    df: DataFrame,
    key: str,
    work: Callable[[int, pa.Table], pa.RecordBatch | pa.Table | None],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``work(key, rows)`` for each value of the long column ``key``, which must not be null.

    Groups are told apart in the sorted stream of a partition, which costs far less per group
    than a call for each. Callers bound the size of their groups. Groups of few, large rows reach a
    task in one batch with the rest of their partition, so they need ``partitions`` of their own:
    keys are then dealt in turn, and small partitions aren't joined.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def release() -> Iterator[pa.RecordBatch]:
            if held:
                out = work(held[0].column(key)[0].as_py(), pa.Table.from_batches(held))
                held.clear()
                if out is not None and out.num_rows:
                    yield from out.to_batches(4096) if isinstance(out, pa.Table) else [out]

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and held[0].column(key)[0].as_py() != keys[a]:
                    yield from release()
                held.append(batch.slice(a, b - a))
        yield from release()

    dealt = df.repartitionById(partitions, F.pmod(key, F.lit(partitions)).cast("int")) if partitions else df.repartition(key)
    return dealt.sortWithinPartitions(key).mapInArrow(run, schema)
