"""Token-id files: fixed-size blocks of ids in byte planes, each compressed, with a chunk index.

Layout of a file, all integers little-endian:

    chunk 0 | chunk 1 | ... | index | length of the index (8 bytes) | b"TOKPLAN1"

A chunk holds ``CHUNK_IDS`` unsigned 32-bit ids (the last one fewer) as four planes: all lowest
bytes, then the next bytes, and so on, each compressed with zstandard. High planes are nearly all
zero and take a few bytes. The index is compressed JSON with the offset and plane sizes of each
chunk, followed in the same frame by the documents' ids and token counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.shared import stored
from kvartal.llm.tokens import text_encoder

CHUNK_IDS = 1 << 18
MAGIC = b"TOKPLAN1"


class TokenFileWriter:
    """Appends documents to one file; memory holds one chunk and the list of documents."""

    def __init__(self, sink: pa.NativeFile):
        import zstandard

        self.sink, self.compress = sink, zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.chunks, self.position = bytearray(), [], 0
        self.doc_ids: list[int | None] = []
        self.counts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.waiting += ids
        while len(self.waiting) >= 4 * CHUNK_IDS:
            self._write(4 * CHUNK_IDS)

    def _write(self, size: int) -> None:
        planes = np.frombuffer(self.waiting[:size], np.uint8).reshape(-1, 4).T
        del self.waiting[:size]
        packed = [self.compress(np.ascontiguousarray(plane)) for plane in planes]
        self.chunks.append([self.position, *map(len, packed)])
        self.sink.write(b"".join(packed))
        self.position += sum(map(len, packed))

    def close(self) -> None:
        if self.waiting:
            self._write(len(self.waiting))
        documents = {"doc_ids": self.doc_ids, "counts": self.counts}
        index = self.compress(json.dumps({"chunk_ids": CHUNK_IDS, "chunks": self.chunks, **documents}).encode())
        self.sink.write(index + len(index).to_bytes(8, "little") + MAGIC)
        self.sink.close()


class TokenFileReader:
    """Reads chunks by the index, so any range of ids costs only the chunks that hold it."""

    def __init__(self, source: pa.NativeFile):
        import zstandard

        self.source, self.decompress = source, zstandard.ZstdDecompressor().decompress
        size = source.size()
        tail = source.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or not written to its end")
        length = int.from_bytes(tail[:8], "little")
        index = json.loads(self.decompress(source.read_at(length, size - 16 - length)))
        self.chunk_ids, self.chunks = index["chunk_ids"], index["chunks"]
        self.doc_ids, self.counts = index["doc_ids"], index["counts"]

    def chunk(self, number: int) -> np.ndarray:
        position, *sizes = self.chunks[number]
        packed = self.source.read_at(sum(sizes), position)
        ends = np.cumsum([0, *sizes])
        planes = [np.frombuffer(self.decompress(packed[a:b]), np.uint8) for a, b in zip(ends, ends[1:], strict=False)]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def ids(self, start: int, stop: int) -> np.ndarray:
        first, last = start // self.chunk_ids, max(start, stop - 1) // self.chunk_ids
        found = np.concatenate([self.chunk(i) for i in range(first, last + 1)])
        return found[start - first * self.chunk_ids : stop - first * self.chunk_ids]

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """Each document's id and ids in order, reading every chunk once."""
        waiting, number, at = b"", 0, 0
        for doc_id, count in zip(self.doc_ids, self.counts, strict=True):
            parts, missing = [waiting[at : at + 4 * count]], 4 * count - (len(waiting) - at)
            at += 4 * count
            while missing > 0:
                waiting, number = self.chunk(number).tobytes(), number + 1
                parts.append(waiting[:missing])
                at, missing = missing, missing - len(waiting)
            yield doc_id, b"".join(parts)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write every text's ids, each ending with ``end_id``, in ascending doc_id order to ``folder``.

    Returns the files in order: ``path, start, n_docs, n_tokens``; ``start`` counts the ids in all
    files before. ``folder`` is a URI in storage that all executors reach. A task that runs again
    writes a file of another name, and only files named in the result belong to the data.

    Null texts are empty ones. Rows without doc_id come first; repeated ids and rows are written as
    often as they occur, in no set order among themselves. An empty table gives no files.
    """
    encoder = text_encoder(docs.sparkSession, tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder().encode, np.array([end_id], "<u4").tobytes()
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        path, writer = f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}.tokens", None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(path))
                writer.add(doc_id, encode(text) + end)
        if writer is not None:
            writer.close()
            row = {"part": task.partitionId(), "path": path, "n_docs": len(writer.counts), "n_tokens": sum(writer.counts)}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``files``, as ``write_token_files`` returns them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, size = [], 0
                with store.open_input_file(path) as source:
                    for doc_id, ids in TokenFileReader(source).documents():
                        rows.append((doc_id, start, len(ids) // 4, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > 8 << 20:
                            yield _rows(rows)
                            rows, size = [], 0
                if rows:
                    yield _rows(rows)

    spread = files.select("path", "start").repartition("path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
