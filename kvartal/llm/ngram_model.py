"""An n-gram language model in a compact trie, trained and queried by tasks.

Level 1 of the trie holds words, level k the n-grams of k words as pairs of their first k-1 words'
node and the last word. Nodes of a level are numbered in order, so the successors of a context lie
together. Each level is a set of files in the shared folder, split by ranges of contexts; tasks map
them into memory, and pages that no text needs are never read.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.llm.elias_fano import EliasFano, encode
from kvartal.llm.shared import TextBlock, per_group, shared_folder, stored, text_blocks, worker_cache

#: What is taken from each count for words not seen after a context.
DISCOUNT = 0.75
#: Bytes of text whose n-grams make one file of a level, about.
FILE_BYTES = 16 << 20
#: Bytes of text that are looked up together. A block searches most files of the model, so small ones cost more.
BLOCK_BYTES = 4 << 20
#: Files are written in so many partitions at most; more files share them.
MOST_PARTITIONS = 20_000
#: Steps of a quantised logarithm for each power of ten.
STEPS = 4096

#: Stands for the end of a text among the words' hashes.
_END = np.uint64(0x1F0D3A5C7E9B2468)


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where the texts start."""
    words, starts = block.words()
    starts = starts + np.arange(len(starts))
    out = np.full(starts[-1], _END)
    inside = np.ones(len(out), bool)
    inside[starts[1:] - 1] = False
    out[inside] = words
    return out, starts


def quantise(shares: np.ndarray) -> np.ndarray:
    """Logarithms in 16 bits, rounded down, so that probabilities never add up to more than 1."""
    return np.minimum(np.ceil(-np.log10(np.maximum(shares, 1e-15)) * STEPS), 65535).astype(np.uint16)


def shares(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (codes / -STEPS)


def _parts(source: pa.NativeFile) -> dict:
    row = pa.ipc.open_file(source).get_batch(0)
    parts = {n: row.column(n)[0].as_buffer() for n in row.schema.names}
    codes = {n: np.frombuffer(parts[n], np.uint16) for n in ("shares", "left")}
    counts = np.frombuffer(parts["counts"], f"u{int(np.frombuffer(parts['count_bytes'], np.int64)[0])}")
    return {"keys": EliasFano(parts), "counts": counts, **codes}


@dataclass
class Level:
    """Files of one level in order of their keys: ``width`` keys' contexts each.

    ``first_nodes`` has the number of the first node in each file. A file has the coded keys, their
    exact counts, and from level 2 on their quantised shares and what their contexts leave over.
    """

    paths: list[str | None]
    first_nodes: list[int]
    nodes: int
    total: int
    width: int
    words: int  # successors of a context are numbered below this

    def file(self, number: int) -> dict | None:
        if self.paths[number] is None:
            return None
        path = self.paths[number]
        store, name = fs.FileSystem.from_uri(path)
        if isinstance(store, fs.LocalFileSystem):  # mapped for one search only, so that its pages don't add up
            with open(name, "rb") as source:  # Arrow's own mapping would ask for all pages ahead
                mapped = mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ)
            return _parts(pa.BufferReader(pa.py_buffer(mapped)))
        # Other storage than a mounted file system can't be mapped; the file is read and kept instead.
        files = worker_cache("n-gram model").setdefault("trie files", {})
        if path not in files:
            if len(files) > 4096:
                files.clear()
            files[path] = _parts(pa.BufferReader(store.open_input_file(name).read_buffer()))
        return files[path]

    def find(self, keys: np.ndarray, *columns: str, contexts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """For sorted keys their node, -1 if there is none, and values of its columns.

        With the keys' ``contexts``, also the share of shorter contexts in their successors' probabilities.
        """
        nodes, values = np.full(len(keys), -1), [np.zeros(len(keys), np.int64) for _ in columns]
        left = None if contexts is None else np.ones(len(keys))
        for number, a, b in self.parts(keys):
            if file := self.file(number):
                at = file["keys"].find(keys[a:b] - np.uint64(number * self.width * self.words))
                there = at >= 0
                nodes[a:b] = np.where(there, at + self.first_nodes[number], -1)
                for value, name in zip(values, columns, strict=True):
                    value[a:b][there] = file[name][at[there]]
                if left is not None:
                    left[a:b] = shares(file["left"][contexts[a:b] - number * self.width])
        return (nodes, *values) if left is None else (nodes, *values, left)

    def counts_of(self, nodes: range) -> np.ndarray:
        out = np.zeros(len(nodes), np.int64)
        for number, first in enumerate(self.first_nodes):
            end = (self.first_nodes + [self.nodes])[number + 1]
            a, b = max(first, nodes.start), min(end, nodes.stop)
            if a < b:
                out[a - nodes.start : b - nodes.start] = self.file(number)["counts"][a - first : b - first]
        return out

    def parts(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Which of the sorted keys each file has."""
        step = self.width * self.words
        edges = np.searchsorted(sorted_keys, np.array([i * step for i in range(len(self.paths))], sorted_keys.dtype))
        edges = np.append(edges, len(sorted_keys))
        for number in np.flatnonzero(np.diff(edges)).tolist():
            yield number, edges[number], edges[number + 1]


class TextReader:
    """Nodes of all tokens of a block, level by level, and with ``scored`` their probabilities."""

    def __init__(self, block: TextBlock, levels: list[Level], scored: bool = True):
        self.hashes, self.starts = tokens(block)
        self.follows = np.ones(len(self.hashes), bool)
        self.follows[self.starts[:-1]] = False
        self.levels, words = levels, levels[0]
        distinct, which = np.unique(self.hashes, return_inverse=True)
        nodes, counts = words.find(distinct, "counts")
        self.words, self.counts = nodes[which], counts[which]
        self.nodes = self.words
        if scored:
            self.base = (self.counts + 0.5) / (words.total + 0.5 * (words.nodes + 1))
            self.probability = self.base.copy()
        for level in levels[1:]:
            self._descend(level, scored)

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """The positions that have a context on the current level, and its node."""
        before = np.append(-1, self.nodes[:-1])
        at = np.flatnonzero(self.follows & (before >= 0))
        return at, before[at]

    def keys(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The positions whose context and word are known, and their keys on the next level."""
        at, context = self.contexts()
        known = self.words[at] >= 0
        return at[known], context[known].astype(np.uint64) * np.uint64(words) + self.words[at[known]].astype(np.uint64)

    def _descend(self, level: Level, scored: bool) -> None:
        at, context = self.contexts()
        word = self.words[at]
        keys = context.astype(np.uint64) * np.uint64(level.words) + np.maximum(word, 0).astype(np.uint64)
        order = np.argsort(keys)  # which puts the contexts in order, too
        at, context, keys, known = at[order], context[order], keys[order], word[order] >= 0
        if scored:
            found, codes, left = level.find(keys, "shares", contexts=context)
            self.probability[at] = self.probability[at] * left + np.where(known & (found >= 0), shares(codes), 0)
        else:
            at, known, (found,) = at[known], True, level.find(keys[known])
        # The context of the next token is one word longer now.
        self.nodes = np.full(len(self.nodes), -1)
        self.nodes[at] = np.where(known, found, -1)


def train(docs: DataFrame, order: int = 3) -> list[Level]:
    """Count the n-grams of all texts and write the trie level by level."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = int(size // FILE_BYTES) + 1
    folder = shared_folder(docs.sparkSession, "ngrams")
    levels: list[Level] = []
    for _ in range(order):
        levels.append(_next_level(docs, levels, files, folder))
        if not levels[-1].nodes:
            break
    return levels


def _next_level(docs: DataFrame, levels: list[Level], files: int, folder: str) -> Level:
    # Words are keys of 64 bits without a context, cut into equal ranges.
    words, contexts = (levels[0].nodes, levels[-1].nodes) if levels else (1, 2**64)
    width = -(-contexts // files)
    if contexts * words > 2**64:
        raise ValueError("the n-grams' keys exceed 64 bits; lower the order")
    edges = np.array([i * width * words for i in range(files)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                keys = TextReader(block, levels, scored=False).keys(words)[1] if levels else tokens(block)[0]
                keys, n = np.unique(keys, return_counts=True)
                ends = np.append(np.searchsorted(keys, edges), len(keys))
                used = np.flatnonzero(np.diff(ends)).tolist()
                # Byte planes: the high bytes are alike or zero and compress well.
                packed = [[_planes(x[ends[i] : ends[i + 1]]) for i in used] for x in (keys, n.astype(np.uint64))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int64()), *[pa.array(x, pa.binary()) for x in packed]], ["file", "keys", "n"]
                )

    def write(number: int, rows: pa.Table) -> pa.Table:
        keys, n = (np.concatenate([_unplanes(x) for x in rows[name].to_pylist()]) for name in ("keys", "n"))
        place = np.argsort(keys)
        keys, n = keys[place], n[place].astype(np.int64)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, n = keys[first], np.add.reduceat(n, first)
        total, share, left = int(n.sum()), np.zeros(0), np.zeros(0)
        keys = keys - edges[number]
        if levels:
            context = (keys // np.uint64(words)).astype(np.int64)
            held = levels[-1].counts_of(range(number * width, min((number + 1) * width, contexts)))
            share = (n - DISCOUNT) / held[context]
            left = 1 - np.bincount(context, share, minlength=len(held))
        # Few n-grams are frequent, so most files need a byte or two for each count.
        counts = n.astype(np.min_scalar_type(n.max()))
        parts = encode(keys, width * words) | {"counts": counts.tobytes(), "count_bytes": np.int64(counts.itemsize).tobytes()}
        parts |= {"shares": quantise(share).tobytes(), "left": quantise(left).tobytes()}
        row = pa.RecordBatch.from_arrays([pa.array([x], pa.large_binary()) for x in parts.values()], list(parts))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # A task that runs again writes the same bytes under another name.
        name = f"level{len(levels) + 1}-{number}-{np.random.default_rng().integers(2**62):x}"
        with store.open_output_stream(f"{root}/{name}") as sink, pa.ipc.new_file(sink, row.schema) as file:
            file.write_batch(row)
        return pa.table({"file": [number], "name": [name], "nodes": [len(keys)], "total": [total]})

    counted = docs.select("text").mapInArrow(count, "file long, keys binary, n binary")
    written = per_group(counted, "file", write, "file long, name string, nodes long, total long", min(files, MOST_PARTITIONS))
    made = stored(written, "level")
    found = {r["file"]: r for r in made.collect()}  # one row for each file
    nodes = [found[i]["nodes"] if i in found else 0 for i in range(files)]
    root = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return Level(
        paths=[f"{root}/{found[i]['name']}" if nodes[i] else None for i in range(files)],
        first_nodes=np.cumsum([0, *nodes])[:-1].tolist(),
        nodes=sum(nodes),
        total=sum(r["total"] for r in found.values()),
        width=width,
        words=words,
    )


def _planes(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unplanes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def score_texts(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Trains on the rows where ``is_training`` is true and scores all. Words are runs without white
    space, lower-cased within A-Z, and each text has one end after its words. ``base_score`` is the
    log10 probability by single tokens with half a count added to each, ``score`` that by the model:
    discounted shares of n-grams of up to ``order`` tokens, backed by those of shorter ones.

    Null texts are empty and have the end only. Repeated rows count as often as they occur, and a
    null id stays null. With nothing to train on, every token is unknown and has a probability of 1.
    """
    levels = train(docs.where(is_training), order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in range(4)]
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                read = TextReader(block, levels)
                known, base = (read.counts > 0).astype(np.int64), np.log10(read.base)
                parts[0].append(np.diff(read.starts))
                for part, values in zip(parts[1:], (known, base, np.log10(read.probability)), strict=True):
                    part.append(np.add.reduceat(values, read.starts[:-1]))
            if parts[0]:
                arrays = [pa.array(np.concatenate(x)) for x in parts]
                names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(levels[0].total).cast("long"))
