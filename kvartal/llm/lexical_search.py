"""Exact ranked search with posting lists cut into blocks of similar documents.

Documents are searched where they lie, some thousands at a time. In each such shard, a term's posting
list is clustered by the documents' similarity. A block keeps the greatest value of each coordinate among
its documents, so the product with a query's weights bounds every score in it, and blocks below the
query's tenth, fiftieth or other last place so far are skipped.

A document is looked for in the list of its rarest term of the query. So the bounds in a list count only
that term and more frequent ones, and the long lists of the most frequent terms are seldom opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.shared import stored, text_blocks

#: Documents of a block, about.
BLOCK = 32
#: Documents times asked terms of a shard, which bounds its memory (4 bytes each).
SHARD_CELLS = 8 << 20
#: Queries that are searched in one pass over the documents.
QUERIES = 2_000

#: Byte values that stand between terms: all of ASCII but digits and letters.
_APART = np.zeros(256, bool)
_APART[:128] = [not chr(i).isalnum() for i in range(128)]
_NO_ID = np.iinfo(np.int64).max


class Queries:
    """The asked terms in order of frequency, the rarest first, and each query's terms and weights."""

    def __init__(self, asked: dict[int | None, np.ndarray], found: dict[int, int], documents: int):
        """``asked`` has the terms of each query, and ``found`` the number of documents with each term."""
        order = sorted(found, key=lambda term: (found[term], term))
        place = {term: i for i, term in enumerate(order)}
        weigh = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found[term] + 1))) for term in order]
        self.rank, self.weights = place, np.array(weigh, np.float64)
        self.terms = {q: np.sort([place[t] for t in terms.tolist() if t in place]).astype(np.int64) for q, terms in asked.items()}
        # What the summaries of a list are asked for: the term itself and the more frequent ones beside it.
        beside: list[set[int]] = [set() for _ in order]
        for terms in self.terms.values():
            for i, term in enumerate(terms.tolist()):
                beside[term].update(terms[i:].tolist())
        self.beside = [np.sort(list(x)).astype(np.int64) for x in beside]


class Best:
    """The highest scores of one query so far, ties to the smaller id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0), np.zeros(0, np.int64)

    @property
    def floor(self) -> float:
        """No document with a lower score can get in. Scores are whole numbers, and 0 doesn't count."""
        return self.scores[-1] if len(self.scores) == self.size else 1.0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


class Shard:
    """Some documents by what each asked term counts in them (``values``), and blocks of each list."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, queries: Queries):
        self.ids, self.values, self.queries = ids, values, queries
        self.greatest = values.max(axis=0, initial=0).astype(np.float64)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list's documents block by block, where the blocks start, and their summaries."""
        if term not in self.lists:
            documents = np.flatnonzero(self.values[:, term])
            points = self.values[np.ix_(documents, self.queries.beside[term])].astype(np.float32)
            starts = np.zeros(1, np.int64)
            if len(documents) > BLOCK:
                unit = points * self.queries.weights[self.queries.beside[term]].astype(np.float32)
                unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
                leaders = unit[:: BLOCK]
                nearest = (unit @ leaders.T).argmax(axis=1)
                order = np.argsort(nearest, kind="stable")
                documents, points, nearest = documents[order], points[order], nearest[order]
                starts = np.append(0, np.flatnonzero(np.diff(nearest)) + 1)
            self.lists[term] = documents, np.append(starts, len(documents)), np.maximum.reduceat(points, starts, axis=0)
        return self.lists[term]

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add the shard's documents that can be among the query's best."""
        weights = self.queries.weights[terms]
        # The greatest score of a document whose rarest term is this one or a more frequent one.
        rest = np.cumsum((weights * self.greatest[terms])[::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for i, term in enumerate(terms.tolist()):
            if rest[i] < best.floor:
                return
            if not self.greatest[term]:
                continue
            documents, starts, summaries = self.blocks(term)
            asked = np.searchsorted(self.queries.beside[term], terms[i:])
            open_blocks = summaries[:, asked].astype(np.float64) @ weights[i:] >= best.floor
            chosen = documents[np.repeat(open_blocks, np.diff(starts))]
            chosen = chosen[~seen[chosen]]
            if len(chosen):
                seen[chosen] = True
                best.add(self.values[np.ix_(chosen, terms)].astype(np.float64) @ weights, self.ids[chosen])


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit hashes of the terms of each block of texts, and where each text's terms start."""
    for block in text_blocks(texts):
        yield block.words(_APART)


def rank_documents(docs: DataFrame, items: DataFrame, places: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``places`` best documents for each text of ``items``.

    Terms are runs of digits, letters and characters beyond ASCII, lower-cased within A-Z. A document's
    score adds up, for each distinct term of the item, the term's weight ``floor(1000 * ln((2N + 2) /
    (2 df + 1)))`` times ``10**9 tf div (1000 tf + 20 m)``, where ``m`` is 50 plus 50 times the document's
    length over the mean length. ``N`` and the mean count documents with a term. All is exact: a skipped
    block can't hold a document of the result.

    Equal scores rank by id. Only scores above 0 rank, so null texts, which have no terms, never do, and an
    item without known terms has no rows. Rows of ``items`` that share an id are one item with the terms of
    all. Rows of ``docs`` that share an id are documents of their own; those without id come last among
    equals. An asked term is told from other words by a hash of 64 bits.
    """
    parts = items.count() // QUERIES + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = [_rank(docs, items.where(part == i) if parts > 1 else items, places) for i in range(parts)]
    out = found[0]
    for other in found[1:]:
        out = out.unionByName(other)
    return out


def _rank(docs: DataFrame, items: DataFrame, places: int) -> DataFrame:
    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(hashes[a:b]) for hashes, s in _terms(batch.column(1)) for a, b in zip(s[:-1], s[1:], strict=True)]
            columns = [batch.column(0), pa.array([x.view(np.int64) for x in held], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "terms"])

    asked: dict[int | None, np.ndarray] = {}
    wanted = items.select(F.col("item_id").cast("long"), "text").mapInArrow(item_terms, "item_id long, terms array<long>")
    for row in wanted.collect():  # at most QUERIES items
        terms = np.array(row["terms"], np.int64)
        asked[row["item_id"]] = np.union1d(asked.get(row["item_id"], terms), terms)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *asked.values()]).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, starts in _terms(batch.column(1)):
                texts = len(starts) - 1
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                owner = np.repeat(np.arange(texts), np.diff(starts))
                pairs, times = np.unique(owner[hit] * len(known) + place[hit], return_counts=True)
                owner, term = np.divmod(pairs, max(len(known), 1))
                edges = pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (term, times)]
                ids = batch.column(0).slice(row, texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(starts)), *lists], ["doc_id", "n", "terms", "times"])
                row += texts

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>"
    )
    counted = stored(counted, "asked-terms")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # asked terms only
    queries = Queries(
        {item: np.searchsorted(known, terms.view(np.uint64)) for item, terms in asked.items()},
        {r["term"]: r["count"] for r in frequency},
        documents,
    )
    rank = np.zeros(len(known), np.int64)
    rank[list(queries.rank)] = list(queries.rank.values())
    size = max(64, SHARD_CELLS // max(len(queries.rank), 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(places) for item in queries.terms}
        for batch in (b.slice(i, size) for b in batches for i in range(0, b.num_rows, size)):
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            terms, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
            held = np.diff(batch.column("terms").offsets.to_numpy())
            m = np.repeat(50 + 50 * batch.column("n").to_numpy() * documents // max(length, 1), held)
            values = np.zeros((len(ids), len(queries.rank)), np.int32)
            values[np.repeat(np.arange(len(ids)), held), rank[terms]] = 10**9 * times // (1000 * times + 20 * m)
            shard = Shard(ids, values, queries)
            for item, terms in queries.terms.items():
                if len(terms):
                    shard.search(terms, best[item])
        for item, top in best.items():
            columns = [pa.array([item] * len(top.ids), pa.int64()), pa.array(top.ids), pa.array(top.scores.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    found = counted.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= places)
    return ranked.select("item_id", "rank", _id().alias("doc_id"), "score")


def _id() -> Column:
    return F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))
