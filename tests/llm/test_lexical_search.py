import math
import random
import re
from collections import Counter

import pytest

from kvartal.llm import lexical_search
from kvartal.llm.lexical_search import rank_documents


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def every_score(docs, items, places):
    """All documents scored for all items, without an index."""
    held = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(bool(c) for _, c in held)
    length = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in held:
            m = 50 + 50 * sum(c.values()) * n // length
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t]]
            if sum(parts) > 0:
                scores.append((-sum(parts), doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:places], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [lexical_search.SHARD_CELLS, 1])
def test_ranks_equal_a_full_scan(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    chance = random.Random(5)
    words = [f"W{i}" for i in range(300)] + ["é", "The", "a1"]
    odds = [1 / (i + 1) for i in range(len(words))]
    texts = [chance.choice([" ", "-", "\n"]).join(chance.choices(words, odds, k=chance.choice([1, 8, 60]))) for _ in range(900)]
    texts += [None, "", "...", texts[0], texts[0], texts[1]]
    docs = list(enumerate(texts))
    items = [(i, " ".join(chance.choices(words, k=9))) for i in range(12)] + [(12, texts[3]), (13, "unknown"), (14, None), (15, "the é")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == every_score(docs, items, 10)


def test_blocks_without_a_chance_are_skipped():
    import numpy as np

    rng = np.random.default_rng(1)
    values = rng.integers(1, 100, (2000, 6)) * (rng.random((2000, 6)) < [0.01, 0.05, 0.3, 0.5, 0.7, 0.9])
    values[:20] = 5000
    queries = lexical_search.Queries({0: np.arange(6)}, {i: int((values[:, i] > 0).sum()) for i in range(6)}, 2000)
    shard = lexical_search.Shard(np.arange(2000), values[:, list(queries.rank)].astype(np.int32), queries)
    best = lexical_search.Best(10)
    shard.search(queries.terms[0], best)
    assert best.ids.tolist() == list(range(10))
    assert 5 not in shard.lists  # the most frequent term's list was never opened


def test_odd_ids_many_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox"), (5, "hen " * 50_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "fox"), (2, "hen"), (None, "fox"), (3, "owl")], "item_id long, text string")
    got = rank_documents(docs, items).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["doc_id"]) for r in got] == [(None, 4), (None, 4), (None, None), (1, 4), (1, 4), (1, None), (2, 5)]
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
