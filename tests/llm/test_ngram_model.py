import math
import random
from collections import Counter

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from kvartal.llm.elias_fano import EliasFano, encode
from kvartal.llm.ngram_model import score_texts, train


@pytest.mark.parametrize("n, universe", [(0, 100), (1, 1), (1, 2**60), (500, 500), (3000, 10**6), (70000, 2**58)])
def test_coded_integers_are_found(n, universe):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, universe, n, dtype=np.uint64)) if n < universe else np.arange(n, dtype=np.uint64)
    coded = EliasFano(encode(values, universe))
    assert coded.find(values).tolist() == list(range(len(values)))
    others = np.unique(np.append(rng.integers(0, universe, 1000, dtype=np.uint64), np.uint64(universe - 1)))
    place = {v: i for i, v in enumerate(values.tolist())}
    assert coded.find(others).tolist() == [place.get(v, -1) for v in others.tolist()]


def test_search_looks_again_only_at_values_not_found_yet(monkeypatch):
    # One high part holds 4,096 values, the others one each.
    values = np.append(np.arange(4096, dtype=np.uint64), np.arange(1, 50_000, dtype=np.uint64) << np.uint64(20))
    coded, read = EliasFano(encode(values, 50_000 << 20)), []
    low = EliasFano._low
    monkeypatch.setattr(EliasFano, "_low", lambda self, at: read.append(len(at)) or low(self, at))
    assert coded.find(values).tolist() == list(range(len(values)))
    assert sum(read) < 4 * len(values)


def words(text):
    return [*"".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" "), None] if text else [None]


def brute_force(texts, training):
    """Scores from plain dictionaries."""
    grams = Counter()
    for i in training:
        w = words(texts[i])
        grams.update(tuple(w[a : a + k]) for k in (1, 2, 3) for a in range(len(w) - k + 1))
    total = sum(n for g, n in grams.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in grams)
    left = Counter()
    for g, n in grams.items():
        left[g[:-1]] += (n - 0.75) / grams[g[:-1]] if len(g) > 1 else 0
    out = []
    for text in texts:
        w, base, score = words(text), 0.0, 0.0
        for i, word in enumerate(w):
            p = (grams[word,] + 0.5) / (total + 0.5 * (distinct + 1))
            base += math.log10(p)
            for k in (2, 3):
                gram = tuple(w[i - k + 1 : i + 1]) if i >= k - 1 else None
                if gram and gram[:-1] in grams:
                    p = p * (1 - left[gram[:-1]]) + ((grams[gram] - 0.75) / grams[gram[:-1]] if gram in grams else 0)
            score += math.log10(p)
        out.append((len(w), sum(grams[x,] > 0 for x in w), total, base, score))
    return out


def test_scores_match_plain_counts(spark):
    chance = random.Random(8)
    vocabulary = ["The", "the", "of", "é"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(chance.choice(vocabulary[: chance.choice([5, 20, 64])]) for _ in range(chance.randrange(1, 90))) for _ in range(200)]
    texts += [None, "", "never seen", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    got = sorted(score_texts(docs, F.col("doc_id") % 5 != 1).collect(), key=lambda r: r["doc_id"])
    expected = brute_force(texts, [i for i in range(len(texts)) if i % 5 != 1])
    for row, (n, known, total, base, score) in zip(got, expected, strict=True):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n, known, total)
        assert row["base_score"] == pytest.approx(base)
        assert score - 0.001 * n <= row["score"] <= score + 1e-9


def test_tables_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert [r["n_known"] for r in score_texts(docs, F.lit(False)).collect()] == [0, 0]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_ngrams_take_few_bytes(spark):
    rows = [(" ".join(f"w{i}x{j % 500}" for j in range(1000)),) for i in range(40)]
    levels = train(spark.createDataFrame(rows, "text string"))
    files = [fs.FileSystem.from_uri(path) for level in levels for path in level.paths if path]
    size = sum(store.get_file_info(name).size for store, name in files)
    assert size < 12 * sum(level.nodes for level in levels)
