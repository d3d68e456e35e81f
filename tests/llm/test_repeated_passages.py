import random

import numpy as np
import pytest

from kvartal.llm import repeated_passages
from kvartal.llm.repeated_passages import COVER, MODULUS, drop_repeated_passages


def brute_force(rows, length):
    """Removed bytes of each text, from the first place of every string."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.setdefault(data[i : i + length], doc_id)
        edges = [i for i, (a, b) in enumerate(zip([False, *gone], [*gone, False], strict=True)) if a != b]
        out[doc_id] = (len(data), edges[::2], edges[1::2], bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def result(spark, rows, length, parts=5):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, chunk int").repartition(parts)
    got = drop_repeated_passages(docs, length).collect()
    return {r["doc_id"]: (r["n_bytes"], r["span_starts"], r["span_ends"], bytes(r["kept"])) for r in got}


def test_every_difference_is_in_the_cover():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@pytest.mark.parametrize("length", [72, 100])
def test_removed_bytes_match_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 5000)
    chance = random.Random(length)
    word = lambda: "".join(chance.choice("abcdeé") for _ in range(chance.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(chance.randrange(10, 80))) for _ in range(12)]
    rows = []
    for i in range(120):
        text = " ".join(word() for _ in range(chance.randrange(60)))
        for _ in range(chance.randrange(4)):
            passage = chance.choice(passages)
            start = chance.randrange(len(passage) // 2)
            text += passage[start : start + chance.randrange(40, 400)] + word()
        rows.append((i * 7 % 120, text))
    rows += [(200 + i, rows[i][1]) for i in range(10)]  # whole copies
    assert result(spark, rows, length) == brute_force(rows, length)


def test_odd_texts(spark):
    texts = [None, "", "short", "a" * 500, "a" * 100, "ab" * 300, "é" * 120, "é" * 49, "x" * 99, "x" * 99, "b" + "ab" * 60]
    rows = list(enumerate(texts))
    assert result(spark, rows, 100) == brute_force(rows, 100)
    assert result(spark, [], 100) == {}


def test_each_row_keeps_its_carried_columns(spark):
    """Made-up rows: two of them share an id, two have none, and one has no source."""
    rows = [(1, "a" * 150, "en", "web"), (1, "b", "de", "books"), (None, "c", "fr", None), (None, "d", None, "web"), (0, None, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(2)
    got = drop_repeated_passages(docs, carried=["lang", "source"])
    assert got.columns == ["doc_id", "n_bytes", "span_starts", "span_ends", "kept", "lang", "source"]
    found = {(r["doc_id"], r["n_bytes"], r["lang"], r["source"]) for r in got.collect()}
    assert found == {(i, len(t or ""), lang, source) for i, t, lang, source in rows}
    assert drop_repeated_passages(docs.limit(0), carried=["lang"]).count() == 0
