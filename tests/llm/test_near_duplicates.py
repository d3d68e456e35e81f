import random

import pyarrow as pa

from kvartal.llm import near_duplicates
from kvartal.llm.near_duplicates import link_texts, shingle_sets
from kvartal.llm.shared import text_blocks


def shingles(text):
    words = []
    for word in (text or "").translate({i: " " for i in range(9, 14)}).split(" "):
        if word:
            words.append("".join(c.lower() if "A" <= c <= "Z" else c for c in word))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def linked(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string").repartition(5)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_texts(docs).collect()}


def edited(chance, words, edits):
    words = list(words)
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    chance = random.Random(4)
    rows = []
    for size, copies in ((60, 150), (200, 30), (12, 40), (7, 20)):  # groups with links and near misses
        base = [f"w{chance.randrange(400)}" for _ in range(size)]
        rows += [edited(chance, base, chance.randrange(max(2, size // 12))) for _ in range(copies)]
    rows += [" ".join(f"w{chance.randrange(400)}" for _ in range(50)) for _ in range(60)]
    chance.shuffle(rows)
    rows = list(enumerate(rows))
    assert linked(spark, rows) == brute_force(rows)


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One\x0btwo ", "é É", "É É", "a b c d e", "a b c d e f", "a b c d e", "x " * 30000, "x " * 9]
    rows = list(enumerate(texts))
    assert linked(spark, rows) == brute_force(rows)
    assert linked(spark, []) == {}


def test_short_text_alone_in_its_block():
    for n in range(8):
        (block,) = text_blocks(pa.array([" ".join("abcdefgh"[:n])]))
        (found,) = shingle_sets(block, 5)
        assert len(found) == (min(n, 1) if n < 5 else n - 4)
