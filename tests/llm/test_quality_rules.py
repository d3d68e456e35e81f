import random
import re

from kvartal.llm.quality_rules import BASE, RULES, STANDARD, ablations, keeps, rule_ledger


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(filled),
        "n_dup_lines": sum(lines[i] in lines[:i] for i in filled),
        "n_dup_words": sum(len(re.findall(r"[^\x20\x09-\x0D]+", lines[i])) for i in filled if lines[i] in lines[:i]),
        "n_echo_words": sum(a == b for a, b in zip(words, words[1:], strict=False)),
        "n_repeat_words": len(again),
        "n_plain_words": sum(bool(re.search(r"[A-Za-z\x80-\U0010FFFF]", w)) for w in words),
        "n_upper": len(re.findall("[A-Z]", text)),
        "n_lower": len(re.findall("[a-z]", text)),
    }


def odd_texts():
    chance = random.Random(3)
    pieces = ["a", "B", "é", "漢", " ", "\n", "\t", "\r", "\n\n", "$", "|", "1", "the same eight words stand here once again ", "x y\n"]
    texts = ["".join(chance.choices(pieces, k=chance.choice([1, 5, 40, 120]))) for _ in range(150)]
    return [None, "", " ", "\n", "a", "a\na", "a\n a\na", *texts, "word " * 30_000, "é" * 700_000]


def test_measures_match_a_plain_count(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts[:-2])], "doc_id long, text string, failures int")
    got = {r["doc_id"]: r.asDict() for r in rule_ledger(docs).collect()}
    for i, text in enumerate(texts[:-2]):
        expected = plain_measures(text)
        assert {k: got[i][k] for k in expected} == expected, repr(text)


def test_long_texts_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, t) for t in odd_texts()[-2:]], "doc_id long, text string")
    rows = rule_ledger(docs).orderBy("n_words").collect()
    assert [(r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in rows] == [(1, 700_000, 0), (30_000, 120_000, 30_000)]
    assert rule_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablations_follow_from_the_bits(spark):
    prose = " ".join(f"reader{i}" for i in range(30))
    texts = [prose, prose.upper(), "short", "a $ " * 40, prose, None]
    ledger = rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r["doc_id"] for r in ledger.where(keeps(STANDARD)).collect()}
    assert kept == {0, 4}
    rows = {(r["version"], r["rule"]): r for r in ablations(ledger, [BASE, STANDARD]).collect()}
    assert len(rows) == len(BASE.rules) + len(RULES)
    failures = [r["failures"] for r in ledger.collect()]
    for policy in (BASE, STANDARD):
        for rule in policy.rules:
            bit, row = 1 << list(RULES).index(rule), rows[policy.version, rule]
            assert row["broken"] == sum(f & bit > 0 for f in failures)
            assert row["only"] == sum(f & policy.mask == bit for f in failures)
            assert row["kept"] == sum(f & policy.mask == 0 for f in failures)
    assert ablations(ledger.limit(0), [BASE]).count() == 0
