import os

import corpus_pipeline
from kvartal.llm.repeated_passages import kept_text


def test_stages_on_a_small_corpus(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert docs.columns == corpus_pipeline.COLUMNS
        kept = {r["doc_id"] for r in docs.collect()}
        assert kept <= before and len(kept) > 0.3 * len(before), name
        before = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {r["doc_id"] for r in pieces} == before
    assert sum(r["length"] for r in pieces if r["start"] + r["length"] == r["doc_tokens"]) > 0


def test_stages_on_an_empty_corpus(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_what_the_first_three_stages_keep(spark, data_root):
    """Made-up documents with a replacement character, a near copy and a passage that two texts share."""
    root = os.path.join(data_root, "sf0.001")
    prose = lambda seed, n: " ".join(f"{chr(97 + (i * seed) % 26)}word{i * seed}" for i in range(n))
    shared = "".join(chr(0x400 + i) for i in range(60))  # 120 bytes
    texts = {
        900_001: "caf\ufffd open " + prose(3, 40),
        900_002: prose(5, 60),
        900_003: prose(5, 60) + " end",
        900_004: f"{prose(7, 30)} {shared} {prose(11, 30)}",
        900_005: f"{prose(13, 30)} {shared}\ufffd{prose(17, 30)}",
    }
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
    got = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert got == {
        900_001: texts[900_001], 900_002: texts[900_002], 900_004: texts[900_004],
        900_005: f"{prose(13, 30)}\ufffd{prose(17, 30)}",
    }


def test_characters_that_a_cut_goes_through_are_dropped(spark):
    data = "aéb\ufffdc".encode()  # a, two bytes, b, three bytes, c
    rows = [(data[:2] + data[4:], [2], [4]), (data, [], []), (b"", [0], [9]), (data[2:], [0], [2])]
    table = spark.createDataFrame(rows, "kept binary, span_starts array<long>, span_ends array<long>")
    found = table.select(kept_text("kept", "span_starts", "span_ends")).collect()
    assert [r[0] for r in found] == ["a\ufffdc", "aéb\ufffdc", "", "b\ufffdc"]
