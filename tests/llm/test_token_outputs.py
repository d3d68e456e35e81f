import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer
from kvartal.llm.token_files import TokenFileReader, read_token_files, write_token_files
from kvartal.llm.tokens import TextEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "plain words, and more.",
    " leading and trailing ",
    "two  spaces   three \n\n lines \t end\n",
    "Größe çà 漢字 😀 it's 42nd",
    "  odd   spaces  x",
    "",
    None,
    "a",
    " ",
    "   ",
    "repeat me " * 3000,
]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(FILE)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_encoder_agrees_with_the_library():
    tokenizer, chance = Tokenizer.from_file(FILE), random.Random(1)
    with open(FILE, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    for _ in range(3000):
        text = "".join(chance.choice([" ", " ", "\n", "\t", "a", "the", "é", "'s", "1", ".", " ", "漢", "<|endoftext|>"]) for _ in range(12))
        for _ in range(2):  # the second time from the kept pieces
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_give_back_every_document(spark, docs, expected, tmp_path):
    folder = (tmp_path / "tokens").as_uri()
    files = write_token_files(docs, FILE, folder)
    got = {r["doc_id"]: r for r in read_token_files(files, folder).collect()}
    start = 0
    for i, ids in enumerate(expected):
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        assert bytes(got[i]["ids"]) == ids.tobytes()
        start += len(ids)
    row = max(files.collect(), key=lambda r: r["n_tokens"])
    with fs.LocalFileSystem().open_input_file(row["path"]) as f:
        reader = TokenFileReader(f)
        everything = np.concatenate([reader.chunk(i) for i in range(len(reader.chunks))])
        assert reader.ids(5, 900).tolist() == everything[5:900].tolist()


def test_files_of_odd_tables(spark, docs, tmp_path):
    for name, rows in (("empty", docs.limit(0)), ("repeated", docs.union(docs).selectExpr("null as doc_id", "text"))):
        folder = (tmp_path / name).as_uri()
        got = read_token_files(write_token_files(rows, FILE, folder), folder)
        assert got.count() == (0 if name == "empty" else 2 * len(TEXTS))
