"""From raw documents to packed training sequences, in five stages.

Each stage is ``stage(spark, docs, tables_root) -> DataFrame``. Its result is written and read again
as the next one's documents, so a failed run costs one stage. All but the last return the columns
``doc_id, text, lang, source, n_chars``; other columns of the input are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.mixing import fair_mix
from kvartal.llm.near_duplicates import link_texts
from kvartal.llm.packing import pack_documents
from kvartal.llm.queries import tokenizer_file
from kvartal.llm.repeated_passages import drop_repeated_passages, kept_text
from kvartal.llm.shared import read_table, stored
from kvartal.llm.toxicity import add_toxicity, learn_lexicon

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, learned from the labelled ones.

    Empty and null texts stay, as do all if no label is known.
    """
    labels = read_table(spark, tables_root, "labels").select("doc_id", "toxic")
    lexicon = learn_lexicon(docs.select("doc_id", "text"), labels)
    return add_toxicity(docs.select(COLUMNS), lexicon).where("score < 0.7").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all that have none.

    Rows that share an id are one document and stay or go together; rows without id stay.
    """
    copies = link_texts(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """All documents without the passages of 100 bytes or more that occur earlier.

    A character that a cut goes through is dropped. A document of nothing but repeated passages
    stays with an empty text, and so does one with a null text. Each row keeps its language and source.
    """
    cut = drop_repeated_passages(docs, carried=["lang", "source"])
    text = kept_text("kept", "span_starts", "span_ends")
    cut = cut.select("doc_id", text.alias("text"), "lang", "source")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, which may be never.

    Rows that share an id are taken equally often: as the one of them that is taken most.
    """
    taken = fair_mix(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).alias("copies"))
    mixed = docs.select(COLUMNS).alias("docs").join(
        taken.alias("taken"), F.col("docs.doc_id").eqNullSafe(F.col("taken.doc_id"))
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select("docs.*", copies.alias("copy")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024, one row for each piece."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_root), name.replace(" ", "-"))
    return docs
