"""The operators applied to whole tables, each as ``job(spark, tables_root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.language import identify_languages, learn_languages
from kvartal.llm.lexical_search import rank_documents
from kvartal.llm.mixing import fair_mix
from kvartal.llm.near_duplicates import link_texts
from kvartal.llm.ngram_model import score_texts
from kvartal.llm.quality_rules import BASE, STANDARD, keeps, rule_ledger
from kvartal.llm.repeated_passages import drop_repeated_passages
from kvartal.llm.shared import read_table, shared_folder
from kvartal.llm.token_files import read_token_files, write_token_files
from kvartal.llm.toxicity import add_toxicity, learn_lexicon
from kvartal.llm.vector_duplicates import link_vectors
from kvartal.llm.vector_search import top_products


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: a hash of its id falls in ``part`` of ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled documents."""
    docs = read_table(spark, tables_root, "documents")
    labels = read_table(spark, tables_root, "labels").select("doc_id", "toxic")
    lexicon = learn_lexicon(docs.where(~held_out(3, 1)).select("doc_id", "text"), labels)
    return add_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id",
        held_out(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "n_terms",
    )


def document_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the documents."""
    docs = read_table(spark, tables_root, "documents")
    model = learn_languages(docs.where(~held_out(4, 2)).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    mix = fair_mix(read_table(spark, tables_root, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def token_file_digests(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write all documents' token ids to files and read back each one's place and checksum."""
    folder = shared_folder(spark, "tokens")
    files = write_token_files(read_table(spark, tables_root, "documents"), tokenizer_file(), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_links(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and which one of each group to keep."""
    linked = link_vectors(read_table(spark, tables_root, "embeddings"))
    return linked.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, tables_root: str) -> DataFrame:
    """The ten best matches among all vectors for each vector whose id is divisible by 100."""
    return top_products(read_table(spark, tables_root, "embeddings"), F.col("vec_id") % 100 == 0)


def text_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles, and which one to keep."""
    linked = link_texts(read_table(spark, tables_root, "documents"))
    return linked.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes or more that occur earlier."""
    cut = drop_repeated_passages(read_table(spark, tables_root, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("span_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_probabilities(spark: SparkSession, tables_root: str) -> DataFrame:
    """How likely a model of four fifths of the documents finds each document."""
    scored = score_texts(read_table(spark, tables_root, "documents"), ~held_out(5, 1))
    return scored.select(
        "doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """What the quality rules measure of each document, and whether the standard policy keeps it."""
    ledger = rule_ledger(read_table(spark, tables_root, "documents"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(*columns, (~keeps(BASE)).alias("base_failed"), keeps(STANDARD).alias("kept"), "failures")


def benchmark_matches(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_root, "documents"), read_table(spark, tables_root, "benchmark"))
