"""Language identification with bit-sliced Bloom filters over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.llm.shared import mix, stored, text_blocks

#: Bytes of an n-gram, at most 8.
GRAM = 5
#: Slots of the filter; each holds one bit for each language.
SLOTS = 1 << 20
#: Slots that an n-gram sets.
PROBES = 3
#: The most frequent n-grams of each language that enter the filter.
GRAMS_PER_LANGUAGE = 60_000
#: Training texts of each language, about.
SAMPLE_TEXTS = 2_000

# Letters are lower-cased within A-Z; digits, punctuation and white space all become a space.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of texts laid end to end, as integers, and the text that each belongs to."""
    letters = _LETTERS[data]
    found = np.zeros(max(len(letters) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        found = (found << np.uint64(8)) | letters[i : i + len(found)]
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = owner[: len(found)] == owner[GRAM - 1 :][: len(found)]
    # Runs of spaces say nothing.
    inside &= (found & np.uint64(0xFFFF)) != np.uint64(0x2020)
    return found[inside], owner[: len(found)][inside]


def slots(found: np.ndarray) -> Iterator[np.ndarray]:
    hashed = mix(found)
    for i in range(PROBES):
        yield (hashed >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)


@dataclass
class LanguageFilter:
    """``bits[slot]`` holds a bit per language, eight languages to a byte."""

    languages: list[str]
    bits: np.ndarray

    @classmethod
    def of(cls, grams_by_language: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams_by_language)
        bits = np.zeros((SLOTS, (len(languages) + 7) // 8), np.uint8)
        for i, language in enumerate(languages):
            for slot in slots(grams_by_language[language]):
                bits[slot, i // 8] |= np.uint8(1 << i % 8)
        return cls(languages, bits)

    def false_positives(self) -> np.ndarray:
        """For each language, the chance that the filter holds an n-gram that was never put in."""
        set_bits = np.unpackbits(self.bits, axis=1, bitorder="little").mean(axis=0)
        return set_bits[: len(self.languages)] ** PROBES

    def shares(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language has, corrected."""
        texts, n = len(starts) - 1, len(self.languages)
        found, owner = grams(data, starts)
        masks = None
        for slot in slots(found):
            masks = self.bits[slot] if masks is None else masks & self.bits[slot]
        hits = np.zeros((texts, n))
        for column in range(self.bits.shape[1]):
            counts = np.bincount(owner * 256 + masks[:, column], minlength=texts * 256).reshape(texts, 256)
            members = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
            width = min(8, n - 8 * column)
            hits[:, 8 * column : 8 * column + width] = (counts @ members.astype(np.int64))[:, :width]
        total = np.maximum(np.bincount(owner, minlength=texts), 1)[:, None]
        wrong = self.false_positives()
        return np.clip((hits / total - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Fit the filter to ``doc_id, text, lang``.

    Training reads about ``SAMPLE_TEXTS`` whole texts of each language, chosen by a hash of their id, and
    collects the ``GRAMS_PER_LANGUAGE`` most frequent n-grams of each: a few hundred kB a language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000))
    sample = (
        labelled.join(F.broadcast(sizes), "lang")
        .where(draw * F.col("texts") < SAMPLE_TEXTS * 1_000_000)
        .select("lang", "text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for language in set(names):
                chosen = batch.column(1).filter(pa.array(names == language))
                for block in text_blocks(chosen):
                    found, n = np.unique(grams(block.data, block.starts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(found)), pa.array(found.view(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"],
                    )

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = stored(counted, "language-grams")
    # The n-grams that occur once are most of them, and count only where the others don't fill the filter.
    filled = counted.where("n > 1").groupBy("lang").agg(F.count("*").alias("often")).where(F.col("often") >= GRAMS_PER_LANGUAGE)
    likely = counted.join(F.broadcast(filled), "lang", "left").where("n > 1 or often is null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), F.desc("gram")))
    top = likely.withColumn("rank", rank).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
    rows = top.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toLocalIterator()
    return LanguageFilter.of({r["lang"]: np.array(r["grams"], np.int64).view(np.uint64) for r in rows})


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from the whole text.

    The predicted language is the one that knows the largest share of the text's n-grams; that share
    is the score. A null text, one without a letter, and any text if nothing was learned, is ``und``
    with score 0. Equal shares go to the first language by name. Texts too short for an n-gram are
    scored as if they stood between spaces. Repeated rows and null ids are kept.
    """
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.bits.tobytes(), model.bits.shape))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, bits, shape = shared.value
        own = LanguageFilter(languages, np.frombuffer(bits, np.uint8).reshape(shape))
        names = np.array([*languages, "und"], object)
        for batch in batches:
            best, score = [], []
            for block in text_blocks(batch.column(2)):
                shares = own.shares(block.data, block.starts)
                best.append(shares.argmax(axis=1))
                score.append(shares.max(axis=1))
            letters = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            chosen = np.where(letters, np.concatenate(best), len(languages)) if best else np.zeros(0, int)
            scores = np.where(letters, np.concatenate(score), 0.0) if score else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[chosen], pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        has_letter.alias("letters"),
        F.when(has_letter, F.concat(F.lit("  "), "text", F.lit("  "))).alias("text"),
    )
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")
