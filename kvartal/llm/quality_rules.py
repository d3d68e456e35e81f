"""Quality rules for texts: each is evaluated once and kept as a bit, policies are masks over the bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.shared import TextBlock, mix, text_blocks

#: What the ledger measures of a text, all counts.
MEASURES = {
    "n_words": "words, which are runs without white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_dup_words": "words in those lines",
    "n_echo_words": "words that equal the word before them",
    "n_repeat_words": "words in windows of 8 words found twice or more",
    "n_plain_words": "words with a letter, or any character beyond ASCII",
    "n_upper": "letters A-Z",
    "n_lower": "letters a-z",
}
#: The rules in the order of their bits. Stored ledgers depend on it: add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_words > 30 * n_words",
    "no_letters": "100 * n_plain_words < 80 * n_words",
    "upper_case": "n_upper > n_lower",
    "echoes": "100 * n_echo_words > 30 * n_words",
}
WINDOW = 8

_SYMBOL, _LINE_END, _PLAIN = (np.zeros(256, bool) for _ in range(3))
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE_END[10] = True
_PLAIN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class Policy:
    """A text is kept if it breaks none of the rules that the policy names."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def measure(block: TextBlock) -> list[np.ndarray]:
    """The values of ``MEASURES`` for each text of the block."""

    def by_text(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(found, dtype=np.int64))[starts])

    data, texts = block.data, np.arange(len(block), dtype=np.uint64)
    begin, end = block.word_bounds()
    words, starts = block.words(lower=False)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[begin] += 1
    inside[end] -= 1  # the next text's word may begin here
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    plain = np.append(0, np.cumsum(_PLAIN[data], dtype=np.int64))

    lines, line_starts = block.words(_LINE_END, lower=False)
    line_begin, line_end = block.word_bounds(_LINE_END)
    line_words = np.searchsorted(begin, line_end) - np.searchsorted(begin, line_begin)
    owner = np.repeat(texts, np.diff(line_starts))
    echo = np.zeros(len(words), bool)
    echo[1:] = words[1:] == words[:-1]
    echo[starts[:-1][np.diff(starts) > 0]] = False
    repeated = np.ones(len(lines), bool)
    repeated[np.unique(mix(owner) ^ lines, return_index=True)[1]] = False  # all but the first of equal lines

    return [
        np.diff(starts),
        by_text(inside & (data & 0xC0 != 0x80), block.starts),
        by_text(_SYMBOL[data], block.starts),
        by_text(line_words > 0, line_starts),
        by_text((line_words > 0) & repeated, line_starts),
        by_text(line_words * repeated, line_starts),
        by_text(echo, starts),
        by_text(_in_repeated_windows(words, starts), starts),
        by_text(plain[end] > plain[begin], starts),
        by_text((data >= 65) & (data <= 90), block.starts),
        by_text((data >= 97) & (data <= 122), block.starts),
    ]


def _in_repeated_windows(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``WINDOW`` words that their text has twice or more."""
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    at = np.flatnonzero(np.arange(len(words)) + WINDOW <= np.repeat(starts[1:], counts))
    windows = mix(owner[at])
    for i in range(WINDOW):
        windows = mix(windows + words[at + i])
    _, which, found = np.unique(windows, return_inverse=True, return_counts=True)
    again = at[found[which] > 1]
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + WINDOW] -= 1
    return np.cumsum(change[:-1]) > 0


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, all ``MEASURES`` and ``failures``, whose bit ``i`` is set if the text breaks rule ``i``.

    Whole texts are read, with null as the empty one, which has no words. Repeated rows and null ids
    stay as they are, other columns play no part, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, measure(block))], ["doc_id", *MEASURES])

    longs = ", ".join(f"{name} long" for name in ["doc_id", *MEASURES])
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, longs)
    bits = [f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", F.expr(" | ".join(bits)))


def keeps(policy: Policy) -> F.Column:
    """Whether the policy keeps a row of the ledger."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policies: list[Policy]) -> DataFrame:
    """What each rule does in each policy: ``version, rule, broken, only, kept``.

    ``broken`` counts the texts that break the rule, ``only`` those that would be kept without it, and
    ``kept`` those that the policy keeps. Texts are counted by their failure bits first, so only
    one row for each set of broken rules meets the policies. An empty ledger gives no rows.
    """
    sets = ledger.groupBy("failures").agg(F.count("*").alias("texts"))
    asked = F.array(*[
        F.struct(F.lit(p.version).alias("version"), F.lit(p.mask).alias("mask"), F.lit(rule).alias("rule"),
                 F.lit(1 << list(RULES).index(rule)).alias("bit"))
        for p in policies for rule in p.rules
    ])

    def texts(condition: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("texts")).otherwise(0))

    return sets.select("*", F.inline(asked)).groupBy("version", "rule").agg(
        texts("failures & bit != 0").alias("broken"),
        texts("failures & mask = bit").alias("only"),
        texts("failures & mask = 0").alias("kept"),
    )
