"""Toxicity scores from a learned lexicon, matched with tolerance for misspellings, in context."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.llm.near_duplicates import link_texts
from kvartal.llm.shared import stored, worker_cache

#: Labelled texts of each class that training reads, about, chosen by a hash of their id.
SAMPLE_TEXTS = 4_000
#: A term must occur in so many toxic texts at least, near copies counted once.
LEAST_TEXTS = 8
#: How many times more frequent a term must be in toxic texts than in clean ones.
LEAST_ODDS = 50
#: Terms are added while toxic texts remain that hold fewer terms than this.
COVER = 3
#: Shortest stem, and shortest term that may have an error in it.
STEM_LETTERS, FUZZY_LETTERS = 4, 5
#: Words on each side of a term that are read with it.
CONTEXT = 8
#: What a term counts inside quotation marks.
QUOTED = 0.5
#: Checked words that a worker keeps; when it has more, it starts anew.
KEPT_WORDS = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")
_OUTER = re.compile(r"^[\W_]+|[\W_]+$")
_QUOTES = re.compile("[\"“”„«»]")


def _words(token: str) -> set[str]:
    """The token's runs of letters and, for terms masked by digits or signs, the token without outer punctuation."""
    if token.isalpha():
        return {token}
    # A star would be taken for the end of a stem.
    return {*_LETTERS.findall(token), _OUTER.sub("", token).replace("*", "_")} - {""}


@dataclass
class Lexicon:
    """Terms with what they count for; one that ends in ``*`` is a stem with any ending."""

    weights: dict[str, float] = field(default_factory=dict)
    innocent: frozenset[str] = frozenset()
    misspelt: float = 0.8


class LexiconAutomaton:
    """The Levenshtein automaton for one error, run over all terms of a trie at once.

    A state is the set of trie nodes reachable with no or one error. States and their moves are
    made when a word first needs them, so most words end after a few known moves.
    """

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        for term in sorted(lexicon.weights):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][letter]
            self.terms[node] = term
        self.states: dict[frozenset, int] = {frozenset(): 0, frozenset([(0, 0)]): 1}
        self.sets = list(self.states)
        self.moves: dict[tuple[int, str], int] = {}

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, errors in self.sets[state]:
            children = self.children[node]
            if "*" in children:  # a stem stays matched
                reached.add((node, errors))
            if letter in children:
                reached.add((children[letter], errors))
            if not errors:
                reached.add((node, 1))
                for other, child in children.items():
                    if other not in ("*", letter):
                        reached.add((child, 1))
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))
        found = frozenset((n, e) for n, e in reached if not (e and (n, 0) in reached))
        if found not in self.states:
            self.states[found] = len(self.sets)
            self.sets.append(found)
        self.moves[state, letter] = self.states[found]
        return self.states[found]

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that the word is, with 0 or 1 errors; exact matches win."""
        state, moves = 1, self.moves
        for letter in word:
            state = moves.get((state, letter), -1)
            if state < 0:
                return self._match_slowly(word)
            if not state:
                return None
        return self._accept(state, word)

    def _match_slowly(self, word: str) -> tuple[str, int] | None:
        state = 1
        for letter in word:
            state = self.moves.get((state, letter)) or self._move(state, letter)
            if not state:
                return None
        return self._accept(state, word)

    def _accept(self, state: int, word: str) -> tuple[str, int] | None:
        best: tuple[int, str] | None = None
        for node, errors in self.sets[state]:
            children = self.children[node]
            ends = [(errors, self.terms[node]), (errors, self.terms[children["*"]] if "*" in children else None)]
            if not errors:  # the last letter is missing
                ends += [(1, self.terms[child]) for letter, child in children.items() if letter != "*"]
            for wrong, term in ends:
                # An ending may be anything, so stems have to be exact.
                if term and (not wrong or (len(term) >= FUZZY_LETTERS and term[-1] != "*" and word not in self.lexicon.innocent)):
                    best = min(best or (wrong, term), (wrong, term))
        return (best[1], best[0]) if best else None


class ToxicityScorer:
    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, LexiconAutomaton(lexicon)
        self.clean: set[str] = set()
        self.bad: dict[str, float] = {}

    def _check(self, tokens: Iterable[str]) -> None:
        for token in tokens:
            worth = 0.0
            for word in _words(token):
                if found := self.automaton.match(word):
                    weight = self.lexicon.weights[found[0]]
                    worth = max(worth, weight * (self.lexicon.misspelt if found[1] else 1))
            if worth:
                self.bad[token] = worth
            else:
                self.clean.add(token)

    def score(self, text: str | None) -> tuple[float, int]:
        """The score and the number of terms found.

        Each term in a window of ``CONTEXT`` words makes abuse likelier. Between quotation marks it
        counts less, as it may be reported and not meant.
        """
        tokens = text.lower().split() if text else []
        distinct = set(tokens)
        if new := distinct - self.clean - self.bad.keys():
            if len(self.clean) > KEPT_WORDS:
                self.clean.clear()
                new = distinct - self.bad.keys()
            self._check(new)
        if not (present := distinct & self.bad.keys()):
            return 0.0, 0
        quotes = np.cumsum([0, *[len(_QUOTES.findall(token)) for token in tokens]])
        hits = []
        for at, token in enumerate(tokens):
            if token in present:
                # Inside: an odd number of marks before the word's end, and one after it.
                opened = quotes[at] % 2 or (quotes[at + 1] > quotes[at] and token[0] in "\"“„«")
                hits.append((at, self.bad[token] * (QUOTED if opened and quotes[-1] > quotes[at] else 1)))
        best, first, innocent = 0.0, 0, 1.0
        for last, (at, _) in enumerate(hits):
            while hits[first][0] < at - CONTEXT:
                first += 1
            innocent = float(np.prod([1 - worth for _, worth in hits[first : last + 1]]))
            best = max(best, 1 - innocent)
        return best, len(hits)


def _features(text: str) -> set[str]:
    """The text's words and their stems."""
    words = set(_LETTERS.findall(text.lower()))
    return words | {word[:n] + "*" for word in words for n in range(STEM_LETTERS, min(len(word), 9))}


def choose_terms(texts: list[set[str]], least: int) -> list[str]:
    """Greedy cover: always the term in most toxic texts that don't have ``COVER`` terms yet.

    Words that only come along with the true terms, as in copies of a toxic text, add nothing then.
    """
    held, open_texts, chosen = Counter(), set(range(len(texts))), []
    owners: dict[str, list[int]] = {}
    for i, found in enumerate(texts):
        for term in found:
            owners.setdefault(term, []).append(i)
    while open_texts:
        gains = Counter({term: sum(i in open_texts for i in own) for term, own in owners.items()})
        # Of equal terms, a whole word and then the longer one.
        term = max(gains, key=lambda t: (gains[t], t[-1] != "*", len(t), t), default=None)
        if term is None or gains[term] < least:
            break
        chosen.append(term)
        for i in owners.pop(term):
            held[i] += 1
            if held[i] >= COVER:
                open_texts.discard(i)
        # A word with a chosen stem, or the stem of a chosen word, is the same term again.
        stem = term.rstrip("*")
        for other in [t for t in owners if t.startswith(stem) or stem.startswith(t.rstrip("*"))]:
            del owners[other]
        owners = {t: own for t, own in owners.items() if gains[t] >= least}
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn terms from the texts in ``docs`` that ``labels`` (``doc_id, toxic``) calls toxic or clean.

    Equal texts and toxic near copies count once. A term needs ``LEAST_TEXTS`` toxic texts, or more if
    so many words are tried that some would be in as many toxic texts and no clean one by chance.
    Reads about ``SAMPLE_TEXTS`` texts of each class. Only ids and hashes meet the labels; the sample's
    ids then fetch its texts. What the driver collects is bounded by that sample: the candidate terms in
    each of its toxic texts.
    """
    texts = docs.where("text is not null")
    labelled = texts.select("doc_id", F.xxhash64("text").alias("key")).join(
        labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id"
    )
    labelled = stored(labelled, "labelled-ids")
    sizes = {r["toxic"]: r["texts"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("texts")).collect()}
    if len(sizes) < 2:
        return Lexicon()
    draw = F.pmod(F.col("key"), F.lit(1_000_000))  # copies are drawn together
    rate = F.when(F.col("toxic") == 1, SAMPLE_TEXTS / sizes[1]).otherwise(SAMPLE_TEXTS / sizes[0])
    chosen = labelled.where(draw < rate * 1_000_000).groupBy("toxic", "key").agg(F.min("doc_id").alias("doc_id"))
    # One id for each distinct text of the sample, so the broadcast side is as small as that.
    sample = texts.join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("key"))
    sample = stored(sample.select("toxic", "text").distinct().withColumn("doc_id", F.xxhash64("text")), "labelled-texts")
    copies = link_texts(sample.where("toxic = 1")).where("doc_id <> component_id").select("doc_id", F.lit(1).alias("toxic"))
    sample = stored(sample.join(copies, ["doc_id", "toxic"], "left_anti").select("toxic", "text"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                found[toxic].update({"", *_features(text)})
        for toxic, terms in found.items():
            if terms:
                columns = [pa.array(list(terms)), pa.array([toxic] * len(terms), pa.int32()), pa.array(list(terms.values()))]
                yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "n"])

    counted = (
        sample.mapInArrow(count, "term string, toxic int, n long")
        .groupBy("term")
        .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("all"))
    )
    counted = stored(counted, "labelled-terms")
    texts, tried = counted.where("term = ''").first(), counted.count()
    if texts is None or not 0 < texts["bad"] < texts["all"]:
        return Lexicon()
    bad_texts, clean_texts = texts["bad"], texts["all"] - texts["bad"]
    least = max(LEAST_TEXTS, math.ceil(math.log(tried) / math.log(texts["all"] / bad_texts)))
    odds = F.col("bad") / bad_texts / ((F.col("all") - F.col("bad") + 0.2) / clean_texts)
    candidates = counted.where((F.col("bad") >= least) & (odds >= LEAST_ODDS) & (F.col("term") != ""))
    weights = {r["term"]: (r["bad"] + 1) / (r["all"] + 1.05) for r in candidates.collect()}
    known = frozenset(weights)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_features(text) & known) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["terms"])

    toxic = sample.where("toxic = 1").select("text").mapInArrow(held, "terms array<string>")
    chosen = choose_terms([set(r["terms"]) for r in toxic.collect()], least)
    return _tolerance(sample, Lexicon({term: weights[term] for term in chosen}))


def _tolerance(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Learn which near misses are words of their own, and what other misspellings count for."""

    def misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(lexicon)
        for batch in batches:
            for toxic, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                found = {w: automaton.match(w) for token in set(text.lower().split()) for w in _words(token)}
                near = [w for w, match in found.items() if match and match[1]]
                if near and not any(match and not match[1] for match in found.values()):
                    yield pa.RecordBatch.from_pylist([{"word": w, "toxic": toxic} for w in near])

    words = sample.mapInArrow(misses, "word string, toxic long").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("all")
    )
    rows = words.collect()  # variants of the chosen terms in the sample
    innocent = frozenset(r["word"] for r in rows if r["bad"] < r["all"])
    clean_once = sum(r["all"] - r["bad"] == 1 for r in rows)
    # Harmless words seen once tell how many unseen ones there are; without evidence, 4 of 5 are abuse.
    misspelt = (len(rows) - len(innocent) + 4) / (len(rows) - len(innocent) + clean_once + 5)
    return Lexicon(lexicon.weights, innocent, misspelt)


def add_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``n_terms``, from the whole of each ``text``.

    Null and empty texts, and all texts if nothing was learned, score 0. Repeated rows and null ids
    are kept. Columns of ``docs`` with the names of new ones are replaced, and others play no part.
    """
    docs = docs.drop("score", "n_terms")
    shared, at = docs.sparkSession.sparkContext.broadcast(lexicon), docs.columns.index("text")
    names = [*docs.columns, "score", "n_terms"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache("toxicity")  # frees what an earlier step keeps, such as token ids
        scorer = ToxicityScorer(shared.value)
        for batch in batches:
            scores = [scorer.score(text) for text in batch.column(at).to_pylist()]
            columns = [pa.array([s[0] for s in scores], pa.float64()), pa.array([s[1] for s in scores], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    added = [T.StructField("score", T.DoubleType()), T.StructField("n_terms", T.LongType())]
    return docs.mapInArrow(score, T.StructType([*docs.schema, *added]))
