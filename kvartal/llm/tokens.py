"""Token ids of whole texts from a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from kvartal.llm.shared import worker_cache

#: Encoded pieces of text, and other words, that a worker keeps (about 150 bytes each); when it has
#: more, it starts anew.
CACHED_PIECES = 600_000

_SPACE_RUN = re.compile(r" \s")
_MARKS = frozenset(".,;:!?")


class _Words(dict):
    """Ids of the pre-tokenizer's words, as bytes, made when first asked for."""

    def __init__(self, tokenizer):
        tokenizer.model._resize_cache(0)  # the words are kept here
        self.tokenize = tokenizer.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab(True).values()) + 1)]

    def encode(self, word: str) -> bytes:
        return b"".join([self.packed[t.id] for t in self.tokenize(word)])

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class _Letters(dict):
    """The characters that stand for each letter's bytes."""

    def __init__(self, split: Callable[[str], list]):
        self.split = split

    def __missing__(self, letter: int) -> str:
        self[letter] = self.split(chr(letter))[0][0]
        return self[letter]


class _Pieces(dict):
    """Ids of what stands between two spaces, with the space before it."""

    def __init__(self, words: _Words, split: Callable[[str], list]):
        self.words, self.split, self.letters = words, split, _Letters(split)

    def __missing__(self, piece: str) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        # Letters are one word, and a mark after them another, for any such tokenizer.
        if piece.isalpha():
            ids = self.words.encode("Ġ" + piece.translate(self.letters))
        elif piece[-1:] in _MARKS and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self.words[piece[-1]]
        else:
            ids = b"".join([self.words[word] for word, _ in self.split(" " + piece)])
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, as bytes.

    Byte-level BPE never joins characters across the space before a word. So a text is cut there,
    and each distinct piece goes through the library once. A text with the string of an added token
    goes through it whole. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer is not None:
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        self.tokenizer = tokenizer
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.words = _Words(tokenizer)
        self.pieces = _Pieces(self.words, self.split)

    def _whole(self, text: str) -> bytes:
        return b"".join([self.words[word] for word, _ in self.split(text)]) if text else b""

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join([self.words.packed[i] for i in ids])
        if _SPACE_RUN.search(text) or text[-1] == " ":
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.pieces.__getitem__, rest))


def text_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], TextEncoder]:
    """A function for tasks that returns their worker's encoder.

    The driver reads the file and broadcasts it (a few MB), so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    key = f"encoder {tokenizer_file}"

    def get() -> TextEncoder:
        cache = worker_cache("tokens")
        if key not in cache:
            cache[key] = TextEncoder(definition.value)
        return cache[key]

    return get
