"""Encode text as token ids with sentence boundary flags, using a `tokenizers` file."""

import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Flag bit set on the id of a sentence's last token. It is far above any vocabulary size.
SENTENCE_END = 1 << 31

_WORD_CACHE_SIZE = 340_000
_MAX_CACHED_WORD_BYTES = 40
_SENTENCE_ENDING = re.compile(r"""[.!?…]["'”’»)\]]*(?=\s|$)|[。！？][”」]*""")
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,]?)")
_PROBE_TEXT = (
    f"One two,  3\tFOUR.\n\nFive's é {_LATIN_LETTERS}. {_LATIN_LETTERS[::-1]},"
)


class SentenceEncoder:
    """Encodes texts without adding special tokens, and flags sentence boundaries with `SENTENCE_END`.

    If a probe text shows that the tokenizer is compatible, a per-word cache is used, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of `text`, with `SENTENCE_END` set on the last token of each sentence."""
        return (
            _encode_with_sentence_ends(self._tokenizer, text)
            if self._words is None
            else self._words.encode(text)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> "_WordIds | None":
        tokenizer = self._tokenizer
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_unsafe_tokens = any(
            not token.strip(f"{_LATIN_LETTERS}.,") or token.split() != [token]
            for token in added
        )
        if (
            has_unsafe_tokens
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return None
        cache = _WordIds(tokenizer)
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        return (
            cache
            if np.array_equal(cache.encode(_PROBE_TEXT) % SENTENCE_END, expected_ids)
            else None
        )


class _WordIds(dict):
    """A cache of packed token ids per word, for tokenizers that lowercase, drop whitespace and split off punctuation.

    On a cache miss, a word of only Latin letters is passed directly to the tokenizer's model. When the cache is full,
    the newest quarter is evicted, since frequent words tend to be cached early.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spellings = {}
        for letter in _LATIN_LETTERS:
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            self._spellings[ord(letter)] = "".join(piece for piece, _ in pieces)

    def encode(self, text: str) -> np.ndarray:
        if len(self) > _WORD_CACHE_SIZE:
            for _ in range(len(self) - _WORD_CACHE_SIZE * 3 // 4):
                self.popitem()
        return np.frombuffer(
            b"".join(map(self.__getitem__, text.encode().split())), np.uint32
        )

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > _MAX_CACHED_WORD_BYTES:
            return _encode_with_sentence_ends(self._tokenizer, word.decode()).tobytes()
        if not (word_match := _PLAIN_WORD.fullmatch(text := word.decode())):
            ids = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids)
            if ids and _SENTENCE_ENDING.search(text):
                ids[-1] |= SENTENCE_END
        elif (normalized := word_match[1].lower()) != text:
            ids = self[normalized.encode()] + self[word_match[2].encode()]
        else:
            ids = array(
                "I",
                [token.id for token in self._tokenize(text.translate(self._spellings))],
            )
        self[word] = packed = bytes(ids)
        return packed


def distribute_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], SentenceEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's cached encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    return lambda: broadcast.value.setdefault(
        "encoder", SentenceEncoder(broadcast.value["definition"])
    )


def _encode_with_sentence_ends(tokenizer: Tokenizer, text: str) -> np.ndarray:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    ids = np.array(encoding.ids, np.uint32)
    char_boundaries = [match.end() for match in _SENTENCE_ENDING.finditer(text)]
    token_boundaries = np.searchsorted(
        [end for _, end in encoding.offsets], char_boundaries, side="right"
    )
    ids[token_boundaries[token_boundaries > 0] - 1] |= SENTENCE_END
    return ids
