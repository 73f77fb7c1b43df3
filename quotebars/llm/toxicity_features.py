"""Dense features for the toxicity classifier, computed from the text alone.

Texts are tokenized in batches, each distinct token is classified once, and the flags are summed per text with
vectorized operations.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Common English insults and profanity, supplemented by the lexicon learned from labels.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "cretin",
        "disgusting",
        "dumb",
        "dumbass",
        "fool",
        "fuck",
        "fucking",
    ),
    *(
        "idiot",
        "idiotic",
        "idiots",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "morons",
        "pathetic",
        "scum",
    ),
    *("scumbag", "shit", "stupid", "trash", "vermin", "worthless"),
)
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    *(
        "you",
        "your",
        "you're",
        "yours",
        "yourself",
        "u",
        "ur",
        "dich",
        "dir",
        "dein",
        "deine",
        "euch",
    ),
    *("tu", "toi", "vous", "votre", "tú", "usted", "eres", "vosotros"),
)
# Leetspeak substitutions used to evade filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Prefix lengths used to match inflected forms. Stems are stored in the lexicon with a trailing hyphen.
STEM_LENGTHS = (4, 5, 6, 7)
NEARBY_WORDS = 5
PASSAGE_WORDS = 100
# Minimum evidence for a learned term to count as weak, firm or strong; see `toxicity.learn_lexicons`.
EVIDENCE_THRESHOLDS = {"weak": 4.0, "firm": 8.0, "strong": 20.0}

FEATURES = (
    "insult_density",
    *(
        f"{level}_{kind}_density"
        for kind in ("word", "stem")
        for level in EVIDENCE_THRESHOLDS
    ),
    *(
        "abuse_density",
        "abuse_count",
        "abuse_in_worst_passage",
        "second_person_density",
        "second_person_proximity",
    ),
    *("capitals_rate", "exclamation_rate", "punctuation_rate", "obfuscation_rate"),
)

_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
_OBFUSCATED = r"\pL[0-9@$!*]+\pL|^(?:\pL[.\-_]){2,}\pL$"
_BATCH_BYTES = 4_000_000


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens of a text batch. Token i is `spellings[codes[i]]` and belongs to text `owners[i]`."""

    n_texts: int
    owners: np.ndarray
    codes: np.ndarray
    spellings: pa.Array
    bare: pa.Array
    obfuscated: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Iterator[Self]:
        texts = pc.fill_null(texts, "")
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
        for rows in np.split(
            np.arange(len(texts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            tokens = pc.ascii_split_whitespace(
                pc.ascii_trim_whitespace(texts.take(rows))
            )
            encoded = tokens.flatten().dictionary_encode()
            trimmed = pc.utf8_trim(encoded.dictionary, _PUNCTUATION)
            text_ids = tokens.value_parent_indices().to_numpy()
            obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED)
            yield cls(
                len(rows),
                text_ids,
                encoded.indices.to_numpy().astype(int),
                encoded.dictionary,
                trimmed,
                obfuscated,
            )

    def words(self) -> pa.Array:
        """Return each distinct token lowercased, stripped of surrounding punctuation and deobfuscated."""
        words = pc.utf8_lower(self.bare)
        char_map = str.maketrans(LOOKALIKES | dict.fromkeys(".-_"))
        decoded = pa.array(
            [
                word.translate(char_map)
                for word in words.filter(self.obfuscated).to_pylist()
            ],
            words.type,
        )
        return pc.replace_with_mask(words, self.obfuscated, decoded)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words of each text, normalized to match the lexicon."""

    def extract_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_distinct_words(tokens) for tokens in _Tokens.of(texts)]
        )

    return F.arrow_udf(extract_words, "array<string>")(text)


def word_and_stems(word: Column) -> Column:
    """Return a word's lexicon lookup keys: the word itself and its prefix stems."""
    stems = [
        F.concat(F.substring(word, 1, length), F.lit("-")) for length in STEM_LENGTHS
    ]
    return F.array_distinct(F.array(word, *stems))


def dense_features(text: Column | str, lexicon: Mapping[str, float]) -> Column:
    """Compute `FEATURES` over each full text using a term-to-evidence `lexicon`. Null or empty text gives all zeros."""
    terms = pa.array(list(lexicon), pa.string())
    evidence = np.array([*lexicon.values(), 0.0])

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [_compute_features(tokens, terms, evidence) for tokens in _Tokens.of(texts)]
        )
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES)).cast(
            pa.list_(pa.float64())
        )

    return F.arrow_udf(extract_features, "array<double>")(text)


def _distinct_words(tokens: _Tokens) -> pa.Array:
    encoded = tokens.words().dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    pairs = np.sort(
        tokens.owners * vocab_size + encoded.indices.to_numpy()[tokens.codes]
    )
    text_ids, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)
    offsets = np.searchsorted(text_ids, np.arange(tokens.n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, encoded.dictionary.take(word_ids))


def _compute_features(
    tokens: _Tokens, terms: pa.Array, evidence: np.ndarray
) -> np.ndarray:
    text_ids, n_texts = tokens.owners, tokens.n_texts
    token_counts = np.bincount(text_ids, minlength=n_texts)

    def find_positions(vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[tokens.codes])

    def count(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[positions], minlength=n_texts)

    def density(vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return count(find_positions(vocab_mask)) / token_counts

    def count_nearby(
        positions: np.ndarray, centres: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the `positions` within `radius` words of each centre in the same text."""
        positions, centres = (
            pos + text_ids[pos] * radius for pos in (positions, centres)
        )
        return np.searchsorted(positions, centres + radius, "right") - np.searchsorted(
            positions, centres - radius
        )

    words = tokens.words()
    stems = [
        pc.utf8_replace_slice(words, length, 2**31 - 1, "-") for length in STEM_LENGTHS
    ]
    word_llr, *stem_llrs = (
        evidence[pc.index_in(keys, terms).fill_null(-1).to_numpy()]
        for keys in (words, *stems)
    )
    max_stem_llr = np.maximum.reduce(stem_llrs)
    is_insult = np.asarray(pc.is_in(words, pa.array(INSULTS)))
    abuse_pos = find_positions(
        is_insult | (np.maximum(word_llr, max_stem_llr) >= EVIDENCE_THRESHOLDS["firm"])
    )
    pronoun_pos = find_positions(pc.is_in(words, pa.array(SECOND_PERSON)))
    max_passage_abuse = np.zeros(n_texts, int)
    np.maximum.at(
        max_passage_abuse,
        text_ids[abuse_pos],
        count_nearby(abuse_pos, abuse_pos, PASSAGE_WORDS // 2),
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.bare), pc.greater(pc.utf8_length(tokens.bare), 1)
    )
    return np.column_stack(
        [
            density(is_insult),
            *(
                density(llr >= cutoff)
                for llr in (word_llr, max_stem_llr)
                for cutoff in EVIDENCE_THRESHOLDS.values()
            ),
            count(abuse_pos) / token_counts,
            count(abuse_pos),
            max_passage_abuse,
            count(pronoun_pos) / token_counts,
            count(abuse_pos[count_nearby(pronoun_pos, abuse_pos, NEARBY_WORDS) > 0])
            / np.maximum(count(abuse_pos), 1),
            density(is_all_caps),
            density(pc.ends_with(tokens.spellings, "!")),
            density(pc.not_equal(tokens.spellings, tokens.bare)),
            density(tokens.obfuscated),
        ]
    )
