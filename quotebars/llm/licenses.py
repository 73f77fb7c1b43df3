"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is joined to the template positions that have the same n-gram. A match at document word
i and template word j votes for the diagonal i - j. A verbatim notice puts all its votes on one diagonal, while inserted
or deleted words shift later votes to a neighbouring one. Each diagonal that is a local maximum is therefore merged with
its neighbours into a candidate span, which is verified by its edit distance from the template.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotebars.functions.arrays import array_literal
from quotebars.llm.license_templates import TEMPLATES
from quotebars.llm.tables import document_key, materialize
from quotebars.operators.columns import with_columns_evaluated_once
from quotebars.operators.skew import join_lookup

NGRAM_SIZE = 3
# Templates with fewer words are treated as license names and must match exactly.
MIN_NOTICE_WORDS = 10
# The templates are broadcast, so their total length is capped.
MAX_TEMPLATE_WORDS = 500_000

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_FIRST_CODE_POINT = 0x10000


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Match each row of `docs_df(doc_id, text)` against (label, text) templates; return `doc_id`, `n_words`, `matches`.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased. Each match has a
    zero-based `first_word` and `last_word`, a `label`, the `template` index and a `similarity`: one minus the
    word-level edit distance divided by the template length. A word outside every matching n-gram counts as an edit.
    Matches are sorted by position, and matches of different templates may overlap.

    Null text has no words and no matches. Duplicate rows get identical results, and other columns are ignored.
    """
    template_words = [_tokenize_template(text) for _, text in templates]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
        )
    max_edits = [
        int(len(words) * (1 - min_similarity)) if len(words) >= MIN_NOTICE_WORDS else 0
        for words in template_words
    ]
    templates_df = _broadcast_literal_table(
        docs_df.sparkSession,
        "template int, label string, letters string, max_edits int",
        [
            (
                index,
                templates[index][0],
                _encode_words_as_chars(words),
                max_edits[index],
            )
            for index, words in enumerate(template_words)
        ],
    )
    hits_df = materialize(_find_ngram_hits(docs_df, template_words), "license-hits")
    spans_df = _verify_by_edit_distance(
        _merge_diagonals(
            hits_df.filter(F.col("template").isNotNull()), templates_df, max(max_edits)
        )
    )
    match = F.struct("first_word", "last_word", "label", "template", "similarity")
    matches_df = spans_df.groupBy("document").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    word_counts_df = hits_df.filter(F.col("place") < 0).select("document", "n_words")
    return join_lookup(word_counts_df, matches_df, ["document"], "left").select(
        "document.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _find_ngram_hits(
    docs_df: DataFrame, template_words: Sequence[list[str]]
) -> DataFrame:
    """Return the n-gram matches between documents and templates.

    Each document also gets a sentinel row at `place` -1 with its word count, so that the text is scanned only once.
    """
    ngram_rows = []
    for index, words in enumerate(template_words):
        starts = range(max(len(words) - NGRAM_SIZE, 0) + 1)
        ngram_rows += [
            (index, start, words[start : start + NGRAM_SIZE]) for start in starts
        ]
    template_ngrams_df = _broadcast_literal_table(
        docs_df.sparkSession,
        "template int, start int, wanted array<string>",
        ngram_rows,
    )

    normalized = F.translate(
        "text",
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    words = F.concat(
        F.array(F.lit("")),
        F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), ""),
    )
    ngrams = F.arrays_zip(
        *[
            F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
            for i in range(NGRAM_SIZE)
        ]
    )
    ngrams_df = docs_df.select(document_key("text"), words.alias("words")).select(
        "document",
        (F.size("words") - 1).cast("bigint").alias("n_words"),
        ngrams.alias("grams"),
    )
    ngrams_df = ngrams_df.select(
        "document", "n_words", F.posexplode_outer("grams").alias("slot", "gram")
    )

    doc_ngram = [F.col("gram")[f"w{i}"] for i in range(NGRAM_SIZE)]
    template_ngram = [F.get("wanted", i) for i in range(NGRAM_SIZE)]
    # The join key hashes a prefix no longer than the shortest template; comparing the words rules out hash collisions.
    prefix_len = min(NGRAM_SIZE, *map(len, template_words))
    word_conditions = [
        expected.isNull() | (expected == actual)
        for actual, expected in zip(doc_ngram, template_ngram, strict=True)
    ]
    return (
        ngrams_df.join(
            template_ngrams_df,
            [
                F.xxhash64(*doc_ngram[:prefix_len])
                == F.xxhash64(*template_ngram[:prefix_len]),
                *word_conditions,
            ],
            "left",
        )
        .filter((F.col("slot") == 0) | F.col("template").isNotNull())
        .select(
            "document",
            "n_words",
            (F.col("slot") - 1).alias("place"),
            "template",
            "start",
        )
    )


def _merge_diagonals(
    hits_df: DataFrame, templates_df: DataFrame, max_drift: int
) -> DataFrame:
    """Keep each diagonal with a local maximum of votes, merging its `hits` with its neighbours' in document order."""
    diagonal = F.col("diagonal")
    votes_df = hits_df.groupBy(
        "document", "template", (F.col("place") - F.col("start")).alias("diagonal")
    ).agg(F.collect_set("start").alias("starts"))
    diagonal_votes = F.struct(F.size("starts").alias("votes"), diagonal, "starts")
    neighbour_window = (
        Window.partitionBy("document", "template")
        .orderBy(diagonal)
        .rangeBetween(-max_drift, max_drift)
    )

    def expand_hits(neighbour: Column) -> Column:
        offset = neighbour["diagonal"]
        return F.transform(
            neighbour["starts"],
            lambda start: F.struct(
                (offset + start).alias("place"), start.alias("start")
            ),
        )

    return (
        votes_df.join(templates_df, "template")
        .withColumn("near", F.collect_list(diagonal_votes).over(neighbour_window))
        .withColumn(
            "near",
            F.filter(
                "near",
                lambda neighbour: F.abs(neighbour["diagonal"] - diagonal)
                <= F.col("max_edits"),
            ),
        )
        .filter(F.array_max("near")["diagonal"] == diagonal)
        .withColumn("hits", F.sort_array(F.flatten(F.transform("near", expand_hits))))
    )


def _verify_by_edit_distance(spans_df: DataFrame) -> DataFrame:
    """Encode each span as one character per word and keep it if it is within `max_edits` of its encoded template."""

    def encode_hit(hit: Column, index: Column) -> Column:
        distance_to_next = F.coalesce(
            F.get("hits", index + 1)["place"] - hit["place"], F.lit(NGRAM_SIZE)
        )
        matched_chars = F.substring(
            "letters", hit["start"] + 1, F.least(distance_to_next, F.lit(NGRAM_SIZE))
        )
        return F.concat(
            matched_chars, F.repeat(F.lit("?"), distance_to_next - NGRAM_SIZE)
        )

    encoded_df = with_columns_evaluated_once(
        spans_df, {"spelled": F.array_join(F.transform("hits", encode_hit), "")}
    )
    edit_distance = F.levenshtein("spelled", "letters")
    first_word = F.col("hits")[0]["place"]
    return encoded_df.filter(edit_distance <= F.col("max_edits")).withColumns(
        {
            "first_word": first_word.cast("bigint"),
            "last_word": (first_word + F.length("spelled") - 1).cast("bigint"),
            "similarity": 1 - edit_distance / F.length("letters"),
        }
    )


def _tokenize_template(text: str) -> list[str]:
    return re.findall(f"[^{re.escape(_SEPARATORS)}]+", text.encode().lower().decode())


def _encode_words_as_chars(words: list[str]) -> str:
    """Encode each word as a single character, mapping identical words to the same character."""
    word_ids: dict[str, int] = {}
    return "".join(
        chr(_FIRST_CODE_POINT + word_ids.setdefault(word, len(word_ids)))
        for word in words
    )


def _broadcast_literal_table(
    spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return F.broadcast(
        spark.range(0, 1, 1, 1).select(F.inline(array_literal(records, schema)))
    )
