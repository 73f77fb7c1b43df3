"""Quality filters for repetition within a document and boilerplate lines across a host's documents.

Menus, banners and footers recur in many documents from one host. Lines are normalized and hashed, and their document
frequency is counted per host. Lines above the host's threshold are removed, and documents with too little remaining
text are rejected. The counts shuffle only hashes, and each is partially aggregated before its shuffle.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotebars.llm.tables import document_key, materialize
from quotebars.llm.text import apply_text_udf
from quotebars.operators.columns import with_columns_evaluated_once
from quotebars.operators.skew import join_lookup

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_WHITESPACE = b" \t\n\v\f\r"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    "".join(f"{name} bigint, " for name in _COUNT_COLUMNS)
    + "lines array<struct<number int, line bigint, words int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base checks if it has fewer than `min_words` words, or more than `max_repeat_percent` of its
    words are in repeated 5-grams. A line is removed if it occurs in more than `max_line_docs` of its host's documents
    and in more than `max_line_share` of them. A document is `depleted` if line removal leaves fewer than `min_words`
    words, or less than `min_left_percent` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_docs: int = 3
    max_line_share: float = 0.001
    min_left_percent: int = 30


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return quality metrics and a `kept` flag for each row of `docs(doc_id, text, <host_col>)`.

    Words are split on ASCII whitespace and lines on line feeds. `word_chars` counts code points in words, `n_symbols`
    counts `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words in repeated n-grams. `removed_lines` holds the zero-based indexes of the host's boilerplate lines, and
    `n_removed_words` counts their words. A document is kept unless it is `base_failed` or `depleted`.

    Line comparison across documents ignores case, spacing and digit values. Documents with identical text count once,
    so exact duplicates are not mistaken for boilerplate and deduplication can keep one. Duplicate rows get identical
    results. A null text is treated as empty and fails, null hosts form their own group, and other columns are ignored.
    """
    return (
        _compute_quality_metrics(docs, rules, host_col)
        .select("document.doc_id", "*")
        .drop("document")
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `assess_quality` with boilerplate lines removed. Recompute `n_chars` if present."""
    passed = (
        _compute_quality_metrics(docs, rules, host_col)
        .filter("kept")
        .select("document", "removed_lines")
        .distinct()
    )
    joined = join_lookup(
        docs.select(document_key("text", host_col), F.struct("*").alias("row")),
        passed,
        ["document"],
    )
    joined = with_columns_evaluated_once(joined, {"lines": F.split("row.text", "\n")})
    retained_indexes = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_indexes, lambda index: F.get("lines", index)), "\n"
    )
    cleaned = joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def _compute_quality_metrics(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    metrics = docs.select(
        document_key("text", host_col),
        F.xxhash64(host_col).alias("host"),
        apply_text_udf(_compute_text_metrics, _METRICS_SCHEMA, "text").alias(
            "measures"
        ),
    )
    metrics = materialize(
        metrics.select("document", "host", "measures.*"), "measured-documents"
    )
    lines = metrics.select("document", "host", F.inline("lines"))
    removals = (
        join_lookup(
            lines, _find_frequent_lines(metrics, rules), ["host", "line"], "left_semi"
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(F.struct("number", "words"))).alias("removed"))
    )
    words = F.col("n_words")
    removed = F.col("n_removed_words")
    removed_words = F.aggregate(
        "removed.words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    is_too_short = (words - removed < rules.min_words) | (
        100 * (words - removed) < rules.min_left_percent * words
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    return (
        join_lookup(metrics, removals, ["document"], "left")
        .select(
            "document",
            *_COUNT_COLUMNS,
            F.coalesce("removed.number", F.array()).alias("removed_lines"),
            F.coalesce(removed_words, F.lit(0)).alias("n_removed_words"),
        )
        .withColumn("base_failed", (words < rules.min_words) | is_repetitive)
        .withColumn("depleted", (removed > 0) & is_too_short)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def _find_frequent_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    texts = metrics.select("host", "document.content", "lines")
    hosts = texts.groupBy("host").agg(F.count_distinct("content").alias("host_docs"))
    repeated = (
        texts.select("host", "content", F.explode("lines.line").alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("content").alias("docs"))
        .filter(F.col("docs") > rules.max_line_docs)
    )
    frequent = join_lookup(repeated, hosts, ["host"]).filter(
        F.col("docs") > rules.max_line_share * F.col("host_docs")
    )
    return frequent.select("host", "line")


def _compute_text_metrics(text: str) -> tuple:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    normalized_lines = enumerate(
        map(bytes.split, text.lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n"))
    )
    return (
        len(words),
        len(text) - _count_occurrences(data, _WHITESPACE),
        _count_occurrences(data, SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        [
            (index, xxh3_64_intdigest(b" ".join(line)) - 2**63, len(line))
            for index, line in normalized_lines
            if line
        ],
    )


def _count_occurrences(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(REPEAT_WINDOW)), strict=False)
    )
    counts = Counter(ngrams)
    n_covered = covered_end = 0
    if len(counts) < len(ngrams):
        for start, count in enumerate(map(counts.get, ngrams)):
            if count > 1:
                n_covered += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
    return n_covered
