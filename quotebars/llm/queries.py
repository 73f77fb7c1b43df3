"""Queries that run the corpus operators on the tables in a data directory with production settings."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.llm.backoff import score_corpus
from quotebars.llm.html_text import (
    extract_main_text,
    fit_extractor,
    build_weakly_labelled_pages,
)
from quotebars.llm.license_templates import TEMPLATES
from quotebars.llm.licenses import scan_licenses
from quotebars.llm.mixing import plan_mix
from quotebars.llm.packing import PackingConfig, pack_documents
from quotebars.llm.quality import assess_quality
from quotebars.llm.simhash import simhash_groups
from quotebars.llm.tables import read_corpus_table
from quotebars.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity

BASE_LICENSE_NAMES = ("MIT License", "Apache License", "General Public License")
TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_CONFIG = PackingConfig(end_id=2)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the positions of the three most common license names, all licenses, and top similarity."""
    base_templates = [
        index for index, (_, text) in enumerate(TEMPLATES) if text in BASE_LICENSE_NAMES
    ]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_templates)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _format_label_list("base.label").alias("base_labels"),
        _format_label_list("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents in id order into 4,096-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(),
        PACKING_CONFIG,
    )
    return with_checksums(pieces).drop("ids")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics, amount of source boilerplate, and whether it passes the filters."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
        *("n_removed_words", "depleted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in a mix with source weights 1, 2, 3, 1, ..."""
    placements = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights
    ).placements()
    return placements.select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("size") * F.size("shards")).alias("taken"),
        F.array_join(F.col("shards").cast("array<string>"), ",").alias("shards"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component at Hamming distance <= 2."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, from a model trained with 25% of labels held out."""
    scored = toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stupid-backoff score and perplexity using leave-one-out trigram counts."""
    return score_corpus(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, one block per line, without menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_extractor(build_weakly_labelled_pages(pages))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def cyclic_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Assign the weights 1, 2, 3, 1, ... to the sources in order."""
    return dict(zip(sources, cycle((1.0, 2.0, 3.0))))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    doc_columns = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_columns, "sequence_id", "offset", "padded_length", "ids")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_label_list(labels_col: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")
