"""Test Stupid Backoff scoring against SQL and pure-Python reference implementations."""

import math
import re
from collections import Counter

import duckdb
import pytest

from quotebars.llm.backoff import (
    BackoffModel,
    count_ngrams,
    score_corpus,
    score_documents,
)
from quotebars.llm.queries import backoff_scores
from quotebars.llm.sql import BACKOFF_SCORES_SQL
from quotebars.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, assert_same_table, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def words_of(text):
    return tuple(re.findall(r"[^\t-\r -/:-@\[-`{-~]+", (text or "").lower()))


def counts_of(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def reference_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return math.fsum(
        math.log(score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def test_scores_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_corpus_table(spark, data_dir, "documents").toArrow()
        )
        expected = connection.sql(BACKOFF_SCORES_SQL).to_arrow_table()
    assert_same_table(backoff_scores(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 4), (3, 2), (5, 100)])
def test_scores_match_reference_with_chunking_sharding_and_fan_out(
    spark, order, fan_out
):
    texts = [
        generate_text(seed % 37, seed * 5 % 90, vocabulary=12) for seed in range(40)
    ] + ["rare words " * 30, None, "a"]
    model = BackoffModel(order, chunk_words=150, shard_ngrams=250, fan_out=fan_out)
    scores = score_corpus(documents(spark, texts), model)
    leave_one_out_counts = [
        counts_of(texts[:i] + texts[i + 1 :], order) for i in range(len(texts))
    ]
    expected = [
        (i, reference_score(text, leave_one_out_counts[i], order))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(collect_rows(scores, "doc_id", "log_score"), expected)


def test_scores_documents_against_separate_corpus(spark):
    corpus = [generate_text(seed, 80, vocabulary=15) for seed in range(10)]
    texts = [corpus[0], generate_text(77, 2_000, vocabulary=30), ""]
    counts = count_ngrams(
        documents(spark, corpus),
        BackoffModel(chunk_words=200, shard_ngrams=300, fan_out=2),
    )
    expected = [
        (i, reference_score(text, counts_of(corpus, 3), 3))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_rows(
            score_documents(documents(spark, texts), counts), "doc_id", "log_score"
        ),
        expected,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [row["text"] for row in EDGE_CASE_ROWS]
    scores = [
        reference_score(text, counts_of(texts[:i] + texts[i + 1 :], 3), 3)
        for i, text in enumerate(texts)
    ]
    expected = [
        (row["doc_id"], score)
        for row, score in zip(EDGE_CASE_ROWS, scores, strict=True)
    ]
    assert_same_rows(
        collect_rows(
            score_corpus(create_edge_case_documents(spark)), "doc_id", "log_score"
        ),
        expected,
    )
    assert collect_rows(score_corpus(documents(spark, [None]))) == [
        (0, 0, 0, 0, 0.0, None)
    ]
    assert score_corpus(documents(spark, [])).count() == 0
