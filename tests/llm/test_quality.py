"""Tests for quality rules against the reference SQL and on synthetic per-host documents."""

import duckdb

from quotebars.llm.quality import assess_quality, clean_documents
from quotebars.llm.queries import quality_report
from quotebars.llm.sql import QUALITY_REPORT_SQL
from quotebars.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, assert_same_table, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def test_quality_report_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_corpus_table(spark, data_dir, "documents").toArrow()
        )
        expected = connection.sql(QUALITY_REPORT_SQL).to_arrow_table()
    assert_same_table(quality_report(spark, data_dir).toArrow(), expected)


def test_computes_per_document_quality_metrics(spark):
    texts = [
        "a b c d e x a b c d e y",
        "é😀 <#>\n \né😀 <#>\n \né😀 <#> ",
        "z " * 6,
        "z " * 5,
        None,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert sorted(collect_rows(assess_quality(documents(spark, texts)), *columns)) == [
        (0, 12, 12, 0, 0, 10, True),
        (1, 6, 15, 9, 1, 0, True),
        (2, 6, 6, 0, 0, 6, True),
        (3, 5, 5, 0, 0, 0, True),
        (4, 0, 0, 0, 0, 0, True),
    ]


def test_removes_per_host_boilerplate_and_drops_documents_left_too_short(spark):
    banner = generate_text(99, 40)
    bodies = [generate_text(seed, 30) for seed in range(5)]
    rows = [
        f"{banner} 2021\n{bodies[0]}\n\nend",
        f"{bodies[1]}\n {banner.upper()}  1999\r",
        f"{banner} 2024\n{bodies[2]}",
        f"{banner} 2024\n{generate_text(7, 12)}",
        {"text": f"{banner} 2024\n{bodies[3]}", "source": "elsewhere"},
        *[bodies[4]] * 6,
    ]
    expected_texts = {
        0: f"{bodies[0]}\n\nend",
        1: bodies[1],
        2: bodies[2],
        4: rows[4]["text"],
    }
    expected_texts |= dict.fromkeys(range(5, 11), bodies[4])
    cleaned_rows = collect_rows(
        clean_documents(documents(spark, rows)), "doc_id", "text", "n_chars"
    )
    assert_same_rows(
        cleaned_rows,
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    assert assess_quality(docs).count() == len(EDGE_CASE_ROWS)
    cleaned_df = clean_documents(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(row["doc_id"], row["text"], "extra") for row in EDGE_CASE_ROWS[5:12]]
    assert_same_rows(collect_rows(cleaned_df, "doc_id", "text", "kept"), expected)
    assert clean_documents(documents(spark, [])).count() == 0
