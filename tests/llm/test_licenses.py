"""Tests for license scanning against a naive reference search and on modified notices."""

import re

import pytest

from quotebars.llm.license_templates import TEMPLATES
from quotebars.llm.licenses import scan_licenses
from quotebars.llm.queries import license_report
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

LICENSE_KEYWORDS = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
BSD_NOTICE = next(
    text for label, text in TEMPLATES if label == "bsd" and len(text) > 100
).split()


def reference_search(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    starts = range(len(words))
    matches = [
        (i, label)
        for i in starts
        for label, name in LICENSE_KEYWORDS.items()
        if words[i : i + len(name)] == name
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_license_name_detection_matches_reference_search(spark, tmp_path):
    texts = [
        "mit license " * 300,
        "APACHE--license; the GNU General\nPublic_License",
        "submit license, mit licensed, mit éLicense, MİT license, mit license, general public",
        "general general public license license mit\x00license",
        "license",
    ]
    docs = documents(
        spark,
        EDGE_CASE_ROWS
        + [{"doc_id": 100 + n, "text": text} for n, text in enumerate(texts)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_rows(license_report(spark, str(tmp_path)))
    expected = [
        (doc_id, *reference_search(text))
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    ]
    assert_same_rows([row[:6] for row in report], expected)
    assert all(
        labels == base_labels and score == bool(base_labels)
        for *_, base_labels, labels, score in report
    )


def test_merges_adjacent_diagonals_into_one_verified_span(spark):
    n_words = len(BSD_NOTICE)
    notices = [
        BSD_NOTICE,
        [*BSD_NOTICE[:12], "kindly", "note", *BSD_NOTICE[12:25], *BSD_NOTICE[26:]],
        BSD_NOTICE + BSD_NOTICE,
        BSD_NOTICE[: n_words // 2],
        BSD_NOTICE[n_words // 2 :] + BSD_NOTICE[: n_words // 2],
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(1, 20)} {' '.join(words)} {generate_text(2, 20)}"
            for words in notices
        ],
    )
    actual = {
        doc_id: [
            (
                match["label"],
                match["first_word"],
                match["last_word"],
                match["similarity"],
            )
            for match in matches
        ]
        for doc_id, _, matches in collect_rows(scan_licenses(docs))
    }
    assert actual == {
        0: [("bsd", 20, 19 + n_words, 1.0)],
        1: [("bsd", 20, 20 + n_words, pytest.approx(1 - 3 / n_words))],
        2: [
            ("bsd", 20, 19 + n_words, 1.0),
            ("bsd", 20 + n_words, 19 + 2 * n_words, 1.0),
        ],
        3: [],
        4: [],
    }


def test_every_template_matches_its_own_text(spark):
    for index, _, matches in collect_rows(
        scan_licenses(documents(spark, [text for _, text in TEMPLATES]))
    ):
        assert [
            match["similarity"] for match in matches if match["template"] == index
        ] == [1.0]


def test_handles_edge_case_rows_empty_input_and_custom_templates(spark):
    scanned = collect_rows(
        scan_licenses(create_edge_case_documents(spark), [("own", "ONE")])
    )
    expected = [
        (row["doc_id"], len(re.findall(r"[^\0-/:-@\[-`{-\x7f]+", row["text"] or "")))
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in scanned], expected)
    assert [doc_id for doc_id, _, matches in scanned if matches] == [4]
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), [("own", "...")])
