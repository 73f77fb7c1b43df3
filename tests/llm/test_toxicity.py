"""Tests for the toxicity classifier on holdout labels. The insults are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from quotebars.llm.queries import toxicity_scores
from quotebars.llm.tables import read_corpus_table
from quotebars.llm.toxicity import THRESHOLD, ToxicityTrainingConfig, fit_toxicity
from quotebars.llm.toxicity_features import FEATURES, dense_features
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def labels(spark, pairs):
    return make_df(
        spark,
        "doc_id bigint, toxic int",
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs],
    )


def test_holdout_f1_and_brier_scores_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_rows(scored_df.filter("held_out"), "score", "predicted", "toxic")
    true_positives = sum(predicted * toxic for _, predicted, toxic in rows)
    assert (
        2 * true_positives / sum(predicted + toxic for _, predicted, toxic in rows)
        > 0.9
    )
    assert sum((score - toxic) ** 2 for score, _, toxic in rows) / len(rows) < 0.02


def test_computes_per_document_features(spark):
    texts = ["YOU are an 1d10t! ok", "so zorgle zorgles s.c.u.m", "you", None, " "]
    features_df = (
        documents(spark, texts)
        .coalesce(1)
        .select(dense_features("text", {"zorgle": 9.0, "zorg-": 30.0}))
    )
    known_insult, learned_insult, second_person, *empty = (
        {name: value for name, value in zip(FEATURES, values, strict=True) if value}
        for (values,) in collect_rows(features_df)
    )
    rate_features = (
        "insult_density",
        "abuse_density",
        "second_person_density",
        *(name for name in FEATURES if "rate" in name),
    )
    count_features = (
        "abuse_count",
        "abuse_in_worst_passage",
        "second_person_proximity",
    )
    assert known_insult == dict.fromkeys(rate_features, 0.2) | dict.fromkeys(
        count_features, 1
    )
    assert (
        learned_insult["firm_word_density"],
        learned_insult["strong_stem_density"],
        learned_insult["abuse_count"],
    ) == (0.25, 0.5, 3)
    assert "second_person_proximity" not in learned_insult and second_person == {
        "second_person_density": 1
    }
    assert empty == [{}, {}]


def test_learns_lexicon_from_labels_and_scores_edge_case_rows(spark):
    texts = [
        f"{generate_text(n, 40)} "
        + f"zorgle{'abc'[n % 3]} " * (2 + n % 2) * (n % 5 == 0)
        for n in range(200)
    ]
    label_pairs = [(n, int(n % 5 == 0)) for n in range(201)] + [
        (1, None),
        (None, 1),
        (5, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, [*texts, None]),
        labels(spark, label_pairs),
        ToxicityTrainingConfig(trees=3),
    )
    assert "zorg-" in model.lexicon
    unseen_docs = documents(
        spark,
        [generate_text(900, 40), f"{generate_text(901, 40)} Zorglez, z0rglea zorgleb!"],
    )
    assert collect_rows(model.drop_toxic(unseen_docs), "doc_id") == [(0,)]
    docs = create_edge_case_documents(spark)
    assert model.score(docs).filter(F.col("score").between(0, 1)).count() == len(
        EDGE_CASE_ROWS
    )
    assert model.drop_toxic(docs).dtypes == docs.dtypes
    assert set(collect_rows(model.drop_toxic(docs), "score", "features")) == {
        ("extra", "extra")
    }
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0), (2, 0)]])
def test_falls_back_to_known_insults_when_a_label_class_is_missing(spark, marks):
    docs = documents(
        spark, [generate_text(1, 50), f"{generate_text(2, 50)} stupid idiot", None]
    )
    scores = dict(collect_rows(fit_toxicity(docs, labels(spark, marks)).score(docs)))
    assert scores[0] == scores[2] == 0 and THRESHOLD < scores[1] <= 1
