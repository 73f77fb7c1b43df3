"""End-to-end pipeline tests on a synthetic corpus seeded with one test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from quotebars.llm.tables import CORPUS_TABLES, materialize
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import documents, create_edge_case_documents, generate_text


def write_corpus(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, CORPUS_TABLES["labels"], []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def planted(spark):
    texts = [
        f"{generate_text(100 + n, 60)}\nSubscribe to our letter" for n in range(30)
    ]
    texts += [
        "spam " * 50,
        f"{generate_text(200, 30)} stupid worthless idiot",
        texts[0].upper(),
    ]
    rows = [
        {"doc_id": 100 + n, "text": text, "source": "xxy"[n % 3]}
        for n, text in enumerate(texts)
    ]
    return (
        create_edge_case_documents(spark)
        .unionByName(documents(spark, rows), allowMissingColumns=True)
        .coalesce(2)
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, planted):
    data_dir = write_corpus(spark, tmp_path, planted)
    results = [planted]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == planted.dtypes for result in results[:-1])
    results[-1] = results[-1].filter("start = 0")
    raw, cleaned, non_toxic, deduplicated, mixed, packed = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )
    assert set(raw - cleaned) == {1, 2, 3, 4, 5, 130, 2**63 - 1}
    assert not any("letter" in text for (text,) in collect_rows(results[1], "text"))
    assert cleaned - non_toxic == {131: 1}
    assert non_toxic - deduplicated == {132: 1, 7: 1, None: 1}
    assert (
        mixed.keys() <= deduplicated.keys()
        and max(mixed[doc_id] for doc_id in range(100, 130)) == 3
    )
    assert packed == mixed


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []))
        ).count()
        == 0
    )
