"""Tests that operators with shuffles return the same rows when an executor's shuffle output is lost mid-query."""

import time
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from quotebars.llm.minhash import cluster_near_duplicates
from quotebars.llm.queries import backoff_scores, license_report
from quotebars.llm.tables import read_corpus_table
from tests.compare import assert_same_table

# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_LOSSES = 3


def packed_corpus(spark, data_dir):
    return (
        corpus_pipeline.run(spark, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )


def minhash_classes(spark, data_dir):
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def simulate_executor_loss(spark):
    """Unregister the executor's shuffle output as if it had died. A local session has only one executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query", [packed_corpus, minhash_classes, backoff_scores, license_report]
)
def test_shuffle_output_loss_does_not_change_results(spark, data_root, query):
    data_dir = f"{data_root}/sf0.001"
    start_time = time.monotonic()
    result_df = query(spark, data_dir)
    expected = result_df.toArrow()
    failure_interval = (time.monotonic() - start_time) / (2 * NUM_EXECUTOR_LOSSES)
    assert len(expected) > 0

    simulate_executor_loss(spark)
    assert_same_table(result_df.toArrow(), expected)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(spark, data_dir).toArrow())
        for _ in range(NUM_EXECUTOR_LOSSES):
            wait([future], failure_interval)
            simulate_executor_loss(spark)
    assert_same_table(future.result(), expected)
