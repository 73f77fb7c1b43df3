"""Tests for source mixing: targets, exact quotas, the distribution of per-shard counts, and determinism."""

from collections import Counter, defaultdict
from statistics import variance

import pytest

from quotebars.llm.mixing import MixConfig, capped_targets, plan_mix, split_quotas
from quotebars.llm.queries import cyclic_weights, source_mix
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def generate_corpus(counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        {"text": generate_text(seed, 3 + seed * 7 % 50), "source": source}
        for seed, source in enumerate(sources)
    ]


def test_redistributes_excess_until_targets_are_within_caps():
    assert capped_targets(100, [1, 1, 2], [90, 90, 90]).tolist() == [25, 25, 50]
    assert capped_targets(100, [1, 1, 2, 0], [90, 30, 10, 50]).tolist() == [
        60,
        30,
        10,
        0,
    ]
    assert capped_targets(100, [1, 2], [10, 20]).tolist() == [10, 20]
    with pytest.raises(ValueError, match="weights"):
        capped_targets(1, [-1], [1])


def test_split_quotas_assigns_each_draw_once_with_hypergeometric_counts(spark):
    quotas, n_shards = [9_000, 3_000, 7], 600
    quotas_df = make_df(
        spark,
        "source_id bigint, quota bigint",
        [{"source_id": n, "quota": q} for n, q in enumerate(quotas)],
    )
    counts = defaultdict(Counter)
    draws = defaultdict(list)
    for shard, source_id, first_draw, quota in collect_rows(
        split_quotas(quotas_df, n_shards, seed=3)
    ):
        counts[shard][source_id] = quota
        draws[source_id] += range(first_draw, first_draw + quota)
    assert [sorted(draws[source_id]) for source_id in range(3)] == [
        list(range(quota)) for quota in quotas
    ]
    assert {counts[shard].total() for shard in range(n_shards)} == {20, 21}
    assert variance(counts[shard][1] for shard in range(n_shards)) == pytest.approx(
        20 * 0.25 * 0.75, rel=0.2
    )


def test_sampled_source_sizes_are_close_to_targets(spark, tmp_path):
    rows = generate_corpus({"b": 500, "B": 100, "é": 10, None: 300})
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = Counter()
    sampled_words = Counter()
    copies = defaultdict(set)
    targets = {}
    for row in source_mix(spark, str(tmp_path)).collect():
        source = rows[row.doc_id]["source"]
        assert row.size == len(rows[row.doc_id]["text"].split())
        sizes[source] += row.size
        sampled_words[source] += row.taken
        copies[source].add(row.taken / row.size)
        targets[source] = (row.source_size, row.target)
    words_per_weight = (sizes.total() - 3 * sizes["é"]) / 4
    expected = {
        "B": words_per_weight,
        "b": 2 * words_per_weight,
        "é": 3 * sizes["é"],
        None: words_per_weight,
    }
    assert targets == {
        source: (sizes[source], pytest.approx(target))
        for source, target in expected.items()
    }
    assert all(
        abs(sampled_words[source] - target) <= 5 for source, target in expected.items()
    )
    assert copies == {"B": {2, 3}, "b": {0, 1}, "é": {3}, None: {0, 1}}


def test_mix_is_shuffled_within_shards_and_independent_of_partitioning(spark):
    docs = documents(spark, generate_corpus({"a": 300, "b": 100, "c": 20}))
    config = MixConfig(shard_words=3_000, block_docs=4)
    mix, repartitioned_mix = (
        plan_mix(docs.repartition(n_partitions), {"a": 1, "b": 1}, config)
        for n_partitions in (1, 7)
    )
    doc_ids = [doc_id for (doc_id,) in collect_rows(mix.documents(), "doc_id")]
    assert (
        doc_ids
        == [
            doc_id
            for (doc_id,) in collect_rows(repartitioned_mix.documents(), "doc_id")
        ]
        and max(doc_ids) < 400
    )
    placements = collect_rows(mix.placements(), "doc_id", "shards")
    for shard in range(mix.n_shards):
        assigned_ids = sorted(
            doc_id
            for doc_id, shards in placements
            for doc_shard in shards
            if doc_shard == shard
        )
        output_ids = doc_ids[: len(assigned_ids)]
        doc_ids = doc_ids[len(assigned_ids) :]
        assert sorted(output_ids) == assigned_ids != output_ids
        assert (
            0.2 < sum(doc_id < 300 for doc_id in assigned_ids) / len(assigned_ids) < 0.8
        )
    assert mix.n_shards == 4 and not doc_ids


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    mix = plan_mix(docs, cyclic_weights)
    placements = collect_rows(mix.placements(), "size", "shards")
    assert sorted(size for size, _ in placements) == sorted(
        len((row["text"] or "").encode().split()) for row in EDGE_CASE_ROWS
    )
    assert mix.documents().dtypes == docs.dtypes
    assert collect_rows(mix.documents(), "shard") == [("extra",)] * sum(
        len(shards) for _, shards in placements
    )
    assert plan_mix(documents(spark, []), cyclic_weights).documents().count() == 0
    assert collect_rows(
        plan_mix(documents(spark, [None]), cyclic_weights).placements()
    ) == [(0, "a", 0, 0, 0.0, [])]
