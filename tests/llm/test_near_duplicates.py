"""Tests for connected components, SimHash and MinHash against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from quotebars.llm.components import connected_components
from quotebars.llm.minhash import MinHash, estimate_jaccard, cluster_near_duplicates
from quotebars.llm.queries import simhash_components
from quotebars.llm.simhash import drop_simhash_duplicates, hamming_links
from quotebars.operators.skew import HOT_KEY_ROWS
from quotebars.session import configured
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
)
from tests.stages import shuffled_columns

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def get_min_component_ids(doc_ids, values, is_similar):
    indices = range(len(values))
    components = find_connected_components(
        indices,
        [
            (i, j)
            for i, j in combinations(indices, 2)
            if is_similar(values[i], values[j])
        ],
    )
    return [
        min({doc_ids[j] for j in components[i]} - {None}, default=None) for i in indices
    ]


def build_shingles(words, length):
    return [
        b" ".join(words[i : i + length]) for i in range(max(len(words) - length, 0) + 1)
    ]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64(shingle, seed=42).intdigest()
        for shingle in build_shingles(words, 3)
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def build_shingle_set(text):
    return set(build_shingles((text or "").lower().encode().split(), 5))


def jaccard(left, right):
    return len(left & right) / len(left | right)


def generate_near_duplicates(n_words, edit_limit):
    """Generate variants of three texts with varying edit counts, plus texts that only share a passage."""
    originals = [generate_text(seed, n_words) for seed in range(3)]
    texts = [
        replace_random_words(text, seed % edit_limit, seed)
        for text in originals
        for seed in range(25)
    ]
    texts += [
        f"{generate_text(50, n_words // 2)} {generate_text(seed, n_words // 3)}"
        for seed in range(60, 70)
    ]
    return [{"doc_id": 100 + i, "text": text} for i, text in enumerate(texts)]


@pytest.mark.parametrize("links_per_task", [12, 10_000])
def test_connected_components_of_path_star_and_isolated_pairs(spark, links_per_task):
    path = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *pairwise(path),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    ).repartition(8)
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_rows(connected_components(edges_df, links_per_task)), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 256), (2, 256), (2, 5), (3, 40)]
)
def test_multi_index_hashing_matches_brute_force(spark, max_distance, bucket_limit):
    rng = random.Random(max_distance)
    bits = [0, 1, 5, 9, 17, 31, 32, 33, 34, 40, 50, 62, 63]
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, n % 5))
        for centre in centres
        for n in range(200)
    }
    df = make_df(
        spark,
        "fingerprint bigint",
        [{"fingerprint": value - (value >> 63 << 64)} for value in values],
    )
    actual = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in collect_rows(hamming_links(df, max_distance, bucket_limit))
    }
    assert actual == {
        frozenset((a, b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_simhash_components_match_brute_force(spark, tmp_path):
    rows = EDGE_CASE_ROWS + generate_near_duplicates(400, 4)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    doc_ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    component_ids = get_min_component_ids(
        doc_ids, fingerprints, lambda left, right: (left ^ right).bit_count() <= 2
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    actual = collect_rows(
        simhash_components(spark, str(tmp_path)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert_same_rows(
        actual,
        list(
            zip(
                doc_ids,
                (f"{value:016x}" for value in fingerprints),
                component_ids,
                strict=True,
            )
        ),
    )


def test_simhash_deduplication_keeps_one_row_per_component(spark):
    docs = create_edge_case_documents(spark)
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (EDGE_CASE_ROWS[i]["doc_id"], EDGE_CASE_ROWS[i]["text"], "extra")
        for i in (0, 3, 4, 5, 7, 8, 10, 11, 12)
    ]
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text", "fingerprint"), expected
    )
    assert drop_simhash_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("cell_bytes", [12_000, 4_000_000])
def test_minhash_clusters_match_brute_force(spark, cell_bytes):
    rows = EDGE_CASE_ROWS + generate_near_duplicates(200, 7)
    docs = create_edge_case_documents(spark).unionByName(
        documents(spark, rows[len(EDGE_CASE_ROWS) :]), allowMissingColumns=True
    )
    doc_ids = [row["doc_id"] for row in rows]
    shingles = [build_shingle_set(row["text"]) for row in rows]
    cluster_ids = get_min_component_ids(
        doc_ids, shingles, lambda left, right: jaccard(left, right) >= 0.8
    )
    actual = collect_rows(
        cluster_near_duplicates(docs.coalesce(3), cell_bytes=cell_bytes)
    )
    assert_same_rows(actual, list(zip(doc_ids, cluster_ids, strict=True)))


def test_band_keys_are_shuffled_once(spark):
    with configured(spark, NO_BROADCASTS), shuffled_columns() as shuffles:
        cluster_near_duplicates(documents(spark, generate_near_duplicates(200, 7)))
    assert [columns for columns in shuffles if columns & {"band", "bands"}] == [
        {"node", "band"}
    ]


def test_candidate_texts_are_shuffled_once_for_deduplication_and_once_for_comparison(
    spark,
):
    with configured(spark, NO_BROADCASTS), shuffled_columns() as shuffles:
        cluster_near_duplicates(documents(spark, generate_near_duplicates(200, 7)))
    assert sum(bool(columns & {"first", "text"}) for columns in shuffles) == 2


def test_skewed_band_keys_do_not_change_clusters(spark):
    rows = EDGE_CASE_ROWS + generate_near_duplicates(200, 7)
    doc_ids = [row["doc_id"] for row in rows]
    shingles = [build_shingle_set(row["text"]) for row in rows]
    cluster_ids = get_min_component_ids(
        doc_ids, shingles, lambda left, right: jaccard(left, right) >= 0.8
    )
    null_text_index = 0
    variant_index = len(EDGE_CASE_ROWS) + 1
    indices = [*range(len(rows)), *[null_text_index, variant_index] * 3 * HOT_KEY_ROWS]
    actual = collect_rows(
        cluster_near_duplicates(documents(spark, [rows[i] for i in indices]))
    )
    assert_same_rows(actual, [(doc_ids[i], cluster_ids[i]) for i in indices])


def test_empty_input_produces_no_minhash_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_signatures_estimate_full_text_jaccard_similarity(spark):
    text = generate_text(1, 5_000)
    pairs = [
        (text, replace_random_words(text, n_edits, 1))
        for n_edits in (0, 50, 200, 600, 5_000)
    ]
    pairs += [
        (text, text[: len(text) // 2]),
        (None, " "),
        ("a b", "A  B"),
        ("a b", "b a"),
    ]
    pairs_df = make_df(
        spark,
        "one string, other string",
        [{"one": left, "other": right} for left, right in pairs],
    )
    signatures = [MinHash().signature(F.col(name)) for name in pairs_df.columns]
    for left, right, estimate in collect_rows(
        pairs_df.select("*", estimate_jaccard(*signatures))
    ):
        exact = jaccard(build_shingle_set(left), build_shingle_set(right))
        assert abs(estimate - exact) <= 3.5 * (exact * (1 - exact) / 125) ** 0.5
