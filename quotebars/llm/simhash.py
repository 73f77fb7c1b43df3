"""Near-duplicate removal by SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ in at most d // 2 bits of their low half or (d - 1) // 2 bits of
their high half (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each half
is therefore indexed separately, each fingerprint probes the small Hamming ball around its own half, and candidates
are verified on all 64 bits. Oversized buckets are recursively re-indexed on their free bits instead of being scanned.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from quotebars.functions.arrays import array_literal
from quotebars.llm.components import connected_components
from quotebars.llm.tables import document_key, materialize
from quotebars.llm.text import apply_text_udf
from quotebars.operators.skew import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_LIMIT = 256

# A bucket holds the fingerprints that match `key` outside a range of free bits starting at bit `open_from`.
_BUCKET_KEY = ["open_from", "key"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half of the text's shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` words forms
    a single shingle. A null text, or one without words, has fingerprint 0.
    """

    def compute_fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[i:] for i in range(min(shingle_words, len(words)))),
                strict=False
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts = bits.sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return apply_text_udf(compute_fingerprint, "bigint", text)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row of `docs(doc_id, text)`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the minimum
    id in the connected component. It is null only if every id in the component is null. Texts without words are linked
    like any others. Duplicate rows get identical results and all count toward the size. Other columns are ignored.
    """
    grouped = _assign_components(docs, shingle_words, max_distance).withColumn(
        "component_id", F.col("first.doc_id")
    )
    return grouped.select(
        "document.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum id from each `simhash_groups` component, preserving all columns of `docs`."""
    canonical = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("document") == F.col("first")
    )
    # A single flat join key lets the join reuse the deduplication shuffle.
    key = F.concat_ws(" ", "document.doc_id", "document.content").alias("key")
    deduped = (
        docs.select(document_key("text"), F.struct("*").alias("row"))
        .select(key, "row")
        .dropDuplicates(["key"])
    )
    return deduped.join(canonical.select(key), "key", "left_semi").select("row.*")


def hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return all pairs `a, b` of distinct `fingerprint` values within `max_distance` bits. Pairs may be repeated.

    Each probe is compared with at most `bucket_limit` fingerprints. The limit does not affect which pairs are found.
    """
    if bucket_limit < 2 or max_distance < 0:
        raise ValueError(
            "a bucket must hold two fingerprints, and a distance cannot be negative"
        )
    entries = fingerprints.select(
        F.col("fingerprint").alias("b"), F.lit(0).alias("open_from")
    )
    probes = entries.select(
        F.col("b").alias("a"), F.col("b").alias("sought"), "open_from"
    )
    candidate_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _index_halves(entries, width)
        probes = _look_up_halves(probes, width, max_distance)
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > bucket_limit).drop("count"),
            "crowded-buckets",
        )
        # Force a sort-merge join: Spark's size estimates ignore the probe fan-out, so it might broadcast the probes.
        hinted_probes = probes.hint("merge")
        if oversized.isEmpty():
            candidate_dfs.append(hinted_probes.join(entries, _BUCKET_KEY))
            break
        candidate_dfs.append(
            join_lookup(
                hinted_probes,
                entries.join(oversized, _BUCKET_KEY, "left_anti"),
                _BUCKET_KEY,
            )
        )
        entries = materialize(
            entries.join(oversized, _BUCKET_KEY, "left_semi"), "crowded-entries"
        )
        probes = materialize(
            probes.join(oversized, _BUCKET_KEY, "left_semi"), "crowded-lookups"
        )
    pairs = reduce(DataFrame.union, [df.select("a", "b") for df in candidate_dfs])
    return pairs.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` and `fingerprint`, with its component's canonical document (`first`) and size."""
    fingerprints = docs.select(
        document_key("text"), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "simhashes")
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document")
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("rank"), F.count("*").alias("rows")
    )
    nodes = materialize(nodes, "distinct-simhashes")
    assignments = connected_components(
        hamming_links(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = nodes.join(assignments, "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    components = members.groupBy("component").agg(
        F.min("rank")["document"].alias("first"), F.sum("rows").alias("component_size")
    )
    members = join_lookup(
        members.select("fingerprint", "component"), components, ["component"]
    )
    return join_lookup(fingerprints, members, ["fingerprint"])


def _index_halves(entries: DataFrame, width: int) -> DataFrame:
    """Assign each entry to two buckets, one for each half of its `2 * width` free bits."""
    halves = entries.select(
        "b", "open_from", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
    )
    return halves.select("b", *_bucket_key(F.col("b"), width))


def _look_up_halves(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe to the buckets in the Hamming ball around each half, within the remaining distance budget."""
    masks = [
        {
            "half": half,
            "flips": sum(1 << bit for bit in bits),
            "lowest": min(bits, default=0),
            "needs": 2 * dist + half,
        }
        for half in (0, 1)
        for dist in range((max_distance - half) // 2 + 1)
        for bits in combinations(range(width), dist)
    ]
    mask_array = array_literal(
        masks, StructType.fromDDL("half int, flips bigint, lowest int, needs int")
    )
    distance_used = F.bit_count(F.col("a").bitwiseXOR(F.col("sought")))
    half_offset = F.col("open_from") + F.col("half") * width
    # Pairs are symmetric, so only the fingerprint with the first differing bit set needs to probe for the other.
    should_probe = (
        (distance_used > 0)
        | (F.col("flips") == 0)
        | (F.getbit("a", half_offset + F.col("lowest")) == 1)
    )
    probe_value = F.col("sought").bitwiseXOR(
        F.call_function("shiftleft", F.col("flips"), half_offset)
    )
    return (
        probes.select("a", "sought", "open_from", F.inline(mask_array))
        .filter((F.col("needs") <= max_distance - distance_used) & should_probe)
        .select("a", probe_value.alias("sought"), *_bucket_key(probe_value, width))
    )


def _bucket_key(value: Column, width: int) -> list[Column]:
    """Return the bucket key columns for `value`, fixing the half selected by `half` and masking out the other."""
    free_offset = F.col("open_from") + (1 - F.col("half")) * width
    free_mask = F.call_function(
        "shiftleft", F.lit(2**width - 1).cast("bigint"), free_offset
    )
    return [
        free_offset.alias("open_from"),
        value.bitwiseAND(F.bitwise_not(free_mask)).alias("key"),
    ]
