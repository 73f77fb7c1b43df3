"""MinHash signatures and near-duplicate detection with LSH banding.

A signature holds the minimum hash of a text's word shingles under each of many permutations. The fraction of matching
positions in two signatures estimates the Jaccard similarity of the texts. Texts that match on an entire band are
candidates, and their exact similarity is then computed from their shingles.

Candidate pairs are never materialized, since a text with thousands of variants would produce millions. The band join
only finds candidate groups (`family`). Each group is split into size-bounded cells and verified in tiles of one or two
cells, skipping candidates that are already connected.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotebars.llm.components import connected_components
from quotebars.llm.tables import Workspace, materialize
from quotebars.llm.text import ngram_hashes, apply_text_udf, word_hashes
from quotebars.operators.skew import join_lookup, split_hot_keys

CELL_BYTES = 4_000_000

# Fixed overhead added to each text's byte size, which bounds the number of texts in a cell.
_BYTES_PER_TEXT = 1_000
_SHINGLE_BATCH_SIZE = 2_048
_FILTER_SLOTS = 2**20


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme. With the defaults, the false negative rate at similarity 0.8 is 1 in 20,000.

    Text is lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words is a single shingle.
    Null and blank texts all produce the same single shingle, so they match only each other.
    """

    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    seed: int = 0

    def signature(self, text: Column | str) -> Column:
        """Compute the signature of each full text as a binary of big-endian 32-bit values."""
        return apply_text_udf(
            lambda value: self.minima(self.shingles(value)).astype(">u4").tobytes(),
            "binary",
            text,
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return a 64-bit hash of each shingle."""
        words = word_hashes(text.lower().encode().split() or [b""])
        return ngram_hashes(words, min(self.shingle_words, len(words)))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation x -> a * x + b modulo 2^32, where a is odd."""
        multipliers, offsets = self._permutations
        hashes = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def band_keys(self, shingles: np.ndarray) -> list[int]:
        """Return a signed 64-bit key for each band of the signature."""
        data = self.minima(shingles).tobytes()
        width = 4 * self.rows_per_band
        return [
            xxh3_64_intdigest(data[pos : pos + width], pos) - 2**63
            for pos in range(0, len(data), width)
        ]

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = word_hashes(
            [
                b"%d %d" % (self.seed, index)
                for index in range(self.bands * self.rows_per_band)
            ]
        )
        return (hashes >> 32).astype(np.uint32)[:, None] | 1, hashes.astype(np.uint32)[
            :, None
        ]


def estimate_jaccard(
    left_signature: Column | str, right_signature: Column | str
) -> Column:
    """Estimate Jaccard similarity as the fraction of matching positions in two signatures."""

    def match_fraction(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left, right = (
            np.frombuffer(b"".join(batch.to_pylist()), np.uint32)
            for batch in (left_batch, right_batch)
        )
        return pa.array((left == right).reshape(len(left_batch), -1).mean(axis=1))

    return F.arrow_udf(match_fraction, "double")(left_signature, right_signature)


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold: float = 0.8,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return `doc_id` and `class_id`, the minimum id in its cluster, for each row of `docs(doc_id, text)`.

    Clusters are connected components: two texts have an edge if they share a band and the Jaccard similarity of their
    shingles is at least `threshold`. Identical texts always share a cluster and are verified once. `class_id` is null
    only if every id in the cluster is null. Duplicate rows get identical results, and other columns are ignored.
    `cell_bytes` bounds task memory and does not affect the result.
    """
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("node", F.xxhash64("text"))
    band_keys = apply_text_udf(
        lambda text: minhash.band_keys(minhash.shingles(text)), "array<bigint>", "text"
    )
    weight = F.octet_length("text").cast("bigint") + _BYTES_PER_TEXT
    with Workspace(docs.sparkSession, "minhash") as workspace:
        doc_bands = workspace.land(
            texts.select(
                "doc_id", "node", weight.alias("weight"), band_keys.alias("bands")
            )
        )
        members = workspace.land(_find_candidate_groups(doc_bands))
        cells = workspace.land(_assign_cells(members, ["family"], cell_bytes))
        cell_texts = workspace.land(_join_cell_texts(cells, texts))
        clusters = _verify_clusters(
            cells, cell_texts, doc_bands, minhash, threshold, cell_bytes
        )
        labeled = join_lookup(
            doc_bands.select("doc_id", "node"), clusters, ["node"], "left"
        )
        labeled = labeled.select(
            "doc_id", F.coalesce("component", "node").alias("component")
        )
        min_ids = labeled.groupBy("component").agg(F.min("doc_id").alias("class_id"))
        return materialize(
            join_lookup(labeled, min_ids, ["component"]).select("doc_id", "class_id"),
            "minhash-classes",
        )


def _find_candidate_groups(doc_bands: DataFrame) -> DataFrame:
    """Return the distinct texts that share a band with another, with `family` as their component's minimum node.

    Each text is paired with the minimum node in each of its bands. This takes one shuffle by band, except for hot
    bands, whose minimum is aggregated and joined back so that their rows stay distributed across tasks.
    """
    hot, cold = split_hot_keys(
        doc_bands.select("node", F.explode("bands").alias("band")), ["band"]
    )
    paired = cold.withColumn(
        "a", F.min("node").over(Window.partitionBy("band"))
    ).unionByName(
        join_lookup(hot, hot.groupBy("band").agg(F.min("node").alias("a")), ["band"])
    )
    edges = paired.filter(F.col("a") < F.col("node"))
    labels = connected_components(
        edges.select("a", F.col("node").alias("b")).distinct()
    )
    groups = labels.select(
        F.explode(F.array("node", "component")).alias("node"),
        F.col("component").alias("family"),
    )
    return join_lookup(
        doc_bands.select("node", "weight"), groups.distinct(), ["node"]
    ).distinct()


def _join_cell_texts(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each member's text to its cell assignment, so grouping by cell needs no further join."""
    return _prefilter_members(cells, texts.select("node", "text")).join(
        cells.drop("weight"), "node"
    )


def _prefilter_members(members: DataFrame, df: DataFrame) -> DataFrame:
    """Deduplicate by node. If members are few, a fixed-size hash filter drops most non-members before the shuffle."""
    slot = F.pmod("node", _FILTER_SLOTS)
    slots = F.broadcast(members.select(slot.alias("slot")).distinct())
    return df.join(slots, slot == F.col("slot"), "left_semi").dropDuplicates(["node"])


def _verify_clusters(
    cells: DataFrame,
    texts: DataFrame,
    doc_bands: DataFrame,
    minhash: MinHash,
    threshold: float,
    cell_bytes: int,
) -> DataFrame:
    """Return the connected components of the edges that pass the exact Jaccard check.

    The first pass verifies each cell together with its group's root (minimum node). This resolves single-cell groups
    and most of a large group. Texts not connected to the root are then compared with the cells that share their bands.
    """

    def verify_tiles(tile_texts: DataFrame) -> DataFrame:
        def find_edges(tile: pa.Table) -> pa.Table:
            pairs = _spanning_links(tile["text"].to_pylist(), minhash, threshold)
            endpoints = tile["node"].to_numpy()[np.array(pairs, int).reshape(-1, 2)]
            return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

        return tile_texts.groupBy("tile").applyInArrow(find_edges, "a bigint, b bigint")

    is_split = F.col("n_cells") > 1
    cell_tile = F.col("cell").alias("tile")
    split_df = cells.filter(is_split)
    if split_df.isEmpty():
        return connected_components(
            verify_tiles(texts.select("node", cell_tile, "text"))
        )

    # Only the root of a multi-cell group is replicated. It is copied to every cell of the group, including its own.
    is_split_root = is_split & (F.col("node") == F.col("family"))
    root_tiles = split_df.select(F.col("family").alias("node"), cell_tile).distinct()
    root_texts = join_lookup(
        root_tiles, texts.filter(is_split_root).select("node", "text"), ["node"]
    )
    member_texts = texts.filter(~is_split_root).select("node", cell_tile, "text")
    clusters = connected_components(verify_tiles(member_texts.unionByName(root_texts)))

    is_resolved = F.coalesce("component", "node") == F.col("family")
    bands = _prefilter_members(split_df, doc_bands.select("node", "bands"))
    split_df = (
        split_df.drop("n_cells", "cell")
        .join(clusters, "node", "left")
        .withColumn("settled", is_resolved)
    )
    split_df = materialize(
        _assign_cells(split_df, ["family", "settled"], cell_bytes).join(bands, "node"),
        "minhash-cells",
    )
    node_bands = split_df.withColumn("band", F.explode("bands"))
    band_cells = node_bands.select(
        "band", F.col("cell").alias("host"), F.col("settled").alias("host_settled")
    ).distinct()
    cell_pairs = join_lookup(node_bands, band_cells, ["band"]).filter(
        ~(F.col("settled") & F.col("host_settled"))
    )
    tile = F.xxhash64(F.least("cell", "host"), F.greatest("cell", "host"))
    node_tiles = cell_pairs.select("node", tile.alias("tile")).distinct()
    extra_edges = verify_tiles(
        join_lookup(node_tiles, texts.select("node", "text"), ["node"])
    )
    return connected_components(extra_edges.union(clusters))


def _assign_cells(
    members: DataFrame, keys: Sequence[str], cell_bytes: int
) -> DataFrame:
    """Hash-partition each group of texts into `n_cells` cells of up to roughly `cell_bytes` each."""
    counts = members.groupBy(*keys).agg(
        F.ceil(F.sum("weight") / cell_bytes).alias("n_cells")
    )
    cell = F.xxhash64(*keys, F.pmod("node", "n_cells"))
    return join_lookup(members, counts, keys).withColumn("cell", cell)


def _spanning_links(
    texts: list[str], minhash: MinHash, threshold: float
) -> list[tuple[int, int]]:
    """Return a spanning forest, as index pairs, of the texts that share a band and meet `threshold`."""
    shingles = [np.unique(minhash.shingles(text)) for text in texts]
    sizes = np.array([len(text_shingles) for text_shingles in shingles])
    encoded = pa.array(np.concatenate(shingles)).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy().astype(int), np.cumsum(sizes)[:-1])
    in_current_text = np.zeros(len(encoded.dictionary), bool)
    components = np.arange(len(texts))
    buckets, edges = defaultdict(list), []
    for index, text_shingles in enumerate(shingles):
        candidates = set()
        for key in minhash.band_keys(text_shingles):
            candidates.update(buckets[key])
            buckets[key].append(index)
        in_current_text[codes[index]] = True
        pending = np.array(sorted(candidates), int)
        while len(pending := pending[components[pending] != index]):
            batch, pending = np.split(pending, [64])
            is_shared = in_current_text[
                np.concatenate([codes[other] for other in batch])
            ]
            intersection = np.add.reduceat(
                is_shared, np.cumsum(sizes[batch]) - sizes[batch], dtype=np.int32
            )
            for other in batch[
                intersection / (sizes[batch] + sizes[index] - intersection) >= threshold
            ]:
                if components[other] != index:
                    components[components == components[other]] = index
                    edges.append((other, index))
        in_current_text[codes[index]] = False
    return edges
