"""Approximate nearest-neighbour search for each symbol's peers, using an inverted file (IVF) index.

The component shared by all profiles does not help distinguish neighbours, so profiles are mean-centred before being
assigned to cells around k-means centroids. Each query probes the cells whose mean profiles are most similar to it.
The probe depth is calibrated by running an exact search on a sample and measuring how many cells are needed to reach
the target recall. A market with sector structure needs only a few. If symbols differ only by noise, about a third of
the cells are probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotebars.functions.arrays import array_literal
from quotebars.schemas import DOUBLE, INT, STRING, build_schema
from quotebars.session import checkpoint, register_pickle_by_value
from quotebars.sources.tables import empty_dataframe

register_pickle_by_value(__name__)

_SCORES_PER_BATCH = 4_000_000
_CENTROID_ITERATIONS = 5
_MATCH = build_schema(symbol=STRING, peer=STRING, similarity=DOUBLE, cell=INT)


@dataclass(frozen=True)
class PeerIndexConfig:
    """Target recall and sizing parameters for the peer index.

    Recall is measured on a sample of `trial_symbols` symbols. Each cell holds about `cell_symbols` symbols, or more
    if the broadcast cell means would otherwise exceed `max_broadcast_values` values. Each task compares at most about
    `tile` by `tile` profiles at a time, regardless of cell size.
    """

    recall: float = 0.93
    trial_symbols: int = 400
    cell_symbols: int = 16
    max_broadcast_values: int = 8_000_000
    tile: int = 2_000


@dataclass(frozen=True)
class PeerSearchResult:
    """The `matches` returned by `find_nearest_peers` and the number of exact dot `products` needed to find them."""

    matches: DataFrame
    products: int


def find_nearest_peers(
    profiles: DataFrame, k: int = 5, index: PeerIndexConfig = PeerIndexConfig()
) -> DataFrame:
    """Return each symbol's approximate top `k` peers by `rank`, with the exact dot product of their profiles."""
    return search_peers(profiles, k, index).matches


def search_peers(
    profiles: DataFrame, k: int = 5, index: PeerIndexConfig = PeerIndexConfig()
) -> PeerSearchResult:
    """Index all profiles, estimate the probe depth, and build the search plan."""
    spark = profiles.sparkSession
    profiles = profiles.select("symbol", "profile")
    n_profiles, n_dims = profiles.agg(F.count("*"), F.max(F.size("profile"))).first()
    if n_profiles < 2:
        return PeerSearchResult(
            _rank_top_peers(empty_dataframe(spark, _MATCH), k).drop("cell"), 0
        )

    n_cells = max(
        2, min(n_profiles // index.cell_symbols, index.max_broadcast_values // n_dims)
    )
    members = checkpoint(_assign_cells(profiles, n_cells, k))
    sizes, means = _cell_means(members, "profile", np.zeros((n_cells, n_dims)))

    candidates = profiles.filter(
        F.pmod(F.xxhash64("symbol"), n_profiles) < 2 * index.trial_symbols + 20
    )
    sample = (
        candidates.orderBy(F.hash("symbol"), "symbol")
        .limit(index.trial_symbols)
        .toArrow()
    )
    depth = _estimate_probe_depth(sample, members, means, k, index.recall)
    queries = checkpoint(
        _with_probe_cells(
            profiles, spark.sparkContext.broadcast(means), depth, sizes, k + 1
        )
    )

    # Group cells into blocks so that each profile is shuffled once per block instead of once per cell.
    blocks = (np.cumsum(sizes) - sizes) // index.tile
    block_by_cell, size_by_cell = (
        array_literal(values.tolist(), INT) for values in (blocks, sizes)
    )
    members = members.withColumn("block", F.get(block_by_cell, "cell"))
    probed_blocks = F.array_distinct(
        F.transform("cells", lambda cell: F.get(block_by_cell, cell))
    )
    queries = queries.withColumn("block", F.explode(probed_blocks))
    queries = queries.withColumn(
        "cells",
        F.filter("cells", lambda cell: F.get(block_by_cell, cell) == F.col("block")),
    )

    n_comparisons = F.aggregate(
        "cells", F.lit(0), lambda acc, cell: acc + F.get(size_by_cell, cell)
    )
    block_stats = (
        queries.groupBy("block")
        .agg(F.count("*").alias("visitors"), F.sum(n_comparisons).alias("products"))
        .toArrow()
    )
    member_counts = np.bincount(blocks, sizes)
    query_counts = np.bincount(
        block_stats["block"].to_numpy(),
        block_stats["visitors"].to_numpy(),
        len(member_counts),
    )
    tiles = _replicate_to_tiles(
        members, "member", member_counts, "visitor", query_counts, index.tile
    ).unionByName(
        _replicate_to_tiles(
            queries, "visitor", query_counts, "member", member_counts, index.tile
        ),
        allowMissingColumns=True,
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_member = pc.field("role") == "member"
        tile_queries = tile.filter(~is_member)
        tile_members = tile.filter(is_member).sort_by("symbol")
        return _top_matches(
            tile_queries,
            tile_members,
            _products_within_cells(tile_queries, tile_members, n_dims),
            k,
        )

    matches = tiles.groupBy("block", "member_piece", "visitor_piece").applyInArrow(
        search_tile, _MATCH
    )
    return PeerSearchResult(
        _rank_top_peers(matches, k).drop("cell"),
        pc.sum(block_stats["products"]).as_py(),
    )


def _assign_cells(profiles: DataFrame, n_cells: int, k: int) -> DataFrame:
    """Assign a `cell` to each profile eligible to be a peer. Centroids are trained on all eligible profiles."""
    # Ties are broken by symbol, so only the first k + 1 of any identical profiles can be selected as peers.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile").orderBy("symbol")
    )
    eligible = profiles.withColumn("place", duplicate_rank).filter(
        F.col("place") <= k + 1
    )
    eligible = checkpoint(eligible.drop("place"))
    vectors = eligible.select(array_to_vector("profile").alias("features"))
    global_mean = vectors.agg(Summarizer.mean(F.col("features"))).first()[0].toArray()
    # Use MLlib only for initialisation: each of its iterations can send all pairwise centroid distances to the driver.
    initial_centroids = (
        KMeans(k=n_cells, maxIter=0, initMode="random", seed=0)
        .fit(vectors)
        .clusterCenters()
    )
    broadcast = profiles.sparkSession.sparkContext.broadcast
    centroids = _residual_directions(np.array(initial_centroids), global_mean)
    for _ in range(_CENTROID_ITERATIONS):
        centroids_bc = broadcast(centroids)
        _, centroids = _cell_means(
            _with_nearest_centroid(eligible, global_mean, centroids_bc),
            "direction",
            centroids,
        )
        centroids_bc.destroy()
    return _with_nearest_centroid(eligible, global_mean, broadcast(centroids)).drop(
        "direction"
    )


def _with_nearest_centroid(
    profiles: DataFrame, global_mean: np.ndarray, centroids: Broadcast
) -> DataFrame:
    """Add `direction`, the normalised residual from `global_mean`, and the `cell` of its nearest centroid."""

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half_squared_norms = np.einsum("ij,ij->i", centroids.value, centroids.value) / 2
        for batch in _split_batches(batches, len(half_squared_norms)):
            directions = _residual_directions(
                _to_profile_matrix(batch, len(global_mean)), global_mean
            )
            cells = (
                (directions @ centroids.value.T - half_squared_norms)
                .argmax(axis=1)
                .astype(np.int32)
            )
            yield batch.append_column(
                "direction", pa.array(list(directions))
            ).append_column("cell", pa.array(cells))

    return profiles.mapInArrow(
        assign_centroids,
        build_schema(profiles.schema, direction=ArrayType(DOUBLE), cell=INT),
    )


def _cell_means(
    df: DataFrame, column: str, default_means: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and mean of `column` for each cell. Collects one vector per cell to the driver."""
    sizes = np.zeros(len(default_means), int)
    means = default_means.copy()
    for cell, size, mean in (
        df.groupBy("cell")
        .agg(F.count("*"), Summarizer.mean(array_to_vector(column)))
        .collect()
    ):
        sizes[cell], means[cell] = size, mean.toArray()
    return sizes, means


def _estimate_probe_depth(
    sample: pa.Table, members: DataFrame, means: np.ndarray, k: int, recall: float
) -> int:
    """Return the number of top-ranked cells to probe to reach the target `recall` on `sample`."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("symbol")
            yield from _top_matches(
                sample,
                batch,
                vectors @ _to_profile_matrix(batch, vectors.shape[1]).T,
                k,
            ).to_batches()

    vectors = _to_profile_matrix(sample, means.shape[1])
    true_peers = (
        _rank_top_peers(members.mapInArrow(search_exact, _MATCH), k)
        .select("symbol", "cell")
        .collect()
    )
    cell_ranks = dict(
        zip(
            sample["symbol"].to_pylist(),
            _rank_cells(vectors, means).argsort(),
            strict=True,
        )
    )
    return (
        int(
            np.quantile(
                [cell_ranks[symbol][cell] for symbol, cell in true_peers],
                recall,
                method="higher",
            )
        )
        + 1
    )


def _with_probe_cells(
    profiles: DataFrame,
    means: Broadcast,
    depth: int,
    sizes: np.ndarray,
    min_candidates: int,
) -> DataFrame:
    """Add the `cells` to probe: each profile's top `depth`, extended until they hold `min_candidates` members."""

    def assign_probe_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(sizes)):
            order = _rank_cells(
                _to_profile_matrix(batch, means.value.shape[1]), means.value
            )
            is_probed = (np.arange(len(sizes)) < depth) | (
                np.cumsum(sizes[order], axis=1) - sizes[order] < min_candidates
            )
            offsets = np.concatenate([[0], np.cumsum(is_probed.sum(axis=1))]).astype(
                np.int32
            )
            yield batch.append_column(
                "cells",
                pa.ListArray.from_arrays(offsets, order[is_probed].astype(np.int32)),
            )

    return profiles.mapInArrow(
        assign_probe_cells, build_schema(profiles.schema, cells=ArrayType(INT))
    )


def _replicate_to_tiles(
    df: DataFrame,
    role: str,
    counts: np.ndarray,
    other_role: str,
    other_counts: np.ndarray,
    tile_size: int,
) -> DataFrame:
    """Hash each row into one bucket on its side of the block and replicate it to every bucket on the other side."""
    n_buckets, n_other_buckets = (
        F.get(
            array_literal(
                [max(1, round(count / tile_size)) for count in side_counts], INT
            ),
            "block",
        )
        for side_counts in (counts, other_counts)
    )
    return df.select(
        "*",
        F.lit(role).alias("role"),
        F.pmod(F.hash("symbol"), n_buckets).alias(f"{role}_piece"),
        F.explode(F.sequence(F.lit(0), n_other_buckets - 1)).alias(
            f"{other_role}_piece"
        ),
    )


def _rank_top_peers(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    )
    return (
        matches.filter(F.col("symbol") != F.col("peer"))
        .select("symbol", rank.alias("rank"), "peer", "similarity", "cell")
        .filter(F.col("rank") <= k)
    )


def _to_profile_matrix(table: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    return pc.list_flatten(table["profile"]).to_numpy().reshape(len(table), n_dims)


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    step = max(1, _SCORES_PER_BATCH // n_cells)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _residual_directions(vectors: np.ndarray, global_mean: np.ndarray) -> np.ndarray:
    residuals = vectors - global_mean
    norms = np.linalg.norm(residuals, axis=1, keepdims=True)
    return residuals / np.where(norms > 0, norms, 1)


def _rank_cells(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ means.T), axis=1, kind="stable")


def _products_within_cells(
    queries: pa.Table, members: pa.Table, n_dims: int
) -> np.ndarray:
    """Compute each query's dot product with the members of its probed cells. All other entries are -inf."""
    products = np.full((len(queries), len(members)), -math.inf)
    query_vectors = _to_profile_matrix(queries, n_dims)
    member_vectors = _to_profile_matrix(members, n_dims)
    member_cells = members["cell"].to_numpy()
    probes = queries["cells"].combine_chunks()
    query_indices = probes.value_parent_indices().to_numpy()
    probed_cells = probes.flatten().to_numpy()
    for cell in np.unique(member_cells):
        rows = query_indices[probed_cells == cell]
        columns = np.flatnonzero(member_cells == cell)
        products[np.ix_(rows, columns)] = (
            query_vectors[rows] @ member_vectors[columns].T
        )
    return products


def _top_matches(
    queries: pa.Table, members: pa.Table | pa.RecordBatch, products: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top `k + 1` members, breaking ties by member order. The extra allows for a self-match."""
    n_matches = min(k + 1, len(members))
    rows = np.arange(len(queries))
    top_indices = np.empty((n_matches, len(rows)), int)
    similarity = np.empty((n_matches, len(rows)))
    for rank in range(n_matches):
        top_indices[rank] = products.argmax(axis=1)
        similarity[rank] = products[rows, top_indices[rank]]
        products[rows, top_indices[rank]] = -math.inf
    matches = {
        "symbol": queries["symbol"].take(np.tile(rows, n_matches)),
        "peer": members["symbol"].take(top_indices.ravel()),
        "similarity": similarity.ravel(),
        "cell": members["cell"].take(top_indices.ravel()),
    }
    return pa.table(matches).filter(np.isfinite(similarity.ravel()))
