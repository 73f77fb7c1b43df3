"""Weighted sampling of sources into shuffled shards.

Each source's documents are hashed into small blocks. Its target becomes an exact quota of blocks: all blocks for each
full pass, then enough to cover the remainder, with the last one sampled partially. A binary tree over the shards splits
the quotas at each node with a multivariate hypergeometric draw, so per-shard counts are distributed as in a global
shuffle without materializing one. A shard's counts map to disjoint ranges of each source's permuted blocks. Texts are
only repartitioned by shard in the final step, then shuffled locally.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotebars.llm.tables import materialize

Weights = Mapping[str | None, float]

# The recipe has one row per source and is built on the driver, like the weights it is derived from.
MAX_SOURCES = 200_000
# Block size grows to keep the draw count within this limit, which is half the hypergeometric sampler's maximum.
MAX_DRAWS = 500_000_000
MAX_OUTPUT_PARTITIONS = 100_000

_TREE_LEVELS_PER_PASS = 8
_NODE_SCHEMA = "first_shard bigint, n_shards bigint, source_id bigint, first_draw bigint, quota bigint"


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings.

    The mix has `total_share` times the corpus word count, includes each document at most `max_passes` times, and
    is split into shards of about `shard_words` words. `seed` controls all randomness.
    """

    total_share: float = 1.0
    max_passes: int = 3
    shard_words: int = 2_000_000
    block_docs: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix; see `plan_mix`."""

    docs: DataFrame
    sizes: DataFrame
    recipe: DataFrame
    draws: DataFrame
    n_shards: int
    rules: MixConfig

    def placements(self) -> DataFrame:
        """Return each input row's `size` in words, its source's size and `target`, and the `shards` of its copies."""
        return self._placed(self.sizes).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.col("copies.shard").alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy with the input schema, ordered by shard and shuffled within each shard."""
        keyed = self.docs.select(
            "source", _random_key(self.rules), F.struct("*").alias("row")
        )
        copies = self._placed(keyed).select("row", "ticket", F.inline("copies"))
        n_partitions = min(self.n_shards, MAX_OUTPUT_PARTITIONS)
        return (
            copies.repartitionById(
                n_partitions,
                (F.col("shard") * n_partitions / self.n_shards).cast("int"),
            )
            .sortWithinPartitions("shard", F.xxhash64("ticket", "pass"))
            .select("row.*")
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        def includes_row(draw: Column) -> Column:
            return draw["tickets"].isNull() | F.array_contains(
                draw["tickets"], F.col("ticket")
            )

        joined = _assign_blocks(df, self.recipe).join(
            self.draws, ["source_id", "block"], "left"
        )
        return joined.withColumn(
            "copies", F.coalesce(F.filter("draws", includes_row), F.array())
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan the number of copies and the shard assignments for each row of `docs(doc_id, text, source)`.

    `weights` maps sources to weights, or is a callable that builds the mapping from the sources in code point order,
    nulls last. Sizes are word counts, split on ASCII whitespace. The total is allocated by weight; any excess over a
    source's `max_passes` cap is redistributed to the others. Documents are never split, so a source misses its target
    by at most half a document, and the copy counts of any two of its documents differ by at most one. The plan depends
    on the rows and the seed, not on partitioning.

    A null source is treated as its own source. Sources with no weight or no words contribute nothing. A null text has
    size 0. Duplicate rows all count and are selected or skipped together. Other columns pass through unchanged.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), _random_key(config)),
        "document-sizes",
    )
    source_targets = _plan_source_targets(sizes, weights, config)
    n_shards = max(
        1,
        math.ceil(
            round(source_targets["target"].to_numpy().sum()) / config.shard_words
        ),
    )
    recipe = docs.sparkSession.createDataFrame(source_targets)

    doc_blocks = _assign_blocks(sizes, recipe)
    sampled_blocks = materialize(_sample_blocks(doc_blocks, config), "picked-blocks")
    quotas = sampled_blocks.groupBy("source_id").agg(F.count("*").alias("quota"))
    draw = F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("quota") - 1))
    shard_draws = split_quotas(quotas, n_shards, config.seed).select(
        "source_id", "shard", draw.alias("draw")
    )
    draws = (
        sampled_blocks.join(shard_draws, ["source_id", "draw"])
        .join(
            _sample_partial_blocks(doc_blocks, sampled_blocks),
            ["source_id", "draw"],
            "left",
        )
        .groupBy("source_id", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("pass", "shard", "tickets"))).alias(
                "draws"
            )
        )
    )
    return MixPlan(
        docs, sizes, recipe, materialize(draws, "block-draws"), n_shards, config
    )


def capped_targets(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> np.ndarray:
    """Allocate `total` by weight, redistributing the excess until no target exceeds its cap."""
    weights = np.asarray(weights, float)
    caps = np.asarray(caps, float)
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    targets, active = np.zeros(len(caps)), weights > 0
    while active.any():
        targets[active] = (
            (total - targets[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        active &= ~over_cap
    return targets


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split `quotas(source_id, quota)` across shards so that shard totals differ by at most one.

    Each output row assigns `quota` of a source's draws, starting at `first_draw`, to a `shard`. Each tree node has
    its own seed, so subtrees are split in separate tasks and task retries are deterministic.
    """
    root = {"first_shard": 0, "n_shards": n_shards, "first_draw": 0}
    nodes = quotas.withColumns(
        {name: F.lit(value).cast("bigint") for name, value in root.items()}
    )

    def expand_node(node: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _expand_subtree(node.sort_by("source_id"), _TREE_LEVELS_PER_PASS, seed)
        )

    for _ in range(0, (n_shards - 1).bit_length(), _TREE_LEVELS_PER_PASS):
        nodes = nodes.groupBy("first_shard").applyInArrow(expand_node, _NODE_SCHEMA)
    return nodes.select(
        F.col("first_shard").alias("shard"), "source_id", "first_draw", "quota"
    )


def _expand_subtree(node: pa.Table, levels: int, seed: int) -> Iterator[pa.Table]:
    """Yield the nodes `levels` below `node`, or shallower leaves. A node has one row per source with a quota."""
    node = node.filter(node["quota"].to_numpy() > 0)
    if levels == 0 or len(node) == 0 or node["n_shards"][0].as_py() == 1:
        yield node
        return
    parent = {name: node[name].to_numpy() for name in node.column_names}
    first_shard = int(parent["first_shard"][0])
    n_shards = int(parent["n_shards"][0])
    quota = parent["quota"]
    half = n_shards // 2
    rng = np.random.default_rng([seed % 2**64, first_shard, n_shards])
    left_quota = rng.multivariate_hypergeometric(
        quota, int(quota.sum()) * half // n_shards
    )
    left = {"n_shards": np.full(len(node), half), "quota": left_quota}
    right = {
        "first_shard": parent["first_shard"] + half,
        "n_shards": parent["n_shards"] - half,
        "first_draw": parent["first_draw"] + left_quota,
        "quota": quota - left_quota,
    }
    for child in (left, right):
        yield from _expand_subtree(
            pa.table(parent | child, schema=node.schema), levels - 1, seed
        )


def _random_key(config: MixConfig) -> Column:
    """Return the seeded hash that determines a document's block and its sort order within a shard."""
    return F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("ticket")


def _plan_source_targets(
    sizes: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    config: MixConfig,
) -> pa.Table:
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    sources = totals["source"].to_pylist()
    n_docs = totals["n_docs"].to_numpy()
    words = totals["source_size"].to_numpy()
    weight_by_source = weights(sources) if callable(weights) else weights
    source_weights = [weight_by_source.get(source, 0.0) for source in sources]
    block_docs = max(config.block_docs, n_docs.sum() * config.max_passes / MAX_DRAWS)
    return pa.table(
        {
            "source": totals["source"],
            "source_id": np.arange(len(sources)),
            "source_size": words,
            "target": capped_targets(
                config.total_share * words.sum(),
                source_weights,
                config.max_passes * words,
            ),
            "n_blocks": np.maximum(n_docs // block_docs, 1).astype(np.int64),
        }
    )


def _assign_blocks(df: DataFrame, recipe: DataFrame) -> DataFrame:
    recipe = F.broadcast(recipe.withColumnRenamed("source", "planned_source"))
    joined = df.join(recipe, F.col("source").eqNullSafe(F.col("planned_source")))
    return joined.withColumn("block", F.pmod("ticket", "n_blocks"))


def _sample_blocks(doc_blocks: DataFrame, config: MixConfig) -> DataFrame:
    """Sample each source's blocks, permuted per pass and numbered by `draw`, until its word budget (`room`) runs out.

    Running totals use a two-level prefix sum, so a window holds only on the order of sqrt(n_blocks) rows.
    """
    bucket_keys = ["source_id", "pass", "stretch"]
    blocks = (
        doc_blocks.groupBy("source_id", "target", "n_blocks", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(config.max_passes))))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "source_id", "pass", "block"))
        .withColumn("stretch", F.pmod("lot", F.ceil(F.sqrt("n_blocks"))))
    )
    source_window = Window.partitionBy("source_id").orderBy("pass", "stretch")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("lot", "block")

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - F.col(name)

    totals = blocks.groupBy(*bucket_keys).agg(
        F.sum("words").alias("words"), F.count("*").alias("draws")
    )
    offsets = totals.select(
        *bucket_keys,
        *[
            sum_preceding(name, source_window).alias(f"earlier_{name}")
            for name in ("words", "draws")
        ],
    )
    draw = F.col("earlier_draws") + F.row_number().over(bucket_window) - 1
    budget = (
        F.round("target").cast("bigint")
        - F.col("earlier_words")
        - sum_preceding("words", bucket_window)
    )
    ranked = blocks.join(offsets, bucket_keys).withColumns(
        {"draw": draw, "room": budget}
    )
    return ranked.filter(F.col("room") > 0).select(
        "source_id", "block", "pass", "words", "draw", "room"
    )


def _sample_partial_blocks(
    doc_blocks: DataFrame, sampled_blocks: DataFrame
) -> DataFrame:
    """Return the sampled document keys (`tickets`) for each source's last draw, if its block exceeds the budget."""
    partial_blocks = sampled_blocks.filter(F.col("room") < F.col("words")).select(
        "source_id", "block", "draw", "room"
    )
    largest_first = F.sort_array(F.collect_list(F.struct("words", "ticket")), asc=False)
    candidates = (
        doc_blocks.join(F.broadcast(partial_blocks), ["source_id", "block"])
        .groupBy("source_id", "draw", "room", "ticket")
        .agg(F.sum("size").alias("words"))
        .groupBy("source_id", "draw", "room")
        .agg(F.sum("words").alias("left"), largest_first.alias("docs"))
    )
    initial_state = F.struct(
        "room", "left", F.array().cast("array<bigint>").alias("tickets")
    )
    sampled_keys = F.aggregate("docs", initial_state, _sample_next_document)["tickets"]
    return candidates.select("source_id", "draw", sampled_keys.alias("tickets"))


def _sample_next_document(state: Column, doc: Column) -> Column:
    """Take or skip a block's next largest document to keep the target reachable, breaking ties at random."""
    budget, words = state["room"], doc["words"]
    remaining = state["left"] - words
    take_error, skip_error = (
        F.greatest(F.lit(0), -needed, needed - remaining)
        for needed in (budget - words, budget)
    )
    random_take = (
        F.pmod(F.xxhash64(doc["ticket"]), F.greatest(state["left"], F.lit(1))) < budget
    )
    take = (take_error < skip_error) | ((take_error == skip_error) & random_take)
    return F.struct(
        F.when(take, budget - words).otherwise(budget).alias("room"),
        remaining.alias("left"),
        F.when(take, F.array_append(state["tickets"], doc["ticket"]))
        .otherwise(state["tickets"])
        .alias("tickets"),
    )
