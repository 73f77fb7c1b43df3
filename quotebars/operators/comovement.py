"""Return correlations and correlation groups for symbols that share a watchlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.functions.arrays import densify
from quotebars.functions.numbers import has_multiple_values
from quotebars.operators.feed import explode_watchlist_symbols
from quotebars.operators.market import MIN_RETURNS
from quotebars.operators.skew import join_lookup
from quotebars.session import checkpoint


def build_watchlist_pairs(watchlist_symbols: DataFrame, tile: int = 256) -> DataFrame:
    """Return the distinct pairs `symbol_a < symbol_b` that share a `watchlist_id`.

    Identical watchlists are deduplicated. To avoid skew, long lists are split into chunks of `tile` symbols,
    and the chunk pairs are repartitioned across all tasks before being exploded.
    """
    symbols = F.col("symbols")
    chunks = F.col("pieces")
    chunked = F.transform(
        F.sequence(F.lit(1), F.size(symbols), F.lit(tile)),
        lambda start: F.slice(symbols, start, tile),
    )
    num_partitions = int(
        watchlist_symbols.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        # Each collected array is bounded by the size of the watchlist row it was exploded from.
        watchlist_symbols.groupBy("watchlist_id")
        .agg(F.sort_array(F.collect_set("symbol")).alias("symbols"))
        .select(symbols)
        .distinct()
        .select(chunked.alias("pieces"))
        .select(chunks, F.posexplode(chunks).alias("index", "left"))
        .select(
            "left",
            F.explode(F.slice(chunks, F.col("index") + 1, F.size(chunks))).alias(
                "right"
            ),
        )
        .repartition(num_partitions, "left", "right")
        .select(F.explode("left").alias("symbol_a"), "right")
        .select("symbol_a", F.explode("right").alias("symbol_b"))
        .filter(F.col("symbol_a") < F.col("symbol_b"))
        .distinct()
    )


def compute_watchlist_correlations(
    watchlists: DataFrame, returns: DataFrame, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair that shares a watchlist and at least `min_days` days.

    Each symbol's returns are packed into one array indexed by day, so the shuffle carries one row per pair
    instead of one per pair and day. The correlation is null if either series is constant.
    """
    entries = F.col("entries")
    first_day = F.get(entries, 0)["position"]
    entry = F.struct(
        F.unix_date("day").alias("position"), F.col("daily_return").alias("value")
    )
    series = checkpoint(
        returns.groupBy("symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .filter(F.size(entries) >= min_days)
        .select(
            "symbol", first_day, densify(entries, first_day, F.lit(None).cast("double"))
        )
    )
    pairs = build_watchlist_pairs(
        join_lookup(
            explode_watchlist_symbols(watchlists), series.select("symbol"), ["symbol"]
        )
    )
    for side in "ab":
        side_series = series.toDF(f"symbol_{side}", f"first_{side}", f"returns_{side}")
        pairs = join_lookup(pairs, side_series, [f"symbol_{side}"])

    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        pairs.select("*", F.posexplode("returns_a").alias("offset", "a"))
        .withColumn(
            "b",
            F.get("returns_b", F.col("offset") + F.col("first_a") - F.col("first_b")),
        )
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("days"),
            F.when(
                has_multiple_values("a") & has_multiple_values("b"),
                _clamp_correlation(pearson),
            ).alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def group_correlated_symbols(
    symbols: DataFrame, correlations: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Assign each symbol to its connected component, treating correlations of at least `threshold` as edges."""
    edges = checkpoint(
        correlations.filter(F.col("correlation") >= threshold).select(
            "symbol_a", "symbol_b"
        )
    )
    endpoints = edges.select(
        F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"),
        F.lit(1).alias("links"),
    )
    members = (
        symbols.select("symbol")
        .unionByName(endpoints, allowMissingColumns=True)
        .unionByName(
            connected_components(edges).toDF("symbol", "root"), allowMissingColumns=True
        )
        .groupBy("symbol")
        .agg(
            F.coalesce(F.min("root"), "symbol").alias("group_symbol"),
            F.count("links").alias("links"),
        )
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return join_lookup(members, group_sizes, ["group_symbol"]).select(
        "symbol", "group_symbol", "group_size", "links"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `parent`, the minimum node of its component.

    Component roots have no output row. Alternates large-star and small-star steps (Kiveris et al., 2014),
    so a chain of n nodes takes about log n iterations and the edge count never grows.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_neighbour = F.col("least")

    def with_min_neighbour(edges: DataFrame) -> DataFrame:
        return join_lookup(
            edges,
            edges.groupBy(node).agg(F.least(F.min(parent), node).alias("least")),
            ["node"],
        )

    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("parent"),
    )
    while True:
        symmetric_edges = edges.union(edges.select(parent, node))
        large_star = (
            with_min_neighbour(symmetric_edges)
            .filter(parent > node)
            .select(parent, min_neighbour)
            .toDF("node", "parent")
        )
        small_star = with_min_neighbour(large_star).select(
            F.when(parent == min_neighbour, node).otherwise(parent), min_neighbour
        )
        edges = checkpoint(small_star.toDF("node", "parent").distinct())
        if _is_star_forest(edges):
            return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    violates_star_shape = (F.count_if(F.col("side") == 0) > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(violates_star_shape.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _clamp_correlation(value: Column) -> Column:
    return F.when(F.abs(value) > 1, F.signum(value)).otherwise(value)
