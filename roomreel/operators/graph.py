"""Graph algorithms implemented with joins and aggregations.

Co-membership networks are represented and traversed as bipartite graphs of distinct (`node`, `group`) pairs.
A group of n members therefore takes n rows rather than n squared.

Each iteration is checkpointed to shared storage. This truncates lineage, so losing an executor recomputes only
its part of the current iteration. Memberships are partitioned once, and iterations shuffle only what has changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roomreel.operators.joins import join_skewed
from roomreel.sources import scratch

# Target number of memberships per salt bucket of a single group or node.
_MEMBERSHIPS_PER_SALT = 50_000


def links_within_groups(memberships: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) from each `node` to its group's minimum node. All other columns form the group key."""
    group_cols = [name for name in memberships.columns if name != "node"]
    hubs = memberships.groupBy(*group_cols).agg(
        F.min("node").alias("b"), F.max("node").alias("_highest")
    )
    multi_node_hubs = hubs.filter(col("b") < col("_highest"))
    return join_skewed(memberships, multi_node_hubs, group_cols).select(
        col("node").alias("a"), "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, the minimum node reachable over the undirected edges (`a`, `b`).

    The minimum node of each component is omitted. Edges are rewired until every component is a star
    (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). Each iteration roughly halves
    a path's length, so long paths converge quickly, and the edge count never grows.
    """
    oriented = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current = scratch.save(
        oriented.filter(col("high") != col("low")).distinct(), rewired=F.count("*")
    )
    while current.measures["rewired"]:
        previous = current
        current = scratch.save(
            _rewire_links(previous.rows.select("high", "low")),
            rewired=count_if("rewired"),
        )
        previous.discard()
    return current.rows.select(col("high").alias("node"), col("low").alias("component"))


def _rewire_links(edges: DataFrame) -> DataFrame:
    # Large-star step: connect each node's larger neighbours to its minimum neighbour.
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    large_star = join_skewed(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("rewired"),
    )
    # Small-star step: connect each node's smaller neighbours to their minimum, and keep only its edge to that minimum.
    min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min_edge = col("low") == col("lowest")
    return (
        join_skewed(large_star, min_neighbours, "high")
        .select(
            when(is_min_edge, col("high")).otherwise(col("low")).alias("high"),
            col("lowest").alias("low"),
            (col("rewired") | ~is_min_edge).alias("rewired"),
        )
        .groupBy("high", "low")
        .agg(F.max("rewired").alias("rewired"))
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every `node` in `nodes` with its `component` and that component's `size`."""
    labelled = nodes.join(connected_components(edges), "node", "left").select(
        "node", coalesce("component", "node").alias("component")
    )
    return join_skewed(
        labelled,
        labelled.groupBy("component").agg(F.count("*").alias("size")),
        "component",
    )


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from `sources`, returning each reachable `node` and its `distance` in group hops."""
    edges = _with_degrees(memberships)
    levels = []
    visited = []
    nodes = edges.select("node", "groups").distinct()
    frontier = sources.select("node").join(nodes, "node", "left").fillna({"groups": 1})
    with _edge_joiner(edges, "node", "groups") as join_on_node, _edge_joiner(
        edges, "group", "members"
    ) as join_on_group:
        for distance in count():
            level = scratch.save(
                frontier.withColumn("distance", lit(distance)), nodes=F.count("*")
            )
            levels.append(level)
            if not level.measures["nodes"]:
                break
            # Revisited groups can only come from the previous level, and revisited nodes only from the current one.
            groups = join_on_node(level.rows).select("group", "members").distinct()
            visited.append(
                scratch.materialize(
                    groups.join(visited[-1], "group", "left_anti")
                    if visited
                    else groups
                )
            )
            frontier = (
                join_on_group(visited[-1])
                .select("node", "groups")
                .distinct()
                .join(level.rows, "node", "left_anti")
            )
    return _read_steps(levels).drop("groups")


def _with_degrees(memberships: DataFrame) -> DataFrame:
    """Add the group degree (`members`) and node degree (`groups`) to each membership."""
    group_degrees = memberships.groupBy("group").agg(F.count("*").alias("members"))
    node_degrees = memberships.groupBy("node").agg(F.count("*").alias("groups"))
    return scratch.materialize(
        join_skewed(
            join_skewed(memberships, group_degrees, "group"), node_degrees, "node"
        )
    )


@contextmanager
def _edge_joiner(
    edges: DataFrame, key: str, degree: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame with `key` and `degree` columns to `edges` without reshuffling `edges`.

    The edges of a high-degree key are salted, and its input row is replicated to every salt bucket.
    """
    num_salts = ceil(col(degree) / _MEMBERSHIPS_PER_SALT)
    salted = edges.withColumn("share", pmod(xxhash64("node", "group"), num_salts))
    with scratch.cache_partitioned_by_keys(salted, key, "share") as cached:

        def join_edges(df: DataFrame) -> DataFrame:
            replicated = df.withColumn(
                "share", explode(sequence(lit(0), num_salts - 1))
            ).drop(degree)
            return cached.join(replicated, [key, "share"]).drop("share")

        yield join_edges


def _read_steps(steps: list[scratch.SavedResult]) -> DataFrame:
    first_df = steps[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(step.folder for step in steps)
    )


def pagerank(memberships: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each `node` with its number of `groups` and its PageRank (stationary probability) as `share`.

    With probability `damping` the random walk picks one of the current node's groups and then one of its members;
    otherwise it teleports to a random node. The relative error of every share is at most `tolerance`.

    The walk is reversible, so the eigenvalues of its linear system lie between 1 - damping and 1. Chebyshev
    acceleration uses these bounds to converge in far fewer iterations than power iteration.
    """
    edges = _with_degrees(memberships)
    nodes = edges.select("node", "groups").distinct()
    # Scores are probabilities scaled by the node count.
    state = scratch.save(
        nodes.withColumns({"score": lit(1.0), "step": lit(0.0)}), nodes=F.count("*")
    )
    node_count = state.measures["nodes"]

    with _edge_joiner(edges, "node", "groups") as join_on_node, _edge_joiner(
        edges, "group", "members"
    ) as join_on_group:
        for momentum, gain in _chebyshev_weights(1 - damping, 1.0):
            scores = state.rows.withColumn("score", col("score") + col("step"))
            outflow = join_on_node(
                scores.select(
                    "node", "groups", (col("score") / col("groups")).alias("flow")
                )
            )
            member_flow = outflow.groupBy("group", "members").agg(
                F.sum(col("flow") / col("members")).alias("flow")
            )
            inflow = (
                join_on_group(member_flow)
                .groupBy("node")
                .agg(F.sum("flow").alias("flow"))
            )
            residual = (1 - damping) + damping * col("flow") - col("score")
            step = momentum * col("step") + gain * residual
            updated = (
                scores.join(inflow, "node")
                .withColumns({"residual": residual, "step": step})
                .drop("flow")
            )
            previous, state = state, scratch.save(
                updated, worst=F.max(F.abs("residual"))
            )
            previous.discard()
            # Residuals propagate just like the teleport term. Once every residual is below a given fraction of
            # its node's teleport term, the relative error of every score is below that fraction too.
            if (state.measures["worst"] or 0.0) <= tolerance * (1 - damping):
                break
    share = (col("score") + col("residual")) / max(node_count, 1)
    return state.rows.select("node", "groups", share.alias("share"))


def _chebyshev_weights(min_eigenvalue: float, max_eigenvalue: float):
    """Yield the weights of the previous step and the residual for each iteration, given the eigenvalue bounds."""
    centre = (max_eigenvalue + min_eigenvalue) / 2
    radius = (max_eigenvalue - min_eigenvalue) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        previous_ratio = ratio
        ratio = radius / (2 * centre - radius * ratio)
        yield previous_ratio * ratio, 2 / (2 * centre - radius * previous_ratio)
