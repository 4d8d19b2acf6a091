"""Iterative graph algorithms. Each step is a distributed join or matrix product, and results go to shared storage."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.execution import iterate, materialize, scratch_block, short_lived_shuffles
from tunemart.operators.joins import skew_join
from tunemart.operators.numbering import number_rows
from tunemart.operators.sparse import block_matrix

STEPS_PER_QUERY = 9


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's minimum node id.

    `links` has two columns of node ids. Large-star and small-star steps alternate until every component is a
    star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of iterations is
    logarithmic in the length of the longest chain, and the number of edges never grows.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    ).filter("high > low")
    edges = iterate(
        edges.distinct(),
        lambda edges: (
            None if _is_star_forest(edges) else _small_star(_large_star(edges))
        ),
    )
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = skew_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges, _get_min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("side") == "high").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").isEmpty()


def resolve_link_chains(
    links: DataFrame, scope_cols: Sequence[str], source_col: str, target_col: str
) -> DataFrame:
    """Resolve each link to its final target. A source must have at most one link within a scope.

    The result has `scope_cols`, `source_col`, the final target in `target_col`, the number of ``hops``, and a
    ``cyclic`` flag for chains that never terminate, whose target and hops are null.

    Uses pointer jumping, which doubles the distance covered in each iteration. Chain lengths are contiguous,
    so once an iteration resolves no new chain, all remaining chains are cyclic.
    """
    is_resolved, resolved_count = F.col("done"), -1

    def jump_pointers(chains: DataFrame) -> DataFrame | None:
        nonlocal resolved_count
        previous_count, (resolved_count, total_count) = (
            resolved_count,
            chains.agg(F.count_if(is_resolved), F.count("*")).first(),
        )
        if resolved_count in (previous_count, total_count):
            return None
        successors = chains.select(
            *scope_cols,
            F.col(source_col).alias(target_col),
            F.struct(target_col, "hops", "done").alias("next"),
        )
        extended_chains = skew_join(
            chains.filter(~is_resolved), successors, [*scope_cols, target_col], "left"
        ).select(
            *scope_cols,
            source_col,
            F.coalesce(f"next.{target_col}", target_col).alias(target_col),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            F.coalesce("next.done", F.lit(True)).alias("done"),
        )
        return chains.filter(is_resolved).unionByName(extended_chains)

    initial_cols = {"hops": F.lit(1).cast("bigint"), "done": F.lit(False)}
    chains = iterate(
        links.select(*scope_cols, source_col, target_col).withColumns(initial_cols),
        jump_pointers,
    )
    resolved_cols = (
        F.when(is_resolved, F.col(column)).alias(column)
        for column in (target_col, "hops")
    )
    return chains.select(
        *scope_cols, source_col, *resolved_cols, (~is_resolved).alias("cyclic")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``, its stationary probability under a random walk.

    `nodes` has one column, and `edges` has source, target and a positive weight. With probability `damping`
    the walk follows an edge in proportion to its weight; otherwise, or at a dangling node, it teleports to a
    random node. Iteration stops once no score's relative change in one step exceeds `tolerance`.

    Scores are scaled so that each node's teleport mass is 1. This lets several iterations run as one query, with
    rescaling only between queries. An iteration is one block matrix product, with one shuffle of packed sums.
    """
    indexed_nodes = number_rows(nodes.toDF("name"), "node", after=-1)
    node_count = indexed_nodes.count()
    initial_scores = indexed_nodes.select(
        "node", F.lit(1 / (1 - damping)).alias("score")
    )

    def propagate_scores(packed_scores: DataFrame) -> DataFrame:
        return transition_matrix.spread(packed_scores).union(teleport_vector)

    def run_iterations(scores: DataFrame) -> DataFrame:
        packed_scores = transition_matrix.pack(scores.select("node", F.array("score")))
        for _ in range(STEPS_PER_QUERY - 1):
            packed_scores = propagate_scores(packed_scores)
        previous_scores = materialize(packed_scores)
        last_two_scores = transition_matrix.unpack(
            previous_scores, propagate_scores(previous_scores)
        )
        return last_two_scores.selectExpr(
            "index AS node", "vector[0] AS previous", "vector[1] AS score"
        )

    def iterate_unless_converged(scores: DataFrame) -> DataFrame | None:
        exceeds_tolerance = F.abs(F.col("previous") / F.col("score") - 1) > tolerance
        lost_mass, unconverged_count = scores.agg(
            F.sum("previous") - F.sum("score"), F.count_if(exceeds_tolerance)
        ).first()
        if not unconverged_count:
            return None
        teleport_per_node = 1 + lost_mass / node_count
        return run_iterations(
            scores.select("node", (F.col("score") / teleport_per_node).alias("score"))
        )

    with short_lived_shuffles(nodes.sparkSession), ExitStack() as stack:
        with scratch_block():
            transitions = materialize(
                _compute_transition_probabilities(indexed_nodes, edges, damping)
            )
            transition_matrix = stack.enter_context(
                block_matrix(transitions, node_count, node_count)
            )
        teleport_vector = transition_matrix.filled(1.0)
        scores = iterate(run_iterations(initial_scores), iterate_unless_converged)
    (total_score,) = scores.agg(F.sum("score")).first()
    return (
        indexed_nodes.join(scores, "node")
        .select("name", F.col("score") / total_score)
        .toDF("node", "score")
    )


def _compute_transition_probabilities(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability (``share``) from each ``node`` to each ``target``."""
    edges = edges.toDF("name", "target_name", "weight")
    sources = (
        edges.groupBy("name")
        .agg(F.sum("weight").alias("outflow"))
        .join(indexed_nodes, "name")
    )
    indexed_edges = skew_join(edges, sources, ["name"]).join(
        indexed_nodes.toDF("target", "target_name"), "target_name"
    )
    return indexed_edges.select(
        "node", "target", (damping * F.col("weight") / F.col("outflow")).alias("share")
    )
