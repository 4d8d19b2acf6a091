"""Community detection on a group co-occurrence graph, using a parallel Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain until convergence. Communities are then
contracted into the nodes of a smaller graph, and the process repeats. The number of communities is determined by the
graph. Nodes move only along edges, so no community spans multiple connected components.

A group of size n connects each pair of members with weight 1 / (n - 1). Narrow (small) groups are expanded into edges.
Wide (large) groups stay as membership rows, and the same weights are derived from member counts per community.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.execution import iterate, materialize, materialize_with_metrics
from tunemart.operators.joins import repeated_join, skew_join

# Local moving stops when two consecutive sweeps improve modularity by less than this.
TOLERANCE = 0.002
# Groups of up to this size are stored as edges. The weights are the same either way.
MAX_NARROW_SIZE = 128


class _Graph(NamedTuple):
    """Symmetric edges and any wide-group memberships (`seats`). ``mass`` counts memberships per node and group."""

    edges: DataFrame
    seats: DataFrame | None


def detect_communities(members: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a ``community`` to each ``node`` that shares a ``group`` with another node.

    `members` must have distinct rows and numeric node ids. A higher `resolution` produces smaller communities.
    """
    group_sizes = (
        members.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    memberships, metrics = materialize_with_metrics(
        skew_join(members.select("node", "group"), group_sizes, ["group"]),
        volume=F.count("*"),
        wide=F.count_if(F.col("size") > MAX_NARROW_SIZE),
    )
    graph = _build_graph(memberships, metrics["wide"] > 0)
    null_model_scale = resolution / (metrics["volume"] or 1)

    def merge_communities(assignments: DataFrame) -> DataFrame | None:
        coarse_graph = _contract_graph(graph, assignments)
        merge_map = (
            _move_nodes(
                coarse_graph,
                _init_singleton_communities(coarse_graph),
                null_model_scale,
            )
            .select("node", "community")
            .toDF("community", "into")
        )
        if merge_map.groupBy("into").count().filter("count > 1").isEmpty():
            return None
        return skew_join(assignments, merge_map, ["community"]).select(
            "node", "degree", F.col("into").alias("community")
        )

    merged_assignments = iterate(
        _move_nodes(graph, _init_singleton_communities(graph), null_model_scale),
        merge_communities,
    )
    # Refine on the original graph, since contraction locks in poor early assignments.
    return _move_nodes(graph, merged_assignments, null_model_scale).select(
        "node", "community"
    )


def _build_graph(memberships: DataFrame, has_wide_groups: bool) -> _Graph:
    is_wide = F.col("size") > MAX_NARROW_SIZE
    narrow_memberships = memberships.filter(~is_wide)
    pairs = narrow_memberships.join(
        narrow_memberships.select("group", F.col("node").alias("neighbour")), "group"
    ).filter("node != neighbour")
    edges = materialize(
        _sum_edge_weights(pairs.withColumn("weight", 1 / (F.col("size") - 1)))
    )
    return _Graph(
        edges,
        (
            _aggregate_memberships(
                memberships.filter(is_wide).withColumn("mass", F.lit(1))
            )
            if has_wide_groups
            else None
        ),
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(
        F.round(F.sum("weight"), 9).alias("weight")
    )


def _aggregate_memberships(memberships: DataFrame) -> DataFrame:
    """Aggregate to one row per node and group, flagging each node's largest group as ``widest``."""
    memberships = memberships.groupBy("node", "group", "size").agg(
        F.sum("mass").alias("mass")
    )
    widest_groups = memberships.groupBy("node").agg(
        F.max_by("group", F.struct("size", "group")).alias("widest")
    )
    return materialize(
        skew_join(memberships, widest_groups, ["node"]).withColumn(
            "widest", F.col("widest") == F.col("group")
        )
    )


def _init_singleton_communities(graph: _Graph) -> DataFrame:
    weights = graph.edges.select("node", "weight")
    if graph.seats is not None:
        weights = weights.union(graph.seats.select("node", "mass"))
    # Each membership contributes a total weight of 1, so degrees are integers.
    return (
        weights.groupBy("node")
        .agg(F.round(F.sum("weight")).alias("degree"))
        .withColumn("community", F.col("node"))
    )


def _contract_graph(graph: _Graph, assignments: DataFrame) -> _Graph:
    def relabel(df: DataFrame, node_column: str) -> DataFrame:
        labelled = skew_join(
            df,
            assignments.select(F.col("node").alias(node_column), "community"),
            [node_column],
        )
        return labelled.drop(node_column).withColumnRenamed("community", node_column)

    edges = materialize(
        _sum_edge_weights(relabel(relabel(graph.edges, "node"), "neighbour"))
    )
    return _Graph(
        edges,
        (
            None
            if graph.seats is None
            else _aggregate_memberships(relabel(graph.seats, "node"))
        ),
    )


def _compute_community_weights(
    edge_weights: DataFrame,
    memberships: DataFrame | None,
    assignments: DataFrame,
    volumes: DataFrame,
    rank: Column,
) -> DataFrame:
    """Compute the total ``weight`` between each ``node`` and each candidate ``community``.

    `edge_weights` holds the weights from explicit edges. Communities reachable only through a node's widest group
    are pruned by `_select_candidate_communities`, which avoids enumerating all of them for every member.
    """

    def sum_weights(partial_weights: DataFrame) -> DataFrame:
        return partial_weights.groupBy("node", "community").agg(
            F.sum("weight").alias("weight")
        )

    if memberships is None:
        return sum_weights(edge_weights)
    assigned_memberships = skew_join(
        memberships,
        assignments.select("node", F.col("community").alias("home")),
        ["node"],
    )
    member_counts = materialize(
        assigned_memberships.groupBy("group", F.col("home").alias("community")).agg(
            F.sum("mass").alias("members")
        )
    )
    own_mass = F.when(F.col("community") == F.col("home"), F.col("mass")).otherwise(0)
    group_weight = F.col("mass") * (F.col("members") - own_mass) / (F.col("size") - 1)

    widest_groups = assigned_memberships.filter("widest")
    other_group_weights = skew_join(
        assigned_memberships.filter("NOT widest"), member_counts, ["group"]
    ).select("node", "community", group_weight)
    widest_group_candidates = skew_join(
        widest_groups,
        _select_candidate_communities(member_counts, volumes, rank),
        ["group"],
    ).select("node", "community", F.lit(0.0))
    candidates = skew_join(
        sum_weights(
            edge_weights.union(other_group_weights).union(widest_group_candidates)
        ),
        widest_groups,
        ["node"],
        "left",
    )
    weight = F.col("weight") + F.coalesce(group_weight, F.lit(0.0))
    candidates_with_counts = skew_join(
        candidates, member_counts, ["group", "community"], "left"
    )
    return candidates_with_counts.select("node", "community", weight.alias("weight"))


def _select_candidate_communities(
    member_counts: DataFrame, volumes: DataFrame, rank: Column
) -> DataFrame:
    """Select each group's communities that could be the best move for a node linked to them only by that group.

    Equal member counts give equal weights, so the lowest volume scores highest. Keep the lowest-volume community
    below every `rank` threshold, plus the two lowest overall in case one is the node's current community.
    """
    volume_window = Window.partitionBy("group", "members").orderBy(
        "volume", F.desc("community")
    )
    is_candidate = (rank == F.min(rank).over(volume_window)) | (
        F.row_number().over(volume_window) <= 2
    )
    flagged = skew_join(member_counts, volumes, ["community"]).withColumn(
        "can_win", is_candidate
    )
    return flagged.filter("can_win").select("group", "community")


def _move_nodes(
    graph: _Graph, assignments: DataFrame, null_model_scale: float
) -> DataFrame:
    """Run the Louvain local moving phase on `assignments` (``node``, ``degree``, ``community``).

    The expected weight between two nodes is the product of their degrees and `null_model_scale`.

    Simultaneous moves could make two nodes swap indefinitely, so each sweep ranks communities randomly and only
    allows moves to a lower rank. Each sweep scores the current assignment and proposes the ``next`` one.
    """
    sweep_counter, modularity_history = count(), []

    def run_sweep(assignments: DataFrame) -> DataFrame:
        is_current = F.col("community") == F.col("home")
        seed = F.lit(str(next(sweep_counter)))
        edge_weights = join_edges(assignments).select(
            F.col("neighbour").alias("node"), "community", "weight"
        )
        volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
        community_weights = _compute_community_weights(
            edge_weights,
            graph.seats,
            assignments,
            volumes,
            F.xxhash64("community", seed),
        )
        current_assignments = assignments.withColumnRenamed("community", "home")
        candidates = skew_join(
            skew_join(community_weights, volumes, ["community"]),
            current_assignments,
            ["node"],
        )

        volume_without_node = F.col("volume") - F.when(
            is_current, F.col("degree")
        ).otherwise(0)
        score = F.round(
            F.col("weight") - F.col("degree") * volume_without_node * null_model_scale,
            9,
        )
        is_allowed = F.xxhash64("community", seed) <= F.xxhash64("home", seed)
        return candidates.groupBy("node", "degree", F.col("home").alias("present")).agg(
            F.max(F.when(is_allowed, F.struct(score, is_current, "community")))[
                "community"
            ].alias("next"),
            F.max(F.when(is_current, score)).alias("score"),
            F.max(score).alias("best_score"),
        )

    def step(state: DataFrame) -> DataFrame | None:
        improvable_count_expr = F.count_if(F.col("best_score") > F.col("score"))
        modularity, improvable_count = state.agg(
            F.try_divide(F.sum("score"), F.sum("degree")), improvable_count_expr
        ).first()
        modularity_history.append(modularity)
        if (
            not improvable_count
            or len(modularity_history) > 2
            and max(modularity_history[-2:]) < max(modularity_history[:-2]) + TOLERANCE
        ):
            return None
        return run_sweep(
            state.select("node", "degree", F.col("next").alias("community"))
        )

    # Zero-weight self-loops ensure each node's current community is always a candidate.
    self_loops = assignments.select("node", "node", F.lit(0.0))
    with repeated_join(
        graph.edges.filter("node != neighbour").union(self_loops), "node"
    ) as join_edges:
        return iterate(run_sweep(assignments), step).select(
            "node", "degree", F.col("present").alias("community")
        )
