import random

import numpy as np
import pytest

from tests.support.compare import rows, count_shuffled_rows, run_sql
from tunemart import execution
from tunemart.analytics.affinity import song_pagerank, song_transitions
from tunemart.equivalent_sql import equivalent_sql
from tunemart.operators import communities
from tunemart.operators.graphs import (
    connected_components,
    resolve_link_chains,
    pagerank,
)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(600), 600)
    edges = list(zip(chain, chain[1:])) + [(1999, leaf) for leaf in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]

    components = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert rows(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_resolve_link_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(0)
    links = {("chain", node): node + 1 for node in range(300)}
    links |= {("cycle", node): (node + 1) % 8 for node in range(20)}
    links |= {("random", node): rng.randrange(320) for node in range(300)}

    def resolve(scope, node):
        for hops in range(len(links) + 1):
            if (scope, node) not in links:
                return node, hops, False
            node = links[scope, node]
        return None, None, True

    df = spark.createDataFrame(
        [(*source, target) for source, target in links.items()],
        "scope string, a int, b int",
    )
    assert rows(resolve_link_chains(df, ["scope"], "a", "b")) == sorted(
        (*source, *resolve(*source)) for source in links
    )


def test_count_based_and_pairwise_community_detection_match(spark, monkeypatch):
    # These group sizes give power-of-two weights, so floating-point rounding cannot affect ties.
    rng = random.Random(0)
    groups = [
        rng.sample(range(150), size)
        for size in [65, 33, 33, 17, 17, 9] + [5, 3, 2] * 12
    ]
    memberships = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    members_df = spark.createDataFrame(memberships, "node bigint, group bigint")

    pairwise_result = rows(communities.detect_communities(members_df))
    monkeypatch.setattr(communities, "MAX_NARROW_SIZE", 4)
    assert rows(communities.detect_communities(members_df)) == pairwise_result
    assert len({community for _, community in pairwise_result}) > 2


def stationary_distribution(nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    damped_transitions = 0.85 * weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / max(scores.sum(), 1)))


def test_pagerank_handles_rank_sinks_dangling_and_isolated_nodes(spark):
    edges = [("a", "b", 1), ("b", "a", 5), ("c", "a", 3), ("c", "d", 1), ("f", "f", 2)]
    nodes = list("abcdef")
    scores_df = pagerank(
        spark.createDataFrame(zip(nodes)), spark.createDataFrame(edges)
    )
    assert dict(scores_df.collect()) == pytest.approx(
        stationary_distribution(nodes, edges), rel=1e-6
    )


def test_pagerank_does_not_shuffle_all_nodes_every_iteration(spark, monkeypatch):
    rng, nodes = random.Random(0), range(2000)
    edges = [(0, node, 1) for node in nodes[1:500]] + [
        (node, rng.choice(nodes), 2) for node in nodes[500:1000]
    ]
    write_scratch = execution.write_scratch
    shuffled_row_counts = []

    def measure_and_write(df, path):
        shuffled_row_counts.append(count_shuffled_rows(df.select("*")))
        return write_scratch(df, path)

    monkeypatch.setattr(execution, "write_scratch", measure_and_write)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    scores_df = pagerank(
        spark.createDataFrame(zip(nodes)), spark.createDataFrame(edges)
    )
    assert dict(scores_df.collect()) == pytest.approx(
        stationary_distribution(nodes, edges), rel=1e-6
    )
    assert max(shuffled_row_counts) < 4 * len(nodes)


def test_song_pagerank_matches_stationary_distribution(spark, data_dir):
    nodes = run_sql(data_dir, "SELECT DISTINCT song_id FROM stored_songplays")[
        "song_id"
    ].to_pylist()
    edges = [
        list(row.values())[:3]
        for row in run_sql(data_dir, equivalent_sql(song_transitions)).to_pylist()
    ]
    assert dict(song_pagerank(spark, data_dir).collect()) == pytest.approx(
        stationary_distribution(nodes, edges), rel=1e-6
    )
