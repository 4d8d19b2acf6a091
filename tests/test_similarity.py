"""Check the pruned similarity joins against brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support.compare import rows, count_shuffled_rows
from tunemart.operators import edit_join
from tunemart.operators.cooccurrence import find_similar_pairs, find_top_similar_items


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def assert_edit_join_correct(spark, queries, targets, max_edits):
    actual_df = edit_join.edit_distance_join(
        spark.createDataFrame(queries, "key int, query string"),
        spark.createDataFrame(targets, "key int, target string"),
        ["key"],
        "query",
        "target",
        max_edits,
    )
    pairs = (
        (key, q, t, edit_distance(q, t))
        for key, q in queries
        for target_key, t in targets
        if key == target_key
    )
    expected = sorted({pair for pair in pairs if pair[3] <= max_edits})
    assert expected
    assert rows(actual_df, "key", "query", "target", "distance") == expected


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_join_handles_short_strings_with_multibyte_characters(spark, max_edits):
    rng = random.Random(0)
    texts = [
        (rng.randrange(2), "".join(rng.choices("aé 🎵", k=rng.randint(0, 8))))
        for _ in range(400)
    ]
    assert_edit_join_correct(spark, texts[:200], texts[200:], max_edits)


def test_edit_join_handles_titles_with_common_prefix(spark):
    rng = random.Random(0)
    texts = [
        (1, "Sonata " + "".join(rng.choices("0123456", k=rng.randint(3, 5))))
        for _ in range(900)
    ]
    queries = [
        (1, text.replace("n", rng.choice(["n", "n", "", "nn"])))
        for _, text in texts[:300]
    ]
    assert_edit_join_correct(spark, queries, texts[300:], 2)


@pytest.fixture(scope="module")
def memberships(spark):
    """Return a group membership DataFrame and a mapping from each item to its groups.

    Group sizes are skewed: three groups contain most items, a few are medium-sized and many are small.
    """
    rng = random.Random(0)
    group_sizes = [300, 280, 200] + [25] * 6 + [rng.randint(1, 4) for _ in range(250)]
    pairs = [
        (group, f"item {item}")
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(300), size)
    ]
    item_groups = defaultdict(set)
    for group, item in pairs:
        item_groups[item].add(group)
    return (
        spark.createDataFrame(pairs + pairs[::7], "group int, name string"),
        item_groups,
    )


@pytest.mark.parametrize("narrow", [3, 100, 1000])
def test_top_similar_items_match_brute_force(memberships, narrow):
    df, item_groups = memberships
    expected = []
    for item, groups in item_groups.items():
        overlaps = (
            (len(groups & other), len(groups | other), name)
            for name, other in item_groups.items()
            if name != item
        )
        ranked = sorted(
            (-overlap / union_size, -overlap, name)
            for overlap, union_size, name in overlaps
            if overlap
        )
        expected += [
            (item, rank, name, -overlap, -score)
            for rank, (score, overlap, name) in enumerate(ranked[:4], 1)
        ]
    actual_df = find_top_similar_items(df, ["group"], "name", 4, narrow)
    assert rows(
        actual_df, "item", "place", "partner", "shared", "similarity"
    ) == sorted(expected)


@pytest.mark.parametrize("narrow", [3, 100, 1000])
def test_similar_pairs_match_brute_force(memberships, narrow):
    df, item_groups = memberships
    eligible = sorted(
        (item, groups) for item, groups in item_groups.items() if len(groups) >= 5
    )
    expected = [
        (a, b, len(x & y))
        for (a, x), (b, y) in combinations(eligible, 2)
        if 2 * len(x & y) >= len(x | y)
    ]
    actual_df = find_similar_pairs(df, ["group"], "name", Fraction(1, 2), 5, narrow)
    assert expected
    assert (
        rows(
            actual_df.selectExpr(
                "least(item, partner)", "greatest(item, partner)", "shared"
            )
        )
        == expected
    )


def test_groups_containing_every_item_avoid_quadratic_self_join(spark):
    """A full self-join would produce ten billion rows per group."""
    memberships_df = spark.range(100_000).selectExpr(
        "id AS name", "explode(array(-1, -2)) AS group"
    )
    actual_df = find_top_similar_items(memberships_df, ["group"], "name", 2)
    assert actual_df.count() == 200_000
    assert rows(actual_df.filter("item IN (1, 777)"), "item", "partner", "shared") == [
        (1, 0, 2),
        (1, 2, 2),
        (777, 0, 2),
        (777, 1, 2),
    ]


def test_shuffled_rows_scale_linearly_with_many_large_groups(spark):
    def measure_shuffled_rows(num_items):
        all_memberships_df = spark.range(num_items).selectExpr(
            "id AS name", "explode(sequence(1, 1000)) AS group"
        )
        df = all_memberships_df.filter("pmod(xxhash64(name, group), 20) = 0")
        top_items_df = find_top_similar_items(df, ["group"], "name", 10, narrow=16)
        return count_shuffled_rows(top_items_df), count_shuffled_rows(
            find_similar_pairs(df, ["group"], "name", Fraction(15, 100), 10, 16)
        )

    assert all(
        large < 4.5 * small
        for small, large in zip(
            measure_shuffled_rows(1000), measure_shuffled_rows(4000)
        )
    )
