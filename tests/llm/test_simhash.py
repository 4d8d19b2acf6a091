import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    SCHEMA,
    sort_nulls_first,
    edge_case_documents,
    generate_text,
)
from tests.support.compare import LARGE_DATA_CONF, configured, executed_plan, rows
from tunemart.llm import jobs
from tunemart.llm.pigeonring import Ring
from tunemart.llm.simhash import drop_near_duplicates, build_fingerprint_edges


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_components(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def expected_groups(documents):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    components = brute_force_components({value for _, value in fingerprints}, 2)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_ids = {
        group: min((i for i, value in rows_with_id if value in group), default=None)
        for group in components.values()
    }
    return sort_nulls_first(
        (doc_id, f"{value:016x}", min_ids[components[value]])
        for doc_id, value in fingerprints
    )


def test_groups_match_brute_force_comparison(spark, corpus_dir, documents):
    assert rows(jobs.near_duplicates(spark, corpus_dir)) == expected_groups(documents)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_pairs_within_hamming_distance_pass_chain_filter_and_share_refined_key(
    distance,
):
    ring = Ring(distance)
    starts = range(ring.segments)
    chains = [
        [ring.chain(start, budget) for budget in range(distance + 1)]
        for start in starts
    ]
    keys = [ring.refinements(start) for start in starts]
    for bits in (
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    ):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & chain).bit_count() <= budget
                for budget, chain in enumerate(chains[start])
            )
            and not all(diff_mask & key for key in keys[start])
            for start in starts
        )


@pytest.mark.parametrize("distance, crowded", [(2, 256), (2, 2), (3, 20)])
def test_skewed_buckets_preserve_connected_components(spark, distance, crowded):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    random_walk = [rng.getrandbits(64)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(2, 6)))
        for _ in range(900)
    }
    for _ in range(300):
        random_walk.append(
            random_walk[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints = cluster | set(random_walk)

    df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint bigint"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = [
            (left % 2**64, right % 2**64)
            for left, right in rows(build_fingerprint_edges(df, distance, crowded))
        ]
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    base_text = generate_text("base", 3000)
    docs = [
        *edge_case_documents(),
        (900, base_text, "en"),
        (901, base_text.upper(), "en"),
        (902, f"{base_text} more", "en"),
    ]
    deduplicated = rows(drop_near_duplicates(spark.createDataFrame(docs, SCHEMA)))
    groups = brute_force_components(
        {reference_fingerprint(text) for _, text, _ in docs}, 2
    )
    first_rows = {
        groups[reference_fingerprint(row[1])]: row
        for row in sort_nulls_first(docs)[::-1]
        if row[0] is not None
    }
    assert deduplicated == sort_nulls_first(
        [*first_rows.values(), (None, generate_text("no id"), "en")]
    )
    assert [doc_id for doc_id, _, _ in deduplicated if doc_id in (900, 901, 902)] == [
        900
    ]


def test_texts_are_shuffled_once(spark, odd_corpus):
    with configured(spark, LARGE_DATA_CONF):
        plan = executed_plan(
            drop_near_duplicates(jobs.read_table(spark, odd_corpus, "documents"))
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
