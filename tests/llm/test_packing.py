import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.corpus import ids_crc32, sort_nulls_first, library, packed, generate_text
from tests.support.compare import rows
from tunemart.llm import jobs
from tunemart.llm.bins import best_fit_decreasing, lower_bound
from tunemart.llm.packing import (
    attach_token_ids,
    tokenize_and_split,
    sequence_count_lower_bound,
    assemble_sequences,
    pack_pieces,
)
from tunemart.llm.vocabulary import get_vocabulary_path


def validate_and_count_sequences(plan_df, capacity):
    """Assert that every sequence is contiguous and within `capacity`, and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(plan_df, "sequence_id", "offset", "length"):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert (
            list(offsets) == list(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )
    return len(sequences)


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 25).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=8)
        )
    )
)
def test_lower_bound_never_exceeds_optimum_and_best_fit_picks_tightest_bin(problem):
    capacity, lengths = problem
    assert lower_bound(
        np.bincount(np.array(lengths, int)), capacity
    ) <= optimal_bin_count(lengths, capacity)

    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(lengths, int), capacity), lengths)
    ) == sorted(loads)


@pytest.mark.parametrize(
    "lengths, bound", [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.bincount(lengths), 100) == bound > -(-sum(lengths) // 100)


def test_documents_are_split_only_when_needed_and_packed_near_lower_bound(
    spark, corpus_dir, documents
):
    expected = []
    for doc_id, text in documents:
        ids = [*library(jobs.BYTE_VOCABULARY)(text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, ids_crc32(ids[start:end]))
            )
    plan_df = jobs.pack_documents(spark, corpus_dir)
    assert rows(
        plan_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_nulls_first(expected)
    assert (
        validate_and_count_sequences(plan_df, 1024)
        <= 1.005 * sequence_count_lower_bound(plan_df, 1024) + 1
    )


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(0)
    pieces_df = spark.createDataFrame(
        [(rng.randint(20, 48), "old") for _ in range(600)], "length int, offset string"
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, partition_size=20, exchanges=count)
        for count in (0, 2)
    )
    assert rows(exchanged_df, "length") == rows(pieces_df, "length")
    assert validate_and_count_sequences(
        exchanged_df, 100
    ) < validate_and_count_sequences(baseline_df, 100)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(1)
    pieces = [(doc_id, rng.choice([20, 35, 48, 100])) for doc_id in range(200)] + [
        (None, 35)
    ] * 9

    def get_assignments(records, num_partitions):
        df = spark.createDataFrame(records, "doc_id bigint, length int").repartition(
            num_partitions
        )
        return rows(
            pack_pieces(df, 100, partition_size=30, exchanges=1),
            "sequence_id",
            "offset",
            "doc_id",
        )

    assert get_assignments(pieces, 1) == get_assignments(pieces[::-1], 7)


@pytest.mark.parametrize(
    "lengths, certified",
    [([6, 6, 6], [6, 6, 6]), ([10, 4, 4, 3, 3, 3, 3], [10])],
    ids=["bound met", "bound missed"],
)
def test_underfilled_sequence_is_certified_only_when_lower_bound_is_met(
    spark, lengths, certified
):
    plan_df = pack_pieces(
        spark.createDataFrame([(length,) for length in lengths], "length int"), 10
    )
    assert [
        length for (length,) in rows(plan_df.filter("certified"), "length")
    ] == certified


@pytest.mark.parametrize("length", [None, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="1 to 10 tokens"):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), 10)


def test_attach_token_ids_requires_pieces_matching_the_plan(spark):
    pieces = [
        (None, 0, 1, packed([5])),
        (None, 0, 1, packed([5])),
        (1, 0, 1, packed([6])),
        (1, 0, 1, packed([7])),
    ]
    pieces_df = spark.createDataFrame(
        pieces, "doc_id bigint, piece int, length bigint, ids binary"
    )
    plan_df = pieces_df.selectExpr(
        "doc_id", "piece", "length", "crc32(ids) AS ids_crc32", "'clash' AS key"
    )
    assert rows(attach_token_ids(plan_df, pieces_df), *pieces_df.columns) == pieces
    with pytest.raises(PySparkException, match="not those that were packed"):
        attach_token_ids(plan_df, pieces_df.dropna()).collect()


def test_sequences_concatenate_document_token_ids(spark):
    texts = [generate_text(i, 1 + i) for i in range(12)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sequences_df = assemble_sequences(
        pack_pieces(
            tokenize_and_split(df, get_vocabulary_path(jobs.BYTE_VOCABULARY), 64, 0), 64
        )
    )
    actual = rows(sequences_df, "doc_ids", "ids")
    assert sorted(doc_id for doc_ids, _ in actual for doc_id in doc_ids) == list(
        range(12)
    )
    for doc_ids, ids in actual:
        assert ids == b"".join(
            packed([*library(jobs.BYTE_VOCABULARY)(texts[doc_id]), 0])
            for doc_id in doc_ids
        )
