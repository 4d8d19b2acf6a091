import random
from contextlib import suppress

import numpy as np
import pytest

from tests.support.compare import rows, count_shuffled_rows, list_shuffle_files
from tunemart import execution
from tunemart.operators import sparse
from tunemart.operators.spectral import compute_spectral_vectors

ENTRY_SCHEMA = "row bigint, column bigint, weight double"


def to_dense_matrix(entries, row_count, column_count):
    matrix = np.zeros((row_count, column_count))
    for row, column, weight in entries:
        matrix[row, column] += weight
    return matrix


def collect_vectors(vectors_df):
    return np.array([row[-1] for row in rows(vectors_df)])


def test_matrix_product_handles_skew_empty_rows_and_duplicate_entries(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse, "INDICES_PER_BLOCK", 30)
    rng = random.Random(0)
    entries = [
        (rng.choice([7, rng.randrange(90)]), rng.randrange(300), rng.random())
        for _ in range(5000)
    ]
    weights = to_dense_matrix(entries, 101, 300)
    vectors = np.random.default_rng(0).random((101, 3))

    with sparse.block_matrix(
        spark.createDataFrame(entries, ENTRY_SCHEMA), 101, 300
    ) as matrix:
        product = matrix.there_and_back(
            matrix.pack(spark.createDataFrame(list(enumerate(vectors.tolist()))))
        )
        assert collect_vectors(matrix.unpack(product)) == pytest.approx(
            weights @ weights.T @ vectors, rel=1e-12
        )
        assert (
            max(
                count
                for _, count in rows(matrix.tiles.groupBy("stripe").sum("entries"))
            )
            < len(entries) / 4
        )
        assert (
            count_shuffled_rows(product)
            <= len(vectors) + matrix.first_stripes[-1] + 2 * matrix.tiles.count()
        )


def test_spectral_vectors_match_svd_when_dimensions_are_batched(spark, monkeypatch):
    monkeypatch.setattr(sparse, "VALUES_PER_STRIPE", 1)
    rng = random.Random(0)
    entries = [
        (row, column, rng.random())
        for row in range(40)
        for column in rng.sample(range(6), 2)
    ]
    weights = to_dense_matrix(entries, 40, 6)
    normalizers = [
        np.sqrt(degrees + degrees.mean())
        for degrees in (weights.sum(axis=1), weights.sum(axis=0))
    ]
    singular_vectors, singular_values, _ = np.linalg.svd(
        weights / np.outer(*normalizers), full_matrices=False
    )

    vectors_df, eigenvalues = compute_spectral_vectors(
        spark.createDataFrame(entries, ENTRY_SCHEMA), 6, 2
    )
    assert eigenvalues == pytest.approx(singular_values**2)
    assert np.abs(collect_vectors(vectors_df).T @ singular_vectors) == pytest.approx(
        np.eye(6), abs=1e-6
    )


def test_shuffle_files_do_not_accumulate_across_iterations(spark, monkeypatch):
    entries_df = spark.range(20_000).selectExpr(
        "id % 4000", "pmod(xxhash64(id), 4000)", "1.0d"
    )
    original_write = execution.write_scratch
    existing_files = list_shuffle_files(spark)
    shuffle_bytes = []

    def write_and_measure(*args):
        table = original_write(*args)
        shuffle_bytes.append(0)
        for path in list_shuffle_files(spark) - existing_files:
            with suppress(FileNotFoundError):
                shuffle_bytes[-1] += path.stat().st_size
        return table

    monkeypatch.setattr(execution, "write_scratch", write_and_measure)
    compute_spectral_vectors(entries_df, dimensions=32, passes=10)
    bytes_per_iteration = (
        2 * 20_000 * 32 * 8
    )  # One vector per entry for each of the two matrix multiplications.
    assert max(shuffle_bytes) < 1.5 * bytes_per_iteration


def test_shuffle_cleanup_config_is_restored_after_failure(spark):
    original_value = spark.conf.get(execution._SHUFFLE_CLEANUP_KEY)
    with pytest.raises(KeyError), execution.short_lived_shuffles(spark):
        raise KeyError
    assert spark.conf.get(execution._SHUFFLE_CLEANUP_KEY) == original_value == "false"
