"""Low-dimensional embeddings for the rows of a large sparse matrix, using randomized subspace iteration.

All multiplications are blockwise, so no single node holds the full vocabulary or factor matrix. Only
``dimensions`` by ``dimensions`` matrices are collected to the driver (Halko, Martinsson and Tropp, 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.execution import (
    materialize,
    run_concurrently,
    short_lived_shuffles,
    staging_table,
)
from tunemart.functions.evaluation import evaluate_once
from tunemart.operators.numbering import number_rows
from tunemart.operators.sparse import BlockMatrix, block_matrix

# Singular values below this fraction of the largest are treated as numerical noise.
NOISE_LEVEL = 1e-7


def compute_spectral_vectors(
    entries: DataFrame, dimensions: int, passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Compute the leading singular vectors and values of a matrix of positive ``(row, column, weight)`` entries.

    Returns each ``row`` with its ``degree`` and ``vector``, and the squared singular values in descending order.
    Rows that share the same columns get vectors with the same direction. Entries are first divided by the
    square roots of their row and column degrees. Each degree is regularized by adding the mean degree, so that
    small, weakly connected components do not dominate the leading singular vectors (Qin and Rohe, 2013).

    Each pass treats dimensions independently, so large matrices are processed in batches of dimensions. Only
    the shuffle files for one pass over one batch are on disk at a time.
    """
    spark = entries.sparkSession
    last_inputs = []
    last_outputs = []
    with short_lived_shuffles(spark), ExitStack() as result_stack:
        with _build_normalized_matrix(entries) as (matrix, rows_df):
            for start_dim in range(0, dimensions, matrix.max_width):
                # Hash-based random initialization is deterministic across runs and task retries.
                init_exprs = (
                    f"xxhash64(name, {dim}) / 9.2e18"
                    for dim in range(dimensions)[
                        start_dim : start_dim + matrix.max_width
                    ]
                )
                vectors_df = matrix.pack(
                    rows_df.select("row_index", F.array(*map(F.expr, init_exprs)))
                )
                with ExitStack() as iteration_stack:
                    for _ in range(passes - 1):
                        vectors_df = matrix.there_and_back(
                            iteration_stack.enter_context(staging_table(vectors_df))
                        )
                    last_inputs.append(
                        result_stack.enter_context(staging_table(vectors_df))
                    )
                last_outputs.append(
                    result_stack.enter_context(
                        staging_table(matrix.there_and_back(last_inputs[-1]))
                    )
                )

        # The last pass is linear, so the transform that orthonormalizes its input can be applied to its output instead.
        input_gram, output_gram = (
            _compute_gram_matrix(matrix.unpack(*parts), dimensions)
            for parts in (last_inputs, last_outputs)
        )
        basis_transform, _ = _compute_whitening_transform(input_gram)
        component_transform, eigenvalues = _compute_whitening_transform(
            basis_transform.T @ output_gram @ basis_transform
        )
        embeddings_df = materialize(
            _multiply_by_matrix(
                matrix.unpack(*last_outputs), basis_transform @ component_transform
            )
        )
    joined_df = rows_df.join(embeddings_df.toDF("row_index", "vector"), "row_index")
    return joined_df.select(F.col("name").alias("row"), "degree", "vector"), eigenvalues


def normalize_vectors(df: DataFrame, column: str) -> DataFrame:
    """L2-normalize the vectors in `column`. Zero vectors are left unchanged."""
    norm = F.sqrt(F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.transform(
        column, lambda x: F.coalesce(F.try_divide(x, F.col("_length")), F.lit(0.0))
    )
    return (
        df.withColumn("_length", evaluate_once(norm))
        .withColumn(column, normalized)
        .drop("_length")
    )


@contextmanager
def _build_normalized_matrix(
    entries: DataFrame,
) -> Iterator[tuple[BlockMatrix, DataFrame]]:
    """Yield the degree-normalized matrix and a DataFrame of each row's ``row_index``, ``name`` and ``degree``.

    Until indices are assigned, rows and columns are keyed by 64-bit hashes, which are far cheaper to shuffle than
    their names. Each staging table is dropped as soon as the next one is written.
    """
    spark = entries.sparkSession
    entries_df = entries.toDF("name", "column", "weight")
    hash_columns = {"row": F.xxhash64("name"), "column": F.xxhash64("column")}

    def compute_degrees(df: DataFrame, *keys: str) -> tuple[DataFrame, int]:
        degrees_df = df.groupBy(*keys).agg(
            F.sum("weight").cast("double").alias("degree")
        )
        indexed_df = number_rows(degrees_df, f"{keys[0]}_index", after=-1)
        mean_degree, count = indexed_df.agg(F.avg("degree"), F.count("*")).first()
        return (
            indexed_df.withColumn(
                f"{keys[0]}_damper", F.sqrt(F.col("degree") + mean_degree)
            ),
            count,
        )

    with ExitStack() as matrix_stack:
        with ExitStack() as staging_stack:
            with staging_table(entries_df.withColumns(hash_columns)) as hashed_df:
                degree_jobs = partial(
                    compute_degrees, hashed_df, "row", "name"
                ), partial(compute_degrees, hashed_df, "column")
                (rows_df, row_count), (columns_df, column_count) = run_concurrently(
                    spark, *degree_jobs
                )
                weight = (
                    F.col("weight") / F.col("row_damper") / F.col("column_damper")
                ).alias("weight")
                joined_df = hashed_df.join(rows_df, "row").join(columns_df, "column")
                normalized_df = staging_stack.enter_context(
                    staging_table(joined_df.select("row_index", "column_index", weight))
                )
            matrix = matrix_stack.enter_context(
                block_matrix(normalized_df, row_count, column_count)
            )
        yield matrix, rows_df


def _as_matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, dimensions)


def _compute_gram_matrix(vectors_df: DataFrame, dimensions: int) -> np.ndarray:
    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            values = _as_matrix(batch, dimensions)
            partial_gram += values.T @ values
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    gram = np.zeros((dimensions, dimensions))
    partial_sums_df = vectors_df.select("vector").mapInArrow(
        compute_partition_gram, "cell bigint, product double"
    )
    for flat_index, value in partial_sums_df.groupBy("cell").sum("product").collect():
        gram.flat[flat_index] = value
    return gram


def _compute_whitening_transform(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the transform that orthonormalizes columns with this Gram matrix, and their singular values.

    Both are ordered by descending singular value.
    """
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    singular_values = np.sqrt(eigenvalues)
    is_significant = singular_values > NOISE_LEVEL * singular_values[0]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(gram))]
    )
    return (
        eigenvectors
        * np.divide(
            signs, singular_values, out=np.zeros(len(gram)), where=is_significant
        ),
        singular_values * is_significant,
    )


def _multiply_by_matrix(vectors_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = pa.FixedSizeListArray.from_arrays(
                (_as_matrix(batch, len(matrix)) @ matrix).ravel(), len(matrix)
            )
            yield pa.record_batch(
                {
                    "index": batch["index"],
                    "vector": product.cast(pa.list_(pa.float64())),
                }
            )

    return vectors_df.mapInArrow(multiply_batches, vectors_df.schema)
