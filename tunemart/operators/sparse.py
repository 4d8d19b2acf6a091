"""Repeated multiplication of a large sparse matrix by dense vectors.

A join-and-aggregate approach shuffles a row for nearly every entry on each multiplication. Instead, indices are
partitioned into blocks, and the entries of each (row block, column block) pair are packed once into a tile. The
tiles of a row block are cached together as a stripe, or split across several stripes if a hot row causes skew.
Each task multiplies one stripe and emits one partial sum per column present in that stripe.

Between multiplications, vectors are stored as DataFrames of packed, additive *pieces*. A piece holds ``width``
values for each of the given ``positions`` in a ``block``, or for the entire block if ``positions`` is null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tunemart.execution import cached, ship_package, staging_table
from tunemart.functions.evaluation import array_literal
from tunemart.operators.joins import union_all

# These three limits bound per-task memory. Larger matrices are split into more blocks.
ENTRIES_PER_STRIPE = 4_000_000
INDICES_PER_BLOCK = 250_000
VALUES_PER_STRIPE = 16_000_000
# With narrower vectors, reading the matrix would cost more than multiplying it.
MIN_WIDTH = 4

_TILE_SCHEMA = "row_block int, block int, entries bigint, rows binary, slots binary, columns binary, weights binary"
_PIECE_SCHEMA = "stripe int, block int, width int, positions binary, values binary"
_ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}


@dataclass(frozen=True)
class BlockMatrix:
    """A sparse matrix built by `block_matrix`. Index ``i`` is at position ``i // blocks`` of block ``i % blocks``.

    first_stripes: the first stripe ID of each row block, followed by the total stripe count.
    max_width: the recommended maximum number of values per index in a single multiplication.
    """

    tiles: DataFrame
    row_sizes: list[int]
    column_sizes: list[int]
    first_stripes: list[int]
    max_width: int

    def pack(self, vectors_df: DataFrame) -> DataFrame:
        """Pack a DataFrame of (row index, array of doubles) into pieces."""
        num_blocks = len(self.row_sizes)
        blocked_df = vectors_df.toDF("index", "vector").select(
            *_place("index", num_blocks), "vector"
        )
        return self._by_block(blocked_df).applyInArrow(
            _make_arrow_function(_pack_vectors, self.row_sizes), _PIECE_SCHEMA
        )

    def filled(self, value: float) -> DataFrame:
        """Return the pieces of a constant vector with `value` in every row. Each piece stores the value only once."""
        blocks_df = self.tiles.sparkSession.range(len(self.row_sizes), numPartitions=1)
        pieces_df = blocks_df.selectExpr(
            "int(NULL) AS stripe",
            "int(id) AS block",
            "1 AS width",
            "binary(NULL) AS positions",
        )
        return pieces_df.withColumn("values", F.lit(np.float64(value).tobytes()))

    def unpack(self, *parts: DataFrame) -> DataFrame:
        """Return each row ``index`` with its values from all `parts` concatenated into a ``vector``. Reads no tiles."""
        tagged_df = union_all(
            pieces_df.withColumn("part", F.lit(part_id))
            for part_id, pieces_df in enumerate(parts)
        )
        return self._by_block(tagged_df).applyInArrow(
            _make_arrow_function(_unpack_vectors, self.row_sizes),
            "index bigint, vector array<double>",
        )

    def spread(self, row_pieces_df: DataFrame) -> DataFrame:
        """Compute ``A.T @ X``: for each column, the weighted sum of its rows' vectors."""
        start_stripe, end_stripe = (
            _get_first_stripe(self.first_stripes, F.col("block") + offset)
            for offset in (0, 1)
        )
        return self._with_tiles(
            row_pieces_df.withColumn(
                "stripe", F.explode(F.sequence(start_stripe, end_stripe - 1))
            ),
            _compute_partial_column_sums,
        )

    def there_and_back(self, row_pieces_df: DataFrame) -> DataFrame:
        """Compute ``A @ A.T @ X``: for each row, the weighted sum of its columns' vectors from `spread`."""
        column_sums_df = self._by_block(self.spread(row_pieces_df)).applyInArrow(
            _make_arrow_function(_reduce_column_sums, self.column_sizes), _PIECE_SCHEMA
        )
        return self._with_tiles(column_sums_df, _compute_row_sums)

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(len(self.row_sizes), "block").groupBy("block")

    def _with_tiles(
        self, pieces_df: DataFrame, product: Callable[..., pa.Table]
    ) -> DataFrame:
        multiply = partial(product, self.row_sizes)
        pieces_by_stripe = pieces_df.repartitionById(
            self.first_stripes[-1], "stripe"
        ).groupBy("stripe")
        return (
            self.tiles.groupBy("stripe")
            .cogroup(pieces_by_stripe)
            .applyInArrow(lambda tiles, pieces: multiply(tiles, pieces), _PIECE_SCHEMA)
        )


@contextmanager
def block_matrix(
    entries: DataFrame, row_count: int, column_count: int
) -> Iterator[BlockMatrix]:
    """Yield a `BlockMatrix`, cached for the ``with`` block, from materialized ``(row, column, weight)`` entries.

    Indices are zero-based and duplicate entries are summed. Multiplications do not rescan `entries`. Only one
    count per block is collected to the driver.
    """
    spark = entries.sparkSession
    entries = entries.toDF("row", "column", "weight").dropna()
    ship_package(spark)
    entry_count = entries.count()
    parallelism = spark.sparkContext.defaultParallelism
    min_blocks = max(
        entry_count / ENTRIES_PER_STRIPE,
        max(row_count, column_count) / INDICES_PER_BLOCK,
        1,
    )
    num_blocks = parallelism * math.ceil(min_blocks / parallelism)
    stripe_size = entry_count // num_blocks + 1
    block_sizes = (
        [len(range(block, count, num_blocks)) for block in range(num_blocks)]
        for count in (row_count, column_count)
    )

    (row_block, row_position), (column_block, column_position) = _place(
        "row", num_blocks
    ), _place("column", num_blocks)
    # Encode both block IDs in one tile ID, because Spark sorts much faster on one numeric key than on two.
    keyed_df = entries.select(
        (row_block.cast("bigint") * num_blocks + column_block).alias("tile"),
        row_position,
        column_position,
        "weight",
    )
    with staging_table(
        keyed_df.groupBy("tile").applyInArrow(
            _make_arrow_function(_build_tile, num_blocks), _TILE_SCHEMA
        )
    ) as tiles_df:
        entries_per_block = dict(tiles_df.groupBy("row_block").sum("entries").collect())
        stripe_counts = (
            max(round(entries_per_block.get(block, 0) / stripe_size), 1)
            for block in range(num_blocks)
        )
        first_stripes = list(accumulate(stripe_counts, initial=0))
        start_stripe, end_stripe = (
            _get_first_stripe(first_stripes, F.col("row_block") + offset)
            for offset in (0, 1)
        )
        striped_df = tiles_df.withColumn(
            "stripe", start_stripe + F.col("block") % (end_stripe - start_stripe)
        )
        with cached(
            striped_df.repartitionById(
                first_stripes[-1], "stripe"
            ).sortWithinPartitions("stripe")
        ) as cached_df:
            cached_df.count()
            yield BlockMatrix(
                cached_df,
                *block_sizes,
                first_stripes,
                max(VALUES_PER_STRIPE // stripe_size, MIN_WIDTH),
            )


def _place(index: str, blocks: int) -> tuple[Column, Column]:
    """Return an index's ``block`` and its position within that block, the latter aliased as `index`."""
    return (F.col(index) % blocks).cast("int").alias("block"), F.expr(
        f"{index} div {blocks}"
    ).cast("int").alias(index)


def _get_first_stripe(first_stripes: list[int], block: Column) -> Column:
    return F.get(array_literal(first_stripes, "array<int>"), block)


def _make_arrow_function(
    func: Callable[..., pa.Table], *args: object
) -> Callable[[pa.Table], pa.Table]:
    """Bind `args` in a single-argument wrapper, because Spark inspects the signature to decide what to pass."""
    return lambda group: func(*args, group)


def _table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def _decode_records(table: pa.Table) -> list[dict]:
    """Decode tiles or pieces into dicts, exposing binary columns as zero-copy NumPy arrays."""

    def decode_value(name: str, scalar: pa.Scalar) -> np.ndarray | int | None:
        if not (isinstance(scalar, pa.BinaryScalar) and scalar.is_valid):
            return scalar.as_py()
        return np.frombuffer(
            scalar.as_buffer(),
            np.float64 if name in ("weights", "values") else np.int32,
        )

    return [
        {
            name: decode_value(name, scalar)
            for name, scalar in zip(table.column_names, row)
        }
        for row in zip(*table.columns)
    ]


def _piece(
    stripe: int | None, block: int, positions: np.ndarray | None, values: np.ndarray
) -> tuple:
    return (
        stripe,
        block,
        len(values),
        None if positions is None else positions.tobytes(),
        values.tobytes(),
    )


def _build_tile(blocks: int, entries: pa.Table) -> pa.Table:
    """Pack entries into a tile: its distinct columns, plus each entry's row, slot in those columns and weight."""
    columns, slots = np.unique(entries["column"].to_numpy(), return_inverse=True)
    arrays = (
        entries["row"].to_numpy(),
        slots.astype(np.int32),
        columns,
        entries["weight"].to_numpy().astype(np.float64),
    )
    block_ids = divmod(entries["tile"][0].as_py(), blocks)
    return _table(
        _TILE_SCHEMA,
        [(*block_ids, len(entries), *(array.tobytes() for array in arrays))],
    )


def _sum_pieces(sizes: list[int], pieces: list[dict]) -> np.ndarray:
    """Sum one block's pieces into a dense array of shape ``(width, block size)``."""
    total = np.zeros((pieces[0]["width"], sizes[pieces[0]["block"]]))
    for piece in pieces:
        positions = (
            slice(None)
            if piece["positions"] is None
            else piece["positions"].astype(np.intp)
        )
        for sums, values in zip(total, piece["values"].reshape(len(total), -1)):
            sums[positions] += values
    return total


def _sparse_multiply(
    vectors: np.ndarray,
    source_indices: np.ndarray,
    target_indices: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted sum of source values for every target index from 0 to the largest one given."""
    source_indices, target_indices = source_indices.astype(
        np.intp
    ), target_indices.astype(np.intp)
    return np.stack(
        [
            np.bincount(target_indices, weights * values.take(source_indices))
            for values in vectors
        ]
    )


def _pack_vectors(sizes: list[int], rows: pa.Table) -> pa.Table:
    block = rows["block"][0].as_py()
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    dense_block = np.zeros((sizes[block], len(values) // len(rows)))
    dense_block[rows["index"].to_numpy()] = values.reshape(len(rows), -1)
    return _table(_PIECE_SCHEMA, [_piece(None, block, None, dense_block.T)])


def _unpack_vectors(sizes: list[int], sent: pa.Table) -> pa.Table:
    pieces = _decode_records(sent)
    part_ids = sorted({piece["part"] for piece in pieces})
    dense_block = np.concatenate(
        [
            _sum_pieces(sizes, [piece for piece in pieces if piece["part"] == part_id])
            for part_id in part_ids
        ]
    ).T
    vectors = pa.ListArray.from_arrays(
        np.arange(len(dense_block) + 1, dtype=np.int32) * dense_block.shape[1],
        dense_block.ravel(),
    )
    return pa.table(
        {
            "index": np.arange(len(dense_block)) * len(sizes) + pieces[0]["block"],
            "vector": vectors,
        }
    )


def _compute_partial_column_sums(
    sizes: list[int], stripe: pa.Table, sent: pa.Table
) -> pa.Table:
    if not len(sent):
        return _table(_PIECE_SCHEMA, [])
    vectors = _sum_pieces(sizes, _decode_records(sent))

    def compute_column_sums(tile: dict) -> tuple:
        sums = _sparse_multiply(vectors, tile["rows"], tile["slots"], tile["weights"])
        return _piece(tile["stripe"], tile["block"], tile["columns"], sums)

    return _table(_PIECE_SCHEMA, map(compute_column_sums, _decode_records(stripe)))


def _reduce_column_sums(sizes: list[int], sent: pa.Table) -> pa.Table:
    """Reduce the partial sums and return, for each stripe, the totals of only the columns present in it.

    Positions are omitted because the stripe's tiles already store them.
    """
    pieces = _decode_records(sent)
    column_sums = _sum_pieces(sizes, pieces)
    reduced_pieces = (
        _piece(
            piece["stripe"],
            piece["block"],
            None,
            column_sums.take(piece["positions"], 1),
        )
        for piece in pieces
    )
    return _table(_PIECE_SCHEMA, reduced_pieces)


def _compute_row_sums(
    sizes: list[int], stripe: pa.Table, answers: pa.Table
) -> pa.Table:
    tiles = _decode_records(stripe)
    column_sums = {
        piece["block"]: piece["values"] for piece in _decode_records(answers)
    }
    block = tiles[0]["row_block"]
    width = answers["width"][0].as_py()
    row_sums = np.zeros((width, sizes[block]))
    for tile in tiles:
        tile_sums = _sparse_multiply(
            column_sums[tile["block"]].reshape(width, -1),
            tile["slots"],
            tile["rows"],
            tile["weights"],
        )
        row_sums[:, : tile_sums.shape[1]] += tile_sums
    return _table(_PIECE_SCHEMA, [_piece(None, block, None, row_sums)])
