"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in a single task, which stalls when one user or session has a third of the
rows. `apply_ordered_functions` range-partitions large groups into slices at sampled boundaries, evaluates the
window in each slice, and adjusts the result with the contribution of the group's other slices. The rows are
shuffled once, as for a standard window. Sampling affects only the slice boundaries, not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunemart.execution import materialize, shuffle_partitions
from tunemart.functions.evaluation import evaluate_once

ROWS_PER_SLICE = 2_000_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
# Caps the size of the sample and both broadcasts, regardless of input size.
MAX_SLICES = 65_535

_GROUP = "_group"
_POSITION = "_position"
_CUTS = "_cuts"
_SLICE = "_slice"
_SALT = "_salt"


@dataclass(frozen=True)
class OrderedFunction:
    """A window function decomposed so that it can be evaluated per slice.

    within: computes the partial result for one slice, given the window over its rows.
    summary: an aggregate expression that summarizes a slice.
    carried: computes the contribution of other slices, given their summaries and the window over the group's slices.
    combine: merges the `within` and `carried` values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(within: Column, carried: Column) -> Column:
    return F.coalesce(within + carried, within, carried)


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def rank() -> OrderedFunction:
    """Rank each row as one plus the number of strictly earlier rows in its group. Ties are allowed."""
    return OrderedFunction(
        F.rank().over, F.count("*"), _sum_preceding_slices, _null_safe_add
    )


def running_total(value: Column) -> OrderedFunction:
    """Compute the cumulative sum of `value`, including the current row."""
    return OrderedFunction(
        F.sum(value).over, F.sum(value), _sum_preceding_slices, _null_safe_add
    )


def running_maximum(value: Column) -> OrderedFunction:
    """Compute the cumulative maximum of `value`, including the current row."""
    return OrderedFunction(
        F.max(value).over,
        F.max(value),
        lambda summary, slices: F.max(summary).over(
            slices.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.greatest,
    )


def group_size() -> OrderedFunction:
    """Count the rows in the group. Ties are allowed."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return OrderedFunction(
        lambda window: F.count("*").over(window.rowsBetween(*unbounded_frame)),
        F.count("*"),
        lambda summary, slices: F.sum(summary).over(
            slices.rowsBetween(*unbounded_frame)
        ),
        lambda within, carried: F.coalesce(carried, within),
    )


def previous(value: Column) -> OrderedFunction:
    """Get `value` from the previous row (lag), or null for the group's first row."""
    return _make_offset_function(value, F.lag, F.max_by)


def lead_value(value: Column) -> OrderedFunction:
    """Get `value` from the next row (lead), or null for the group's last row."""
    return _make_offset_function(value, F.lead, F.min_by)


def _make_offset_function(
    value: Column,
    offset_func: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> OrderedFunction:
    # The struct distinguishes an adjacent row with a null value from having no adjacent row in this slice.
    value_struct = F.struct(value.alias("value"))
    return OrderedFunction(
        offset_func(value_struct).over,
        boundary_agg(value_struct, _POSITION),
        lambda summary, slices: offset_func(summary).over(slices),
        lambda within, carried: F.coalesce(within, carried)["value"],
    )


def next_smaller(value: Column) -> OrderedFunction:
    """Get the group's largest `value` below the current row's.

    `value` must be numeric and the only sort key. Ties are allowed.
    """
    return OrderedFunction(
        lambda window: F.max(value).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.max(value),
        lambda summary, slices: F.lag(summary).over(slices),
        F.coalesce,
    )


def apply_ordered_functions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **functions: OrderedFunction,
) -> DataFrame:
    """Add a column for each of `functions`, partitioned by `keys` and sorted by `order` ascending.

    Negate a numeric column to sort it descending. The sort key must be unique within each group unless all
    functions allow ties. `df` is read more than once, so materialize it first if it is expensive to compute.
    """
    sort_cols = [
        F.col(column) if isinstance(column, str) else column for column in order
    ]
    sort_key = F.struct(
        *(column.alias(f"term_{index}") for index, column in enumerate(sort_cols))
    )
    keyed_df = df.withColumns({_GROUP: F.struct(*keys), _POSITION: sort_key})

    row_count = df.count()
    target_slice_count = max(
        SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        row_count // ROWS_PER_SLICE,
    )
    slice_count = min(target_slice_count, MAX_SLICES)
    boundaries = F.broadcast(
        _compute_slice_boundaries(keyed_df, row_count, slice_count)
    )

    summaries = (
        _with_slice_ids(keyed_df.join(boundaries, _GROUP), slice_count)
        .groupBy(_GROUP, _SLICE)
        .agg(*(function.summary.alias(name) for name, function in functions.items()))
    )
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carried_cols = {
        f"_carried_{name}": function.carried(F.col(name), cross_slice_window)
        for name, function in functions.items()
    }
    corrections = F.broadcast(summaries.withColumns(carried_cols).drop(*functions))

    # A long run of ties falls on a boundary. Tied rows are independent, so salt them to spread them across tasks.
    salt = F.when(F.col(_SLICE) % 2 == 1, F.xxhash64(*df.columns))
    slice_window = Window.partitionBy(*keys, _SLICE, _SALT).orderBy(*order)
    result_cols = {
        name: function.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, function in functions.items()
    }
    return (
        _with_slice_ids(keyed_df.join(boundaries, _GROUP, "left"), slice_count)
        .withColumn(_SALT, salt)
        .withColumns(
            {
                name: function.within(slice_window)
                for name, function in functions.items()
            }
        )
        .withColumn(_GROUP, F.struct(*keys))
        .join(corrections, [_GROUP, _SLICE], "left")
        .withColumns(result_cols)
        .select(*df.columns, *functions)
    )


def _with_slice_ids(df: DataFrame, slice_count: int) -> DataFrame:
    """Assign each row a slice id within its group, or null if the group has no boundaries.

    Even slices lie between boundaries, and odd slices contain the rows equal to a boundary. The binary search is
    unrolled so that it runs in generated code.
    """
    boundary_index = F.col(_SLICE)
    sort_key = F.col(_POSITION)
    df = df.withColumn(_SLICE, F.when(F.col(_CUTS).isNotNull(), 0))
    for step in (1 << bit for bit in reversed(range(slice_count.bit_length()))):
        is_past_boundary = F.get(_CUTS, boundary_index + (step - 1)) < sort_key
        df = df.withColumn(
            _SLICE,
            F.when(is_past_boundary, boundary_index + step).otherwise(boundary_index),
        )
    is_on_boundary = F.get(_CUTS, boundary_index).eqNullSafe(sort_key)
    # Evaluate once: the slice id becomes a join key, which Catalyst would trace back by inlining every search step.
    return df.withColumn(
        _SLICE, evaluate_once(2 * boundary_index + is_on_boundary.cast("int"))
    ).drop(_CUTS)


def _compute_slice_boundaries(
    df: DataFrame, row_count: int, slice_count: int
) -> DataFrame:
    """Sample the sorted slice boundaries of each group that is larger than one slice."""
    fraction = min(1.0, slice_count * SAMPLES_PER_SLICE / max(row_count, 1))
    sorted_samples = F.sort_array(F.collect_list(_POSITION))
    boundaries = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    return materialize(
        df.select(_GROUP, _POSITION)
        .sample(fraction, seed=0)
        .groupBy(_GROUP)
        .agg(F.slice(boundaries, 1, slice_count).alias(_CUTS))
        .filter(F.size(_CUTS) > 0)
    )
