"""An exact edit-distance join that only compares strings sharing a segment.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged and near its original position
(Li et al., "Pass-Join", 2011). Candidates are therefore bucketed by segment. If a bucket is oversized, as when many
titles share a prefix, the same property holds for the remainder of each string, which is split again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.execution import materialize, materialize_with_metrics
from tunemart.operators.joins import skew_join, union_all

# A bucket is split again if it needs more than this many comparisons per string.
COMPARISONS_PER_TEXT = 64
# Each split can triple a bucket's rows, so after this many rounds the remaining strings are compared directly.
MAX_SPLIT_ROUNDS = 6


def edit_distance_join(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    query_col: str,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return the distinct pairs with equal `keys` and a Levenshtein ``distance`` of at most `max_edits`.

    An edit inserts, deletes or replaces one code point. Non-key column names must differ between the inputs.
    """
    probes = materialize(queries).withColumns(
        {"_bucket": F.xxhash64(*keys), "_rest": F.col(query_col)}
    )
    segments = materialize(targets).withColumns(
        {"_bucket": F.xxhash64(*keys), "_rest": F.col(target_col)}
    )
    candidate_dfs = []
    for split_round in range(1, MAX_SPLIT_ROUNDS + 1):
        probes = _bucket_by_segment(probes, _get_probe_positions(max_edits), max_edits)
        segments = _bucket_by_segment(
            segments,
            [(0, segment_index, 0) for segment_index in range(max_edits + 1)],
            max_edits,
        )
        oversized_buckets = (
            _find_oversized_buckets(probes, segments, max_edits)
            if split_round < MAX_SPLIT_ROUNDS
            else None
        )
        joinable_segments = (
            segments
            if oversized_buckets is None
            else skew_join(segments, oversized_buckets, ["_bucket"], "left_anti")
        )
        candidate_dfs.append(
            skew_join(
                probes.drop("_rest"),
                joinable_segments.drop("_rest"),
                ["_bucket", *keys],
            )
        )
        if oversized_buckets is None:
            break
        probes, segments = (
            materialize(
                skew_join(df, oversized_buckets, ["_bucket"], "left_semi").distinct()
            )
            for df in (probes, segments)
        )
    distance = F.levenshtein(query_col, target_col, max_edits)
    return (
        union_all(candidate_dfs)
        .drop("_bucket")
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _get_probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """List each ``(length difference, segment index, shift)`` at which a query can contain a match's unedited segment.

    At least one unedited segment has no more edits before it than segments before it, and likewise after it.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, segment_index, shift)
        for length_diff in offsets
        for segment_index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    ]


def _bucket_by_segment(
    df: DataFrame, positions: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Emit a row per valid position, removing that segment from ``_rest`` and hashing it into ``_bucket``."""
    positions_sql = ", ".join(
        f"named_struct('_extra', {e}, '_piece', {p}, '_shift', {s})"
        for e, p, s in positions
    )
    remainder = F.col("_rest")
    target_length = F.length("_rest") - F.col("_extra")

    def segment_start(segment_index: Column) -> Column:
        return (
            F.floor(segment_index * target_length / (max_edits + 1)) + F.col("_shift")
        ).cast("int")

    exploded_df = df.select("*", F.expr(f"inline(array({positions_sql}))")).withColumns(
        {
            "_length": target_length,
            "_start": segment_start(F.col("_piece")),
            "_end": segment_start(F.col("_piece") + 1),
        }
    )
    start, end = F.col("_start"), F.col("_end")
    updated_cols = {
        "_bucket": F.xxhash64(
            "_bucket", "_length", "_piece", F.substr(remainder, start + 1, end - start)
        ),
        "_rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
    }
    in_bounds = (F.col("_length") >= 0) & (start >= 0) & (end <= F.length(remainder))
    return exploded_df.filter(in_bounds).withColumns(updated_cols).select(*df.columns)


def _find_oversized_buckets(
    probes: DataFrame, segments: DataFrame, max_edits: int
) -> DataFrame | None:
    """Return the buckets that should be split again, or None if there are none.

    Targets with a very short remainder are not counted: such strings all match, so splitting would not help.
    """
    is_splittable = F.length("_rest") > max_edits
    tagged_df = probes.select("_bucket", F.lit(True).alias("is_probe")).unionByName(
        segments.filter(is_splittable).select("_bucket", F.lit(False).alias("is_probe"))
    )
    comparisons = F.count_if("is_probe").cast("double") * F.count_if(~F.col("is_probe"))
    bucket_costs = tagged_df.groupBy("_bucket").agg(
        (comparisons / F.count("*")).alias("per_text")
    )
    oversized_buckets, metrics = materialize_with_metrics(
        bucket_costs.filter(F.col("per_text") > COMPARISONS_PER_TEXT).select("_bucket"),
        buckets=F.count("*"),
    )
    return oversized_buckets if metrics["buckets"] else None
