"""Point-in-time URL filtering: apply blocklists and allowlists as of each capture's fetch time.

Domain ownership changes, so the current list can misclassify old captures. Each dated entry is valid until the next
entry for the same list and pattern, or until it expires.

The as-of join is an equi-join on pattern and time cell (a time bucket). Each interval uses the smallest cell size that
is at least its length, so it spans at most two cells. Intervals for one list and pattern do not overlap, so each cell
contains only a few. This bounds the join fan-out per capture regardless of the length of the pattern's history. No
window function runs over captures, so Spark can split a hot host across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.execution import materialize, materialize_with_metrics
from tunemart.functions.evaluation import evaluate_once
from tunemart.llm import urls
from tunemart.operators.joins import skew_join
from tunemart.operators.ordered import lead_value, apply_ordered_functions

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Time cell sizes grow by a factor of 16.
BITS_PER_CELL_SIZE = 4

_MAX_TIMESTAMP_MICROS = 1 << 62


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``[valid_from, valid_to)`` in epoch microseconds for each ``list_name``, ``pattern`` and ``action``.

    `entries` has ``list_name``, ``pattern``, ``action`` (one of `ACTIONS`), ``effective_at`` and, optionally,
    ``expires_at``. A pattern is a domain with an optional path, and also matches subdomains and subpaths. Entries
    missing a host, a known action or a date are dropped. A null list name is treated as an empty string. Duplicate
    entries are resolved by keeping the latest expiry.
    """
    pattern = F.col("pattern")
    action_rank = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    expiry = (
        _to_epoch_micros("expires_at")
        if "expires_at" in entries.columns
        else F.lit(None)
    )
    valid_entries = entries.filter(
        (urls.extract_host(pattern) != "")
        & (action_rank > 0)
        & F.isnotnull("effective_at")
    ).select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.concat_ws(
            "/",
            F.regexp_replace(urls.extract_host(pattern), r"^\*\.", ""),
            _split_path_segments(pattern),
        ).alias("pattern"),
        _to_epoch_micros("effective_at").alias("valid_from"),
        F.struct(
            action_rank.cast("int").alias("action"),
            F.coalesce(expiry, F.lit(_MAX_TIMESTAMP_MICROS)).alias("expiry"),
        ).alias("change"),
    )
    changes = materialize(
        valid_entries.groupBy("list_name", "pattern", "valid_from").agg(
            F.max("change").alias("change")
        )
    )
    ordered = apply_ordered_functions(
        changes,
        ["list_name", "pattern"],
        ["valid_from"],
        next=lead_value(F.col("valid_from")),
    )
    return ordered.select(
        "list_name",
        "pattern",
        F.element_at(F.lit(list(ACTIONS)), F.col("change.action")).alias("action"),
        "valid_from",
        F.least("next", "change.expiry").alias("valid_to"),
    ).filter("action != 'remove' AND valid_from < valid_to")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the best-matching list entry to each capture (``url``, ``fetched_at``).

    The entry's ``list_name``, ``pattern``, ``action`` and ``effective_at`` overwrite existing columns and are null if
    nothing matches. Precedence is longest domain, longest path, ``block`` over ``allow``, latest entry, then greatest
    list name. Captures with a null URL or timestamp are not blocked. Duplicate rows are preserved.
    """
    intervals, max_depths = materialize_with_metrics(
        _with_cell_sizes(build_validity_intervals(entries)),
        labels=F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))),
        segments=F.max(F.size(F.split("pattern", "/")) - 1),
    )
    cell_sizes = materialize(intervals.select("pattern", "cell_bits").distinct())
    cells = F.sequence(
        F.expr("shiftright(valid_from, cell_bits)"),
        F.expr("shiftright(valid_to - 1, cell_bits)"),
    )
    interval_cells = intervals.withColumn("cell", F.explode(cells))

    keyed_captures = captures.drop(
        "blocked", "list_name", "pattern", "action", "effective_at"
    ).select(
        F.struct("*").alias("row"),
        F.col("url").cast("string"),
        _to_epoch_micros("fetched_at").alias("time"),
    )
    candidates = _explode_url_patterns(
        keyed_captures.select("url", "time").dropna(),
        max_depths["labels"] or 1,
        max_depths["segments"] or 0,
    )
    probes = skew_join(candidates, cell_sizes, ["pattern"]).withColumn(
        "cell", F.expr("shiftright(time, cell_bits)")
    )
    matches = skew_join(
        probes, interval_cells, ["pattern", "cell_bits", "cell"]
    ).filter("valid_from <= time AND time < valid_to")
    best_entry = F.max(
        F.struct("labels", "segments", "action", "valid_from", "list_name", "pattern")
    ).alias("entry")

    return skew_join(
        keyed_captures,
        matches.groupBy("url", "time").agg(best_entry),
        ["url", "time"],
        "left",
    ).select(
        "row.*",
        F.col("entry.action").eqNullSafe("block").alias("blocked"),
        "entry.list_name",
        "entry.pattern",
        "entry.action",
        F.timestamp_micros("entry.valid_from").alias("effective_at"),
    )


def _to_epoch_micros(column_name: str) -> Column:
    return F.unix_micros(F.col(column_name).cast("timestamp"))


def _split_path_segments(url: Column) -> Column:
    return F.array_remove(F.split(urls.path(url), "/"), "")


def _with_cell_sizes(intervals: DataFrame) -> DataFrame:
    duration_bits = F.length(F.bin(F.col("valid_to") - F.col("valid_from")))
    rounded_bits = F.ceil(duration_bits / BITS_PER_CELL_SIZE) * BITS_PER_CELL_SIZE
    return intervals.withColumn(
        "cell_bits", F.least(rounded_bits, F.lit(63)).cast("int")
    )


def _explode_url_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into one row per candidate ``pattern``, up to the given domain and path depths."""
    host = urls.extract_host(F.col("url"))
    labels = F.when(urls.is_ip_address(host), F.array(host)).otherwise(
        F.split(host, r"\.")
    )
    parsed = F.struct(
        labels.alias("labels"), _split_path_segments(F.col("url")).alias("segments")
    )

    def explode_lengths(array_column: str, min_length: int, max_length: int) -> Column:
        return F.explode(
            F.sequence(
                F.lit(min_length), F.least(F.size(array_column), F.lit(max_length))
            )
        )

    domain = F.array_join(
        F.slice("parsed.labels", -F.col("labels"), F.col("labels")), "."
    )
    pattern = F.concat_ws("/", domain, F.slice("parsed.segments", 1, F.col("segments")))
    return (
        captures.withColumn("parsed", evaluate_once(parsed))
        .withColumn("labels", explode_lengths("parsed.labels", 1, max_labels))
        .withColumn("segments", explode_lengths("parsed.segments", 0, max_segments))
        .withColumn("pattern", pattern)
        .drop("parsed")
    )
