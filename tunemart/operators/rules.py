"""Row-level validation rules. One definition drives filtering, quarantine reasons and reporting."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.cleaning import IDENTIFIER_PATTERN, matches


@dataclass(frozen=True)
class Rule:
    """A rule that reports `problem` for `column` when `broken` is true. A null condition is not a violation."""

    column: str
    problem: str
    broken: Column


def present(column: str) -> Rule:
    return Rule(column, "missing", F.col(column).isNull())


def non_empty(column: str) -> Rule:
    return Rule(column, "missing", F.col(column).isNull() | (F.col(column) == ""))


def max_length(column: str, max_chars: int) -> Rule:
    return Rule(column, "too_long", F.length(column) > max_chars)


def digits(column: str) -> Rule:
    return Rule(column, "not_a_number", ~matches(F.col(column), IDENTIFIER_PATTERN))


def fits(column: str, data_type: str) -> Rule:
    """Require that the value can be cast to `data_type`; decimals are first rounded half away from zero."""
    value = F.col(column)
    return Rule(
        column, "out_of_range", value.isNotNull() & value.try_cast(data_type).isNull()
    )


def _violates_any(rules: Sequence[Rule]) -> Column:
    return reduce(operator.or_, (rule.broken for rule in rules)).eqNullSafe(True)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.filter(~_violates_any(rules))


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break a rule, unchanged, with a ``reason`` such as ``year: out_of_range``."""
    reasons = (F.when(rule.broken, f"{rule.column}: {rule.problem}") for rule in rules)
    return df.filter(_violates_any(rules)).withColumn(
        "reason", F.concat_ws(", ", *reasons)
    )


def list_violations(
    df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per input row and violated rule, with `id_cols`, ``column_name`` and ``problem``."""
    rule_results = (
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.when(rule.broken, rule.problem).alias("problem"),
        )
        for rule in rules
    )
    return df.select(*id_cols, F.inline(F.array(*rule_results))).filter(
        F.col("problem").isNotNull()
    )


def count_violations(df: DataFrame, rules: Sequence[Rule], id_col: str) -> DataFrame:
    """Count the invalid rows for each validated column in a single pass over `df`.

    The output columns are ``rule_name``, ``rows_checked``, ``violations`` and the minimum `id_col` of the invalid rows.
    """
    summaries = []
    for column in dict.fromkeys(rule.column for rule in rules):
        is_invalid = _violates_any([rule for rule in rules if rule.column == column])
        summaries.append(
            F.struct(
                F.lit(column).alias("rule_name"),
                F.count("*").alias("rows_checked"),
                F.count_if(is_invalid).alias("violations"),
                F.min(F.when(is_invalid, F.col(id_col))).alias(id_col),
            )
        )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
