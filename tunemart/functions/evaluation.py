"""Expression helpers that avoid redundant JVM calls and repeated evaluation."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call; ``lit`` makes several calls per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so Catalyst does not inline it into every filter or lambda using it."""
    return F.explode(F.array(expr))
