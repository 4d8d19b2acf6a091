"""The result of a machine learning job: its output rows and evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Model output and evaluation metrics. A metric is None if there is too little data to compute it."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Commit the rows as table `name` and the metrics as ``<name>_report``, and return the rows."""
        log.info("%s: %s", name, self.metrics)
        metric_columns = (
            F.lit(value).cast("double").alias(metric)
            for metric, value in self.metrics.items()
        )
        report = warehouse.spark.range(1, numPartitions=1).select(*metric_columns)
        transaction = warehouse.draft()
        written_tables = transaction.replace_all(
            {name: self.rows, f"{name}_report": report}
        )
        transaction.commit()
        return written_tables[name]
