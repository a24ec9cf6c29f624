"""Medallion layer names and the report a job returns after writing a layer."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from basketworks.operators.cleaning import preview

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYERS = (BRONZE, SILVER, GOLD)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerReport:
    """A job's output table, named metrics and preview rows."""

    table: DataFrame
    figures: dict[str, Any]
    preview: list[Row]


def report_layer(
    name: str,
    table: DataFrame,
    metrics: dict[str, Any],
    preview_columns: Sequence[str] = (),
) -> LayerReport:
    """Log a written layer's metrics and preview rows, and return its report."""
    report = LayerReport(table, metrics, preview(table, preview_columns).collect())
    logger.info("Stored %s: %s", name, metrics)
    for row in report.preview:
        logger.info("  %s", row)
    return report
