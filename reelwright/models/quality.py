"""Publish a model's output together with its evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from reelwright.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def publish_with_quality(
    warehouse: Warehouse, name: str, output: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Publish ``<name>`` and the one-row ``<name>_quality``, log that row and return the output."""
    published = warehouse.publish({name: output, f"{name}_quality": metrics})
    _log.info("Quality of %s: %s", name, published[f"{name}_quality"].first().asDict())
    return published[name]
