"""Report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from roomreel.sources import files
from roomreel.sources.tables import publish

log = logging.getLogger(__name__)


def report_metrics(model_name: str, metrics: DataFrame, model_folder: str) -> None:
    """Log the single row of `metrics` and save it as the `quality` table in `model_folder`."""
    stored = publish(metrics, files.join(model_folder, "quality"))
    log.info("Quality of %s: %s", model_name, stored.first().asDict())
