"""The result type shared by all models."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillflow.sources.tables import overwrite_table

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's ``predictions`` and a small ``summary`` of its evaluation metrics or fitted parameters."""

    predictions: DataFrame
    summary: DataFrame

    def report(self, path: str) -> DataFrame:
        """Write the summary to ``path``, log it, and return the predictions."""
        for row in overwrite_table(self.summary, path).collect():
            log.info("%s: %s", path, row.asDict())
        return self.predictions
