"""Results of evaluating a model on a holdout set."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.sources.folders import Folder, Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions with model and baseline scores for ``metric`` on the same test set (None if it is empty)."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None
    test_rows: int

    def report(self, output: Location) -> None:
        """Log the model and baseline scores, and write them to ``scores.json`` in a new ``output`` directory."""
        scores = {
            name: getattr(self, name)
            for name in ("metric", "model", "baseline", "test_rows")
        }
        log.info(
            "%(metric)s on %(test_rows)d test rows: model %(model)s, baseline %(baseline)s",
            scores,
        )
        Folder(self.predictions.sparkSession, output).add_text(
            "scores.json", json.dumps(scores)
        )
