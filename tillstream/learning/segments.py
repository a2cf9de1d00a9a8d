"""Customer segmentation using k-means on frequency, spend and recency."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.folders import Folder, Location

# Log-transform purchases and spend so that an outlier such as a guest account does not form its own segment.
FEATURES = (
    "log1p(purchases)",
    "log1p(greatest(spend, 0))",
    "CAST(recency_days AS double)",
)

MODEL_FILE = "segments.json"


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and cluster centroids in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, activity: DataFrame, num_segments: int = 5, seed: int = 1
    ) -> SegmentModel:
        """Fit the model on the output of ``customer_activity``."""
        moments = (
            F.array(*(moment(F.expr(feature)) for feature in FEATURES))
            for moment in (F.avg, F.stddev_pop)
        )
        count, means, deviations = activity.agg(F.count("*"), *moments).first()
        if count == 0:
            origin = [0.0] * len(FEATURES)
            return cls(origin, origin, [origin])
        scaler = cls(means, deviations, [])
        feature_vectors = activity.select(
            array_to_vector(F.expr(f"array({', '.join(scaler._scaled())})")).alias(
                "features"
            )
        )
        kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(
            feature_vectors
        )
        return replace(
            scaler,
            centres=sorted(centre.tolist() for centre in kmeans_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: Location) -> SegmentModel:
        return cls(**json.loads(Folder(spark, location).read_text(MODEL_FILE)))

    def save(self, spark: SparkSession, location: Location) -> None:
        """Save the model to a directory that does not already contain one."""
        Folder(spark, location).add_text(MODEL_FILE, json.dumps(asdict(self)))

    def assign(self, activity: DataFrame) -> DataFrame:
        """Add the ``segment`` with the nearest centroid. Also works for customers not seen during training."""
        distances = ", ".join(
            " + ".join(
                f"pow({feature} - {value!r}d, 2)"
                for feature, value in zip(self._scaled(), centre)
            )
            for centre in self.centres
        )
        nearest = "int(array_position(distances, array_min(distances)) - 1) AS segment"
        return activity.selectExpr("*", f"array({distances}) AS distances").selectExpr(
            *activity.columns, nearest
        )

    def _scaled(self) -> list[str]:
        return [
            f"({feature} - {mean!r}d) / {deviation!r}d" if deviation > 1e-12 else "0d"
            for feature, mean, deviation in zip(FEATURES, self.means, self.deviations)
        ]
