"""Buyer segmentation using k-means on recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillflow.models.learned import ModelResult
from tillflow.sources.scratch import materialize

# Maps each feature to its source column in the buyer profile.
RFM_FEATURES = {"recency": "recency_days", "frequency": "orders", "spend": "amount"}


def segment_buyers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> ModelResult:
    """Assign each buyer a ``segment``. The summary holds each segment's size and centroid."""
    features = _standardise_features(profiles)
    if features.isEmpty():
        assigned = features.withColumn("segment", lit(0))
    else:
        vectors = features.withColumn("features", array_to_vector(array(*RFM_FEATURES)))
        model = KMeans(
            k=num_segments, seed=seed, maxIter=60, tol=5e-3, predictionCol="segment"
        ).fit(vectors)
        assigned = model.transform(vectors).drop("features")
    centroid_cols = [avg(name).alias(name) for name in RFM_FEATURES]
    return ModelResult(
        assigned,
        assigned.groupBy("segment").agg(count("*").alias("buyers"), *centroid_cols),
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Log-transform features so a reseller does not get its own segment, then standardise to weight them equally."""
    log_cols = [
        log1p(greatest(source, lit(0))).alias(name)
        for name, source in RFM_FEATURES.items()
    ]
    features = materialize(profiles.select("user_id", *log_cols), "buyer-points")
    stats = features.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in RFM_FEATURES
        ]
    )
    return features.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                RFM_FEATURES, stats.first(), strict=True
            )
        }
    )
