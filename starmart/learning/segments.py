"""Buyer segments learned from behaviour instead of fixed spend tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from starmart.learning.features import feature_array, clipped_log1p, with_feature_vector
from starmart.runtime import materialize

_MEASURES = {
    "recency_z": "recency_days",
    "frequency_z": "order_count",
    "spend_z": "spend",
}


def cluster_buyers(
    measures: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on buyers' standardised log recency, frequency and spend; return these features and ``cluster``."""
    log_features = {name: clipped_log1p(measure) for name, measure in _MEASURES.items()}
    feature_stats = measures.agg(
        *(_spread(value).alias(name) for name, value in log_features.items())
    ).first()
    standardised = (
        _standardise(value, feature_stats[name]).alias(name)
        for name, value in log_features.items()
    )
    buyers = materialize(measures.select("customer_unique_id", *standardised))
    if not any(stats.varies for stats in feature_stats):
        return buyers.withColumn("cluster", lit(0))
    features = with_feature_vector(
        buyers.select("*", feature_array([col(name) for name in _MEASURES]))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    ).fit(features)
    return model.transform(features).select(*buyers.columns, "cluster")


def _spread(value: Column) -> Column:
    varies = F.min(value) < F.max(value)
    return struct(
        avg(value).alias("mean"),
        stddev_pop(value).alias("deviation"),
        varies.alias("varies"),
    )


def _standardise(value: Column, stats: Row) -> Column:
    return (value - stats.mean) / stats.deviation if stats.varies else lit(0.0)
