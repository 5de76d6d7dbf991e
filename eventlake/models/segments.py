"""User segmentation with k-means on counts of views, clicks, purchases and other events."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, lit, log1p

from eventlake.functions.columns import all_not_null
from eventlake.sources.workspace import materialize

_COUNTED_TYPES = {"views": "view", "clicks": "click", "purchases": "purchase"}
_COUNTS = (*_COUNTED_TYPES, "others")
_SEEDS = (1, 2, 3)


def segment_users(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's event counts and `segment`, numbered from least to most active.

    Counts are log-transformed so that a few very active users do not dominate the clustering.
    Users with identical counts are fitted as one weighted point.
    """
    event_type = col("event_type")
    user_counts = materialize(
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                count_if(event_type == type_name).alias(name)
                for name, type_name in _COUNTED_TYPES.items()
            ),
            count_if(
                event_type.isNull() | ~event_type.isin(*_COUNTED_TYPES.values())
            ).alias("others"),
        )
    )
    features = array_to_vector(array(*(log1p(name) for name in _COUNTS))).alias(
        "features"
    )
    points = materialize(user_counts.groupBy(*_COUNTS).count()).select(
        features, "count"
    )
    num_points = points.count()
    if num_points < 2:
        return user_counts.withColumn("segment", lit(0))
    model = _fit_kmeans(points, min(num_segments, num_points))
    cluster_ranks = np.sum(model.clusterCenters(), axis=1).argsort().argsort()
    segment = lit(cluster_ranks.tolist())[col("prediction")].alias("segment")
    return model.transform(user_counts.select("*", features)).select(
        *user_counts.columns, segment
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with another seed if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=100, tol=0.01
        ).fit(points)
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            break
    return model
