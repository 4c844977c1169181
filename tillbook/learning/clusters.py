"""Customer clustering, for comparison with the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import with_columns, named
from tillbook.storage.scratch import materialize

_FEATURE_COLUMNS = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary_value",
}


def customer_clusters(rfm: DataFrame, clusters: int = 6, seed: int = 0) -> DataFrame:
    """Cluster buyers with k-means on standardized, log-transformed RFM features.

    The log transform keeps a few very large buyers from dominating the clusters. ``distance`` is
    the Euclidean distance to the buyer's cluster centroid.
    """
    standardized = _standardize_features(materialize(rfm))
    if standardized.limit(2).count() < 2:
        return with_columns(standardized, cluster="0", distance="0D")

    vectors = standardized.withColumn(
        "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
    )
    k_means = KMeans(
        k=clusters, seed=seed, tol=1e-2, maxIter=50, predictionCol="cluster"
    )
    assignments = materialize(k_means.fit(vectors).transform(vectors).drop("features"))
    centroids = assignments.groupBy("cluster").agg(
        *named(**{f"mean_{z}": f"avg({z})" for z in _FEATURE_COLUMNS})
    )
    squared_distance = " + ".join(f"pow({z} - mean_{z}, 2)" for z in _FEATURE_COLUMNS)
    # There is one centroid per cluster, so the broadcast has at most `clusters` rows.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        *assignments.columns, *named(distance=f"sqrt({squared_distance})")
    )


def _standardize_features(rfm: DataFrame) -> DataFrame:
    log_exprs = {z: f"log1p({measure})" for z, measure in _FEATURE_COLUMNS.items()}
    stats = rfm.selectExpr(
        *(
            f"(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in log_exprs.values()
        )
    ).first()
    z_score_exprs = {
        z: f"({log_exprs[z]} - {mean!r}D) / {stddev!r}D" if has_variance else "0D"
        for z, (mean, stddev, has_variance) in zip(log_exprs, stats, strict=True)
    }
    return rfm.select("customer_id", "segment", *named(**z_score_exprs))
