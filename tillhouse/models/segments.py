"""K-means customer segmentation on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import customer_rfm_metrics
from tillhouse.runtime import materialize

_MEASURES = ("recency_days", "order_count", "revenue")
_MAX_FIT_ATTEMPTS = 8


def customer_segments(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 1 in descending order of spend.

    Features are log-transformed, with negative revenue clipped to 0, and standardised so that
    neither their scales nor a few very large accounts dominate the distances.
    """
    rfm_df = materialize(customer_rfm_metrics(sales), "rfm")
    log_df = rfm_df.withColumns(
        {f"_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES}
    )
    feature_cols = [f"_{name}" for name in _MEASURES]
    num_segments = log_df.select(*feature_cols).distinct().limit(num_segments).count()
    if num_segments < 2:
        return rfm_df.withColumn("segment", F.lit(1))

    stats = log_df.select(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    scaled = {
        name: (F.col(name) - mean) / (std or 1)
        for name, (mean, std) in zip(feature_cols, stats, strict=True)
    }
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(log_df.withColumns(scaled))
    model = _fit_kmeans(features_df, num_segments)

    centroids = model.clusterCenters()
    by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: -centroids[cluster][_MEASURES.index("revenue")],
    )
    labels = F.lit([by_spend.index(cluster) + 1 for cluster in range(len(centroids))])
    return model.transform(features_df).select(
        *rfm_df.columns, labels[F.col("prediction")].alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more init steps if duplicate points leave a cluster empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=k, seed=attempt, initSteps=2 + 2 * attempt, maxIter=100, tol=5e-3
        ).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model
