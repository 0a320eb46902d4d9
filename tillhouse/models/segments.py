"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count

from tillhouse.analytics.customers import SCORING_DAY, compute_rfm_metrics
from tillhouse.functions import exprs
from tillhouse.parallel import parallel_map
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize

# RFM metrics are heavy-tailed, so log-transform them before computing distances.
_RFM_FEATURES = (
    "log1p(recency_days)",
    "log1p(frequency)",
    "log1p(greatest(monetary, 0))",
)
CELLS_PER_STDDEV = 20
SEEDS = (1, 2, 3)


def customer_segments(
    spark: SparkSession, location: str, segments: int = 5, day: date = SCORING_DAY
) -> DataFrame:
    """Cluster customers on RFM metrics with k-means. Segment 0 has the lowest spend.

    Customers are first binned into a fine grid, and k-means is fitted on the weighted cell means,
    whose count plateaus as the data grows. The lowest-cost model across `SEEDS` is selected, and
    each customer is assigned to the nearest centroid.
    """
    rfm_metrics = materialize(compute_rfm_metrics(open_warehouse(spark, location), day))
    feature_stats = rfm_metrics.selectExpr(
        *(
            f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0))"
            for c in _RFM_FEATURES
        )
    ).first()
    scaled_features = [
        f"(({feature} - {mean}D) / {stddev}D)"
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return rfm_metrics.selectExpr("*", "0 AS segment")
    grid_cells = materialize(
        rfm_metrics.groupBy(
            *exprs(*(f"floor({x} * {CELLS_PER_STDDEV})" for x in scaled_features))
        ).agg(
            array_to_vector(
                array(*exprs(*(f"avg({x})" for x in scaled_features)))
            ).alias("features"),
            count("*").alias("customers"),
        )
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, weightCol="customers", maxIter=50, tol=5e-3, seed=seed
        ).fit(grid_cells)

    best_model = min(
        parallel_map(spark, fit_kmeans, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    distances = [
        " + ".join(
            f"pow({x} - ({c}D), 2)"
            for x, c in zip(scaled_features, centroid, strict=True)
        )
        for centroid in sorted(
            best_model.clusterCenters(), key=lambda centroid: centroid[-1]
        )
    ]
    return rfm_metrics.selectExpr(
        "*", f"array({', '.join(distances)}) AS distances"
    ).selectExpr(
        *rfm_metrics.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )
