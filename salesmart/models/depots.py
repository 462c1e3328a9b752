"""Choose depot locations by clustering customer locations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.star.conformed import ZIP_PREFIX, zip_locations
from salesmart.workspace import run_concurrently, materialize


def place_depots(
    customers: DataFrame,
    geolocation: DataFrame,
    num_depots: int = 12,
    num_runs: int = 3,
) -> DataFrame:
    """Assign each geocoded zip prefix with customers to the nearest of ``num_depots`` depots.

    Runs k-means on coordinates in degrees, with one point per prefix weighted by customer count.
    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is kept.
    """
    customer_counts = (
        customers.dropna(subset="customer_id")
        .groupBy(F.col("customer_zip_code_prefix").alias(ZIP_PREFIX))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    prefixes = materialize(customer_counts.join(zip_locations(geolocation), ZIP_PREFIX))
    lat = F.col("location.lat")
    lng = F.col("location.lng")
    points = prefixes.select(
        "customers", array_to_vector(F.array(lat, lng)).alias("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_depots, weightCol="customers", maxIter=200, tol=1e-4, seed=seed
        ).fit(points)

    centroids = [(0.0, 0.0)]
    if not prefixes.isEmpty():
        models = run_concurrently(
            customers.sparkSession, fit_kmeans, range(num_runs)
        ).values()
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )

    candidates = [
        F.struct(
            F.hypot(lat - depot_lat, lng - depot_lng).alias("distance"),
            F.lit(depot_id).alias("depot"),
            F.lit(depot_lat).alias("depot_lat"),
            F.lit(depot_lng).alias("depot_lng"),
        )
        for depot_id, (depot_lat, depot_lng) in enumerate(centroids, start=1)
    ]
    assigned = prefixes.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assigned.select(ZIP_PREFIX, "customers", "nearest.*").drop("distance")
