"""Cluster workspaces into segments by usage profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.operators.attribution import with_candidate_owner
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.schemas import EGRESS_CLASSES
from bucketmeter.session import materialize, run_concurrently

FEATURES = (
    "get_share",
    "put_share",
    *(f"{egress_class.lower()}_share" for egress_class in EGRESS_CLASSES),
)

_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100


def build_usage_profiles(
    logs: DataFrame,
    workspaces: Workspaces,
    ranges: NetworkRanges,
    min_requests: int = 20,
) -> DataFrame:
    """Compute ``FEATURES`` (GET, PUT and egress class shares) per workspace with at least ``min_requests`` requests."""
    counts_by_ip = (
        with_candidate_owner(logs)
        .groupBy("workspace", "remoteip")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(operation = 'REST.GET.OBJECT') AS gets"),
            F.expr("count_if(startswith(operation, 'REST.PUT.')) AS puts"),
        )
    )
    counts = [
        sum_where("gets"),
        sum_where("puts"),
        *(sum_where("n", f"egress_class = '{name}'") for name in EGRESS_CLASSES),
    ]
    return (
        ranges.classify(counts_by_ip)
        .groupBy("workspace")
        .agg(
            sum_where("n").alias("requests"),
            *(
                (count / sum_where("n")).alias(name)
                for name, count in zip(FEATURES, counts)
            ),
        )
        .filter(f"requests >= {min_requests}")
        .drop("requests")
        .transform(workspaces.keep)
    )


def assign_segments(profiles: DataFrame, segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` label from the best of several k-means fits.

    If there are at most ``segments`` distinct profiles, each gets its own segment.
    """
    points = materialize(profiles).withColumn("profile", F.array(*FEATURES))
    distinct_profiles = sorted(
        profile for (profile,) in points.select("profile").distinct().take(segments + 1)
    )
    if len(distinct_profiles) <= segments:
        position = F.array_position(
            F.lit(distinct_profiles).cast("array<array<double>>"), F.col("profile")
        )
        return points.withColumn("segment", (position - 1).cast("int")).drop("profile")

    points = points.withColumn("profile", array_to_vector("profile"))
    models = run_concurrently(
        points.sparkSession,
        *(partial(_fit_kmeans, points, segments, seed) for seed in _SEEDS),
    )
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(points).drop("profile")


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    # One initialization step per segment finds enough distinct initial centroids even with very few profiles.
    kmeans = KMeans(k=segments, seed=seed, initSteps=segments, maxIter=_MAX_ITERATIONS)
    return kmeans.setFeaturesCol("profile").setPredictionCol("segment").fit(points)
