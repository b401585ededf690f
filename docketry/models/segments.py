"""Clustering of repeat-filing landlords."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log

from docketry.operators.parties import get_case_landlords
from docketry.operators.skew import HotKeys
from docketry.workspace import materialize, run_concurrently_by_key

# Maps each share column in a landlord's profile to the case flag it averages.
SHARE_COLUMNS = {
    "lawyer_share": "landlord_has_lawyer",
    "agent_share": "agent",
    "eviction_share": "judgment_general",
    "dismissal_share": "judgment_dismissal",
}
FEATURE_COLUMNS = ("log_cases", *SHARE_COLUMNS)


def build_landlord_profiles(
    cases: DataFrame, parties: DataFrame, min_cases: int
) -> DataFrame:
    """Return the case count and share columns for each landlord with at least ``min_cases`` cases.

    ``cases`` must include the outcome and representation flags.
    """
    return (
        HotKeys.find(parties, "case_code")
        .join(
            get_case_landlords(parties),
            cases.select("case_code", *SHARE_COLUMNS.values()),
        )
        .groupBy("landlord_key")
        .agg(
            count("*").alias("n_cases"),
            *(avg(flag).alias(name) for name, flag in SHARE_COLUMNS.items()),
        )
        .filter(col("n_cases") >= min_cases)
    )


def with_segments(profiles: DataFrame, n_segments: int, n_starts: int = 4) -> DataFrame:
    """Add each landlord's standardised feature vector ``point`` and its k-means ``segment``.

    K-means converges to a local optimum, so it is run with several seeds and the model with the
    lowest training cost is kept.
    """
    profiles = materialize(profiles.withColumn("log_cases", log("n_cases")), "profiles")
    stat_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
        for name in FEATURE_COLUMNS
    )
    n_landlords, *feature_stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    )
    features_df = profiles.withColumn("point", array_to_vector(array(*z_scores))).drop(
        "log_cases"
    )
    if not n_landlords:
        return features_df.withColumn("segment", lit(0))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=n_segments, maxIter=100, tol=1e-3, seed=seed)
        return (
            kmeans.setFeaturesCol("point").setPredictionCol("segment").fit(features_df)
        )

    models = run_concurrently_by_key(
        features_df.sparkSession, range(n_starts), fit
    ).values()
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in standard deviations from the overall mean."""
    features = vector_to_array("point")
    means = (
        avg(features[index]).alias(name) for index, name in enumerate(FEATURE_COLUMNS)
    )
    return segmented.groupBy("segment").agg(count("*").alias("n_landlords"), *means)
