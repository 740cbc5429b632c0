"""Cluster jobs into a few profiles so that runners can be chosen per profile instead of per job."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.runners import failed, succeeded
from minutebook.operators.histograms import histogram, median
from minutebook.schemas import DEFINITION_KEYS
from minutebook.workspace import checkpoint


def cluster_job_profiles(
    jobs: DataFrame, profiles: int = 6, min_runs: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each job definition a ``profile`` by k-means on run count, duration and failure rate.

    Counts and durations are log-transformed and all three features are standardised, so that none
    dominates. Profiles are numbered in ascending order of duration.
    """
    completed_jobs = jobs.filter((succeeded() | failed()) & (F.col("duration_sec") > 0))
    definitions = checkpoint(
        histogram(
            completed_jobs,
            DEFINITION_KEYS,
            "duration_sec",
            F.count_if(failed()).alias("failures"),
        )
        .groupBy(*DEFINITION_KEYS)
        .agg(
            F.sum("n").alias("job_runs"),
            median("duration_sec").alias("median_sec"),
            (F.sum("failures") / F.sum("n")).alias("fail_share"),
        )
        .filter(F.col("job_runs") >= min_runs)
    )
    if definitions.isEmpty():
        return definitions.withColumn("profile", F.lit(0))

    raw_features = array_to_vector(
        F.array(F.log("median_sec"), F.log("job_runs"), "fail_share")
    )
    features_df = definitions.withColumn("measures", raw_features)
    scaler = StandardScaler(withMean=True, inputCol="measures", outputCol="features")
    scaled_df = scaler.fit(features_df).transform(features_df)
    # The block solver fails when there are fewer distinct points than profiles.
    model = KMeans(k=profiles, seed=seed, maxIter=100, tol=0.005, solver="row").fit(
        scaled_df
    )

    centroids = model.clusterCenters()
    clusters_by_duration = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    profile = (
        F.array_position(F.lit(clusters_by_duration), F.col("prediction")).cast("int")
        - 1
    )
    return model.transform(scaled_df).select(
        *definitions.columns, profile.alias("profile")
    )
