"""Peer groups derived by clustering, as a replacement for the manually maintained ones."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import LATEST_YEAR
from crossledger.plans.accounts.figures import weights_by_year
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize

log = logging.getLogger(__name__)

# A feature with a standard deviation below this is treated as constant, since it varies only by rounding error.
MIN_SPREAD = 1e-12


def learned_peer_groups(
    spark: SparkSession,
    data_dir: str,
    groups: int = 20,
    base_year: int = 2014,
    year: int = LATEST_YEAR,
    output_dir: str | None = None,
    starts: int = 4,
    max_rounds: int = 300,
) -> DataFrame:
    """Cluster economies by size, income and growth with k-means, scaling each feature to unit variance.

    Only economies with positive population and GDP in both years are included. ``growth`` is the ratio of
    GDP per capita between the two years. The cluster assignments are also saved as a peer-group mapping.
    K-means converges when no centroid moves by more than 0.01. A run that doesn't converge within ``max_rounds``,
    or leaves a cluster empty, is retried with a new seed. If all ``starts`` runs fail, the last is used with a warning.
    """
    if base_year >= year:
        raise ValueError(f"the base year {base_year} must come before {year}")
    features_df = materialize(_build_features(Inputs(spark, data_dir), base_year, year))
    features = [F.col("log_population"), F.col("log_income"), F.log("growth")]
    stddevs = features_df.agg(*map(F.stddev_pop, features)).first()
    scaled_features = [
        feature / stddev
        for feature, stddev in zip(features, stddevs)
        if stddev and stddev > MIN_SPREAD
    ]
    if scaled_features:
        vectors_df = features_df.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        assignments_df = (
            _fit_kmeans(vectors_df, groups, starts, max_rounds)
            .transform(vectors_df)
            .drop("features")
        )
    else:
        assignments_df = features_df.withColumn("peer_group", F.lit(0))
    fill_map_df = assignments_df.selectExpr(
        "economy",
        "format_string('cluster %02d', peer_group) AS fill_group",
        "string(NULL) AS longnames",
    )
    Output(spark, output_dir).save("learned_groups/fill_map.parquet", fill_map_df)
    return assignments_df


def _build_features(inputs: Inputs, base_year: int, year: int) -> DataFrame:
    weights_df = weights_by_year(inputs, [base_year, year]).where(
        "population > 0 AND gdp > 0"
    )
    gdp_per_capita = F.try_divide("gdp", "population")
    features_df = weights_df.groupBy("economy").agg(
        F.log(F.max_by("population", "year")).alias("log_population"),
        F.log(F.max_by(gdp_per_capita, "year")).alias("log_income"),
        F.try_divide(
            F.max_by(gdp_per_capita, "year"), F.min_by(gdp_per_capita, "year")
        ).alias("growth"),
        F.count("*").alias("years"),
    )
    return features_df.where(F.col("years") == 2).drop("years")


def _fit_kmeans(
    vectors_df: DataFrame, k: int, max_attempts: int, max_iter: int
) -> KMeansModel:
    """Return the first model that converges with no empty clusters, falling back to the last attempt."""
    for seed in range(max(max_attempts, 1)):
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=0.01, predictionCol="peer_group"
        ).fit(vectors_df)
        n_nonempty = sum(map(bool, model.summary.clusterSizes))
        n_iter = model.summary.numIter
        if n_nonempty == k and n_iter < max_iter:
            return model
    log.warning(
        "k-means uses %d of %d clusters after %d of at most %d rounds",
        n_nonempty,
        k,
        n_iter,
        max_iter,
    )
    return model
