"""K-means clustering of attempts by highest antenna, timing and last antenna."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishladder.models.design import Scaling, term_columns, with_terms
from fishladder.models.newton import NotConverged
from fishladder.parallel import run_concurrently
from fishladder.scratch import checkpoint, create_small_df

N_STARTS = 4
MAX_PASSES = 1_000


class Clustering(NamedTuple):
    """Attempts with their ``cluster_id``, plus the centre and scaling parameters per cluster and feature."""

    attempts: DataFrame
    centres: DataFrame


def shape_features() -> dict[str, Column]:
    """Return the clustering features. Durations are log-transformed because they are skewed."""
    return {
        "max_antenna": F.col("max_antenna").cast("double"),
        "last_antenna": F.col("last_antenna").cast("double"),
        "log_duration": F.log1p("duration_s"),
        "log_time_to_max": F.log1p(F.abs("time_to_max_s")),
    }


def cluster_attempts(
    attempts: DataFrame, n_clusters: int = 4, seed: int = 0
) -> Clustering:
    """Cluster attempts on standardised features, numbering the clusters from 1 by descending size."""
    features = shape_features()
    passthrough_cols = ["tag", "presence", "max_antenna", "duration_s"]
    features_df = checkpoint(with_terms(attempts, features, *passthrough_cols))
    scaling = Scaling.of(features_df, term_columns(len(features)))
    scaled = scaling.apply(features_df).withColumn(
        "features", array_to_vector(F.array(*scaling.columns))
    )
    if scaling.n_rows:
        assigned = _fit_best_k_means(
            scaled.select("features"), n_clusters, seed
        ).transform(scaled)
    else:
        assigned = scaled.withColumn("cluster", F.lit(0))

    cluster_stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"), F.array(*map(F.avg, scaling.columns))
    )
    sorted_clusters = sorted(
        cluster_stats.collect(), key=lambda row: (-row.size, row.cluster)
    )
    centres = [
        (cluster_id, size, feature, *values.tolist())
        for cluster_id, (_, size, centre) in enumerate(sorted_clusters, start=1)
        for feature, values in zip(
            features,
            np.column_stack([centre, scaling.mean, scaling.spread]),
            strict=True,
        )
    ]
    cluster_order = F.lit([row.cluster for row in sorted_clusters]).cast("array<int>")
    return Clustering(
        assigned.select(
            *passthrough_cols,
            F.array_position(cluster_order, F.col("cluster"))
            .cast("int")
            .alias("cluster_id"),
        ),
        create_small_df(
            attempts.sparkSession,
            centres,
            "cluster_id int, n_attempts bigint, feature string, centre double, feature_mean double, feature_std double",
        ),
    )


def _fit_best_k_means(
    features_df: DataFrame, n_clusters: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost model over several seeds, since a single run may waste a cluster on an outlier."""
    estimators = (
        KMeans(
            k=n_clusters,
            seed=seed * N_STARTS + i,
            maxIter=MAX_PASSES,
            tol=1e-3,
            predictionCol="cluster",
        )
        for i in range(N_STARTS)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    if any(model.summary.numIter >= MAX_PASSES for model in models):
        raise NotConverged(f"k-means did not converge in {MAX_PASSES} passes")
    return min(models, key=lambda model: model.summary.trainingCost)
