"""Unsupervised k-means clustering of enrolments by early behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, lit

from earlyrisk.columns import ID_COL, KEY_PREDICTORS, LABEL_COL
from earlyrisk.operators.joins import join_lookup
from earlyrisk.operators.ranking import with_position
from earlyrisk.operators.sampling import repartition_deterministically
from earlyrisk.operators.scaling import Standardiser
from earlyrisk.plans.enrolments import build_feature_table
from earlyrisk.session import parallel_map, materialize
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source

N_CLUSTERS = 4
# With an extreme outlier in the data, about half of the initialisations converge to a poor local optimum.
N_INIT = 8
MAX_ITERATIONS = 100
# A run has converged when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.005

_AXES = range(len(KEY_PREDICTORS))


def enrolment_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    n_clusters: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster enrolments by their standardised key predictors and compute each cluster's fail rate.

    Clusters are numbered from 0 by descending size. ``distance`` is the Euclidean distance to the centroid.
    """
    features = materialize(
        build_feature_table(
            Catalog(spark, source), settings, [ID_COL, LABEL_COL, *KEY_PREDICTORS]
        )
    )
    points = features.select(
        ID_COL,
        LABEL_COL,
        Standardiser.fit(features, KEY_PREDICTORS).scores().alias("point"),
    )
    assignments = _assign_clusters(points, n_clusters, settings.seed)
    cluster_stats = assignments.groupBy("prediction").agg(
        count("*").alias("size"),
        _centroid_expr().alias("centre"),
        expr(f"avg(1 - {LABEL_COL}) as cluster_fail_rate"),
    )
    ranked_clusters = materialize(
        with_position(cluster_stats, [desc("size"), "prediction"])
    )
    distance_sql = f"sqrt({' + '.join(f'pow(point[{axis}] - centre[{axis}], 2)' for axis in _AXES)})"
    return join_lookup(
        assignments, ranked_clusters, ["prediction"], spread_by=[ID_COL]
    ).selectExpr(
        ID_COL,
        LABEL_COL,
        "position - 1 as cluster",
        f"{distance_sql} as distance",
        "cluster_fail_rate",
    )


def _assign_clusters(points: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add each point's cluster as ``prediction``, using the lowest-cost model of several seeded k-means runs.

    Training uses all points, deduplicated and weighted by their frequency.
    """
    distinct_points = materialize(
        points.groupBy("point").agg(count("*").alias("weight"))
    )
    n_distinct = distinct_points.count()
    if n_distinct < 2:
        return points.withColumn("prediction", lit(0))
    vector_col = array_to_vector(col("point"))
    train_df = repartition_deterministically(
        distinct_points, "point", n_distinct
    ).withColumn("features", vector_col)

    def fit_kmeans(run_index: int) -> KMeansModel:
        # Spark's k-means fails when asked for more clusters than there are points.
        kmeans = KMeans(
            k=min(n_clusters, n_distinct),
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        return kmeans.setSeed(seed + run_index).fit(train_df)

    best_model = min(
        parallel_map(points.sparkSession, fit_kmeans, range(N_INIT)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points.withColumn("features", vector_col))


def _centroid_expr() -> Column:
    return expr(f"array({', '.join(f'avg(point[{axis}])' for axis in _AXES)})")
