"""Cluster companies into segments by their hiring patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit

from starmart.functions.numbers import is_set
from starmart.session import map_concurrently
from starmart.storage import materialize

NUM_SEGMENTS = 5
# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITS = 3
FEATURE_EXPRS = ("ln(postings)", "log1p(mean_views)", "remote_share", "sponsored_share")


def company_segments(fact: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each company's posting count, mean views, remote and sponsored shares, and ``segment``.

    The segments are k-means clusters of these four features. The first two are log-scaled, and all are
    standardized so that no feature dominates.
    """
    profiles = materialize(
        fact.groupBy("company_id").agg(
            expr("count(*) AS postings"),
            expr("avg(greatest(views, 0)) AS mean_views"),
            avg(is_set("remote_allowed").cast("int")).alias("remote_share"),
            avg(is_set("sponsored").cast("int")).alias("sponsored_share"),
        )
    )
    scaling_params = profiles.selectExpr(
        [
            f"array(avg({x}), if(min({x}) < max({x}), 1 / stddev_pop({x}), 0))"
            for x in FEATURE_EXPRS
        ]
    ).first()
    if not any(scale for _, scale in scaling_params):
        return profiles.withColumn("segment", lit(0))
    scaled_features = array(
        *(
            (expr(x) - mean) * scale
            for x, (mean, scale) in zip(FEATURE_EXPRS, scaling_params)
        )
    )
    featurized = profiles.withColumn("features", array_to_vector(scaled_features))

    def fit_kmeans(seed: int):
        return KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(featurized)

    models = map_concurrently(fact.sparkSession, fit_kmeans, range(NUM_INITS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(featurized).drop("features")
