"""Estimate application counts per job, since the load has to store unknown counts as 0."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, exp, expr, isnotnull

from starmart.functions.numbers import is_set, to_integer
from starmart.models.training import (
    NUM_FEATURES,
    IS_TEST,
    IS_TRAIN,
    Estimates,
    category_tokens,
    data_split,
    with_features,
)
from starmart.plans.star import with_dimensions
from starmart.storage import materialize

RIDGE_PENALTY = 1e-4


def estimate_applies(
    fact: DataFrame, companies: DataFrame, num_features: int = NUM_FEATURES
) -> Estimates:
    """Compute ``predicted_applies`` for every job with views, evaluated by mean absolute error.

    Applications are modelled as views times a rate, with one multiplicative factor per job or company
    attribute and per doubling of views. These are hashed into ``num_features`` features. The rate is fitted
    as the odds of an application versus a view, by a logistic regression that weights each job by the log
    of its event count. The baseline uses one rate for all jobs.
    """
    view_tokens = expr(
        "transform(sequence(1, length(bin(views))), bit -> concat('reach=', bit))"
    )
    tokens = category_tokens(
        remote=is_set("remote_allowed"),
        sponsored=is_set("sponsored"),
        application="application_type",
        work="formatted_work_type",
        industry="industry",
        size=to_integer("company_size"),
    )
    columns = ["job_id", "data_split", "views", "applies"]
    jobs = (
        with_dimensions(fact.filter("views > 0"), "left", company_id=companies)
        .withColumn("data_split", data_split(isnotnull("apply_rate"), "job_id"))
        .select(*columns, concat(tokens, view_tokens).alias("tokens"))
    )
    # Pre-aggregate jobs with identical features, since the likelihood depends only on their summed weights.
    event_count = "(double(views) + greatest(applies, 0))"
    train_groups = materialize(
        jobs.filter(IS_TRAIN)
        .groupBy("tokens")
        .agg(
            expr("sum(views) AS views"),
            expr("sum(applies) AS applies"),
            expr(f"sum(views / {event_count} * log1p({event_count})) AS viewed"),
            expr(
                f"sum(greatest(applies, 0) / {event_count} * log1p({event_count})) AS applied"
            ),
        )
    )
    overall_rate, positive_weight = train_groups.selectExpr(
        "nvl(sum(applies) / sum(views), 0)", "sum(applied)"
    ).first()
    scored = (
        _predict(jobs, train_groups, num_features)
        if positive_weight
        else jobs.selectExpr("*", "0d AS prediction")
    )
    predictions = materialize(
        scored.selectExpr(*columns, "round(prediction, 4) AS predicted_applies")
    )
    scores = predictions.filter(IS_TEST).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted_applies - applies)) AS model_error",
        f"avg(abs(views * double({overall_rate!r}) - applies)) AS baseline_error",
    )
    return Estimates(predictions, scores)


def _predict(jobs: DataFrame, train_groups: DataFrame, num_features: int) -> DataFrame:
    train = train_groups.selectExpr(
        "tokens", "stack(2, 0d, viewed, 1d, applied) AS (label, weight)"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
    )
    scored = regression.fit(with_features(train, num_features)).transform(
        with_features(jobs, num_features)
    )
    log_odds = vector_to_array(col("rawPrediction"))[1]
    return scored.withColumn("prediction", col("views") * exp(log_odds))
