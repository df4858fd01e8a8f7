"""Estimate a yearly salary for every job, including the many with no stated salary."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    percentile_approx,
    substring_index,
    when,
)

from starmart.functions.measures import median_or_midpoint_pay
from starmart.functions.numbers import to_integer
from starmart.functions.text import words
from starmart.models.training import (
    NUM_FEATURES,
    IS_TEST,
    IS_TRAIN,
    Estimates,
    category_tokens,
    data_split,
    with_features,
)
from starmart.operators.joins import lookup_join
from starmart.plans.star import get_first_per_company, deduplicate_postings
from starmart.schemas import Batch
from starmart.storage import materialize

RIDGE_PENALTY = 1e-2
FEATURE_COLUMNS = (
    "title",
    "formatted_experience_level",
    "job_location",
    "formatted_work_type",
)


def estimate_salaries(
    batch: Batch, currency: str = "USD", num_features: int = NUM_FEATURES
) -> Estimates:
    """Compute ``predicted_salary`` for every job, evaluated by median absolute log error.

    The model is a linear regression of the log of the yearly salaries stated in ``currency`` on title
    words and job and company attributes, hashed into ``num_features`` features. Huber loss makes it
    robust to outliers such as mistyped amounts. The baseline is the median salary.
    """
    jobs = materialize(_prepare_jobs(batch, currency))
    (median,) = jobs.filter(IS_TRAIN).approxQuantile("stated_salary", [0.5], 0.001) or [
        1.0
    ]
    predictions = _predict(jobs, median, num_features).select(
        "job_id",
        "data_split",
        "stated_salary",
        (median * exp("prediction")).alias("predicted_salary"),
    )

    def median_abs_log_error(estimate):
        return percentile_approx(F.abs(log(estimate / col("stated_salary"))), 0.5)

    scores = predictions.filter(IS_TEST).agg(
        count("*").alias("test_rows"),
        median_abs_log_error(col("predicted_salary")).alias("model_error"),
        median_abs_log_error(lit(median)).alias("baseline_error"),
    )
    return Estimates(predictions, scores)


def _prepare_jobs(batch: Batch, currency: str) -> DataFrame:
    is_comparable = expr("pay_period = 'YEARLY'") & (col("currency") == currency)
    stated_salary = when(
        is_comparable & (median_or_midpoint_pay() > 0), median_or_midpoint_pay()
    ).alias("stated_salary")
    jobs = deduplicate_postings(
        batch.postings.select(
            "row_seq", "job_id", "company_id", stated_salary, *FEATURE_COLUMNS
        )
    )
    companies = get_first_per_company(batch.company_industries, "industry").join(
        get_first_per_company(batch.companies, "company_size"), "company_id", "full"
    )
    categories = category_tokens(
        level="formatted_experience_level",
        place="job_location",
        region=substring_index("job_location", ",", -1),
        work="formatted_work_type",
        industry="industry",
        size=to_integer("company_size"),
    )
    enriched_jobs = lookup_join(
        jobs,
        materialize(companies),
        "company_id",
        "left",
        spread_by="job_id",
        keys_like=batch.postings,
    )
    return enriched_jobs.select(
        "job_id",
        data_split(isnotnull("stated_salary"), "job_id"),
        "stated_salary",
        concat(words("title"), categories).alias("tokens"),
    )


def _predict(jobs: DataFrame, median: float, num_features: int) -> DataFrame:
    """Add ``prediction``: the log of the salary's ratio to the median."""
    train = jobs.filter(IS_TRAIN).withColumn(
        "label", log(col("stated_salary") / median)
    )
    if train.filter("label <> 0").isEmpty():
        return jobs.withColumn("prediction", lit(0.0))
    regression = LinearRegression(
        loss="huber", regParam=RIDGE_PENALTY, standardization=False, tol=1e-4
    )
    return regression.fit(with_features(train, num_features)).transform(
        with_features(jobs, num_features)
    )
