"""Datasets for the analysis dashboard, all derived from the snapshot.

Most charts show the *top postings*: jobs with a valid date in the top ``k`` industries by job count.
Industries are ranked on all jobs, before those with an invalid date are filtered out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lag,
    lit,
    shiftright,
    trunc,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart.functions import ColumnOrName
from starmart.functions.dates import parse_date, year_month
from starmart.functions.numbers import power_of_two_bin
from starmart.operators.quantiles import box_fences, box_stats, histogram
from starmart.operators.ranking import (
    filter_top_categories,
    top_per_group,
    top_k_rows,
    value_counts,
)
from starmart.operators.series import fill_calendar_gaps
from starmart.operators.shaping import stack
from starmart.operators.shares import category_share, normalize_by_max, with_share
from starmart.plans.snapshot import SNAPSHOT
from starmart.session import map_concurrently
from starmart.sources.csv_export import read_export
from starmart.storage import materialize, read_parquet, replacing, scratch_scope

TOP_INDUSTRIES = 10
SAMPLE_SIZE = 200
CHART_COLUMNS = (
    "industry",
    "company_size",
    "views",
    "applies",
    "application_type",
    "med_salary",
    "cal_date",
)


def top_industries(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Return the ``k`` industries with the most jobs, with their job count and rank."""
    counts = value_counts(snapshot, "industry", "postings")
    return top_k_rows(counts, "postings", "industry", k, rank="industry_rank")


def _filter_valid_dates(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("cal_date", parse_date("cal_date")).filter(
        "cal_date IS NOT NULL"
    )


def _summarize_top_postings(
    snapshot: DataFrame,
    k: int,
    keys: Sequence[ColumnOrName] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the top postings by industry and ``keys`` into a ``postings`` count and ``measures``.

    All industries are aggregated first and then ranked on that small result, so the snapshot's
    upstream joins run once instead of twice.
    """
    has_valid_date = parse_date("cal_date").isNotNull().alias("is_dated")
    summary = materialize(
        snapshot.filter("industry IS NOT NULL")
        .groupBy("industry", has_valid_date, *keys)
        .agg(expr("count(*) AS postings"), *map(expr, measures))
    )
    return (
        filter_top_categories(summary, "industry", k, "postings")
        .filter("is_dated")
        .drop("is_dated")
    )


def _materialize_top_postings(snapshot: DataFrame, k: int, *columns: str) -> DataFrame:
    """Return ``industry``, ``cal_date`` and ``columns`` for the top postings.

    The projection is materialized first, so the result is cheap to reuse and the snapshot's upstream
    joins run only once.
    """
    materialized = materialize(
        snapshot.filter("industry IS NOT NULL").select("industry", "cal_date", *columns)
    )
    return _filter_valid_dates(filter_top_categories(materialized, "industry", k))


def top_industry_postings(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Return the top postings with a month label and their apply rate normalized by the maximum."""
    columns = ("views", "applies", "med_salary", "application_type")
    postings = _materialize_top_postings(
        snapshot, k, "job_id", *columns, "apply_rate"
    ).select(
        "job_id",
        "industry",
        *columns,
        "cal_date",
        year_month("cal_date").alias("year_month"),
        "apply_rate",
    )
    return normalize_by_max(postings, "apply_rate", "normalized_apply_rate")


def views_vs_applies(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Return one scatter plot point per top posting."""
    return _materialize_top_postings(snapshot, k, "views", "applies").select(
        "views", "applies", "industry"
    )


def salary_distribution(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Compute box-plot statistics of the top postings' median salary, per industry."""
    summary = _summarize_top_postings(snapshot, k, ["med_salary"]).dropna()
    salary_histogram = summary.selectExpr(
        "industry", "med_salary AS value", "postings AS weight"
    )
    return box_stats(salary_histogram, ["industry"]).withColumnRenamed(
        "count", "salary_count"
    )


def salary_outliers(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Return the top postings whose salary is a box-plot outlier, with the fence each one crosses."""
    postings = _materialize_top_postings(
        snapshot, k, "job_id", "med_salary", "pay_period"
    )
    fences = box_fences(
        materialize(histogram(postings, ["industry"], "med_salary")), ["industry"]
    )
    return (
        postings.join(broadcast(fences), "industry")
        .filter("med_salary NOT BETWEEN lower_fence AND upper_fence")
        .selectExpr(
            "job_id",
            "industry",
            "med_salary",
            "pay_period",
            "if(med_salary < lower_fence, 'low', 'high') AS side",
            "if(med_salary < lower_fence, lower_fence, upper_fence) AS fence",
        )
    )


def company_size_share(snapshot: DataFrame) -> DataFrame:
    """Return the share of each company size among all jobs, not only the top postings."""
    return category_share(snapshot, "company_size", "postings")


def application_type_share(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Return the share of each application type among the top postings."""
    summary = _summarize_top_postings(snapshot, k, ["application_type"])
    counts = summary.groupBy("application_type").agg(expr("sum(postings) AS postings"))
    return with_share(counts, "postings")


def views_applies_grid(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Count scatter plot points in power-of-two bins, so the chart can be drawn at any data size."""
    bins = [
        power_of_two_bin(metric).alias(f"{metric}_bin")
        for metric in ("views", "applies")
    ]
    return _summarize_top_postings(snapshot, k, bins)


def views_applies_trendline(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Compute the least-squares fit of applications on views, and their correlation, per top industry."""
    moments = ["covar_pop(views, applies) AS covariance"]
    for metric in ("views", "applies"):
        moments.append(f"avg({metric}) AS mean_{metric}")
        # Merging partial aggregates can leave a tiny nonzero variance even when all values are equal.
        moments.append(
            f"if(min({metric}) < max({metric}), var_pop({metric}), NULL) AS var_{metric}"
        )
    return _summarize_top_postings(snapshot, k, measures=moments).selectExpr(
        "industry",
        "postings",
        "try_divide(covariance, var_views) AS slope",
        "mean_applies - try_divide(covariance, var_views) * mean_views AS intercept",
        "try_divide(covariance, sqrt(var_views * var_applies)) AS correlation",
    )


def views_vs_applies_sample(
    snapshot: DataFrame, k: int = TOP_INDUSTRIES, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``size`` top postings per industry, with sampling weights.

    The jobs with the highest hashes are selected, so the sample depends only on the data and the seed.
    Jobs are first counted in hash buckets that double in width from the maximum hash down. Only the
    buckets needed to fill the sample are ranked: up to about ``2 * size`` rows for any industry.
    """
    postings = _materialize_top_postings(snapshot, k, "job_id", "views", "applies")
    # Halve the distance from the maximum possible hash to avoid bigint overflow.
    hash_bucket = power_of_two_bin(lit(2**62 - 1) - shiftright("draw", 1))
    hashed = postings.withColumn("draw", xxhash64("job_id", lit(seed))).withColumn(
        "band", hash_bucket
    )
    bucket_counts = materialize(histogram(hashed, ["industry"], "band"))
    preceding_count = F.sum("weight").over(
        Window.partitionBy("industry").orderBy("value")
    ) - col("weight")
    required_buckets = bucket_counts.withColumn("above", preceding_count).filter(
        col("above") < size
    )
    bucket_cutoffs = broadcast(
        required_buckets.groupBy("industry").agg(expr("max(value) AS last_band"))
    )
    candidates = hashed.join(bucket_cutoffs, "industry").filter("band <= last_band")
    industry_counts = broadcast(
        value_counts(bucket_counts, "industry", "postings", "weight")
    )
    sampled = top_per_group(
        candidates, ["industry"], "draw", "job_id", size, rank="place"
    ).join(industry_counts, "industry")
    return sampled.selectExpr(
        "job_id",
        "industry",
        "views",
        "applies",
        f"postings / least(postings, {size}) AS weight",
    )


def industry_monthly_trend(snapshot: DataFrame, k: int = TOP_INDUSTRIES) -> DataFrame:
    """Return monthly job counts, growth and mean normalized apply rate for each top industry.

    Months without jobs between an industry's first and last month are included.
    """
    month = trunc(parse_date("cal_date"), "month").alias("month")
    rate_measures = ["avg(apply_rate) AS rate", "max(apply_rate) AS peak"]
    monthly = _summarize_top_postings(snapshot, k, [month], rate_measures)
    industry_window = Window.partitionBy("industry").orderBy("month")
    gap_filled = fill_calendar_gaps(monthly, "month", "month", ["industry"]).fillna(
        {"postings": 0}
    )
    trend = gap_filled.select(
        "industry",
        year_month("month").alias("year_month"),
        "postings",
        F.sum("postings").over(industry_window).alias("running_postings"),
        try_divide("postings", lag("postings").over(industry_window)).alias("growth"),
        "rate",
    )
    max_rates = monthly.selectExpr("peak AS rate")
    return normalize_by_max(trend, "rate", "average_normalized_rate", max_rates).drop(
        "rate"
    )


CHARTS = {
    "views_vs_applies": views_vs_applies,
    "salary_distribution": salary_distribution,
    "application_type_share": application_type_share,
    "company_size_share": company_size_share,
}


def refresh_dashboard(
    spark: SparkSession, snapshot_csv: str, folder: str
) -> dict[str, DataFrame]:
    """Build the four chart datasets from an exported snapshot, then write and return them.

    Each dataset is written to a Parquet directory named after its chart. The previous output is
    replaced only after all four have been written.
    """
    exported = read_export(
        spark, snapshot_csv, StructType([SNAPSHOT[name] for name in CHART_COLUMNS])
    )
    with scratch_scope(spark), replacing(
        spark, folder, "|".join(CHARTS)
    ) as staging_dir:
        snapshot = materialize(exported)
        schemas = map_concurrently(
            spark,
            lambda name: materialize(
                CHARTS[name](snapshot), f"{staging_dir}/{name}"
            ).schema,
            CHARTS,
        )
    return {
        name: read_parquet(spark, schema, f"{folder}/{name}")
        for name, schema in zip(CHARTS, schemas)
    }


def chart_overview(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per chart and label, with its job count and main metric."""
    scatter_summary = (
        charts["views_vs_applies"].groupBy("industry").agg(count("*"), F.sum("applies"))
    )
    salary_summary = charts["salary_distribution"].select(
        "industry", "salary_count", "median"
    )
    return stack(
        df.toDF("label", "row_count", "measure").selectExpr(
            f"'{name}' AS chart", "label", "row_count", "double(measure) AS measure"
        )
        for name, df in {
            **charts,
            "views_vs_applies": scatter_summary,
            "salary_distribution": salary_summary,
        }.items()
    )
