"""Hiring activity aggregated by day, month, quarter and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, min_by

from starmart.functions.dates import calendar_date, epoch_date
from starmart.operators.series import fill_calendar_gaps
from starmart.plans.star import get_first_per_company, with_dimensions

ROLLUP_KEYS = ("industry", "cal_year", "cal_quarter", "cal_month")
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
SKETCH_PRECISION = 14


def daily_calendar(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return daily totals from the first listing date to the last, filling gaps with zeros."""
    total_columns = ("postings", "total_views", "total_applications")
    daily_totals = (
        with_dimensions(fact, date_id=dates.select("date_id", "listed_time").dropna())
        .groupBy(calendar_date("listed_time").alias("cal_date"))
        .agg(count("*"), F.sum("views"), F.sum("applies"))
        .toDF("cal_date", *total_columns)
    )
    return (
        fill_calendar_gaps(daily_totals, "cal_date", "day")
        .fillna(0)
        .selectExpr(
            "cal_date",
            "year(cal_date) AS cal_year",
            "quarter(cal_date) AS cal_quarter",
            "month(cal_date) AS cal_month",
            "weekday(cal_date) + 1 AS day_of_week",
            *total_columns,
        )
    )


def industry_period_rollup(snapshot: DataFrame) -> DataFrame:
    """Roll up activity and salaries from industry and month (``depth`` 4) to the grand total (0)."""
    depth_expr = " + ".join(f"int(1 - grouping({key}))" for key in ROLLUP_KEYS)
    # A rollup duplicates each row for every grouping level, so pre-aggregate by company and month.
    company_months = snapshot.groupBy(*ROLLUP_KEYS, "company_id").agg(
        count("*").alias("jobs"),
        *(
            F.sum(name).alias(name)
            for name in ("views", "applies", "min_salary", "max_salary")
        ),
        *(count(name).alias(f"{name}_count") for name in ("min_salary", "max_salary")),
    )
    measures = {
        "postings": "sum(jobs)",
        "hiring_companies": "count(DISTINCT company_id)",
        "total_views": "sum(views)",
        "total_applications": "sum(applies)",
        "average_min_salary": "try_divide(sum(min_salary), sum(min_salary_count))",
        "average_max_salary": "try_divide(sum(max_salary), sum(max_salary_count))",
    }
    rollup = company_months.rollup(*ROLLUP_KEYS).agg(
        expr(f"{depth_expr} AS depth"),
        *(expr(f"{measure} AS {name}") for name, measure in measures.items()),
    )
    return rollup.select("depth", *ROLLUP_KEYS, *measures)


def hiring_companies_approx(snapshot: DataFrame) -> DataFrame:
    """Estimate the distinct count of hiring companies per industry by month, by year and overall.

    Jobs are scanned once to build monthly HyperLogLog sketches. Yearly and overall counts merge those
    sketches, so a company that hired in several months is counted only once.
    """
    grains = """stack(3, 'month', cal_year, cal_month,
                         'year', cal_year, NULL,
                         'all', NULL, NULL) AS (grain, cal_year, cal_month)"""
    return (
        snapshot.groupBy("industry", "cal_year", "cal_month")
        .agg(
            expr("count(*) AS postings"),
            expr(f"hll_sketch_agg(company_id, {SKETCH_PRECISION}) AS companies"),
        )
        .selectExpr("industry", "postings", "companies", grains)
        .groupBy("grain", "industry", "cal_year", "cal_month")
        .agg(
            expr("sum(postings) AS postings"),
            expr("hll_sketch_estimate(hll_union_agg(companies)) AS hiring_companies"),
        )
    )


def open_postings_daily(
    postings: DataFrame, company_industries: DataFrame
) -> DataFrame:
    """Count open jobs and hiring companies per industry and day within the ``drop_date`` range.

    To avoid exploding jobs into one row per day, each job emits an open (+1) and a close (-1) event.
    Running totals of these deltas, first per company and then per industry, give the daily counts.
    """
    company_deltas = (
        _get_open_intervals(postings)
        .selectExpr("company_id", "stack(2, opens, 1, closes, -1) AS (open_date, jobs)")
        .groupBy("company_id", "open_date")
        .agg(expr("sum(jobs) AS jobs"))
    )
    company_window = Window.partitionBy("company_id").orderBy("open_date")
    industry_deltas = (
        company_deltas.withColumn("still_open", F.sum("jobs").over(company_window))
        .join(
            get_first_per_company(company_industries, "industry"), "company_id", "left"
        )
        .groupBy("industry", "open_date")
        .agg(
            expr("sum(jobs) AS job_change"),
            expr("sum(int(still_open > 0) - int(still_open > jobs)) AS company_change"),
        )
    )
    industry_window = Window.partitionBy("industry").orderBy("open_date")
    return (
        fill_calendar_gaps(industry_deltas, "open_date", "day", ["industry"])
        .select(
            "open_date",
            "industry",
            F.sum("job_change").over(industry_window).alias("open_jobs"),
            F.sum("company_change").over(industry_window).alias("hiring_companies"),
        )
        .filter("open_jobs > 0")
    )


def _get_open_intervals(postings: DataFrame) -> DataFrame:
    """Return each job's ``[opens, closes)`` interval clipped to the ``drop_date`` range, if non-empty."""
    start_date = postings.selectExpr("min(drop_date)").scalar()
    end_date_exclusive = postings.selectExpr("date_add(max(drop_date), 1)").scalar()
    return (
        postings.filter("job_id IS NOT NULL")
        .groupBy("job_id")
        .agg(
            min_by("company_id", "row_seq").alias("company_id"),
            epoch_date(min_by("listed_time", "row_seq")).alias("listed"),
            F.min(least(epoch_date("closed_time"), epoch_date("expiry"))).alias(
                "ended"
            ),
        )
        .filter("company_id IS NOT NULL AND listed IS NOT NULL")
        .select(
            "company_id",
            greatest("listed", start_date).alias("opens"),
            least("ended", end_date_exclusive).alias("closes"),
        )
        .filter("opens < closes")
    )
