"""Forecast daily postings per industry and backtest against the most recent weeks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, datediff, expr, get, lit

from starmart.functions.dates import calendar_date
from starmart.models.training import Estimates
from starmart.plans.star import with_dimensions
from starmart.storage import materialize

HORIZON_DAYS = 28
# Lookback windows for estimating each industry's level and the weekly seasonality.
LEVEL_WEEKS = 4
SEASONALITY_WEEKS = 52


def backtest_posting_volume(
    fact: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> Estimates:
    """Forecast the last ``horizon_days`` days of listings from the days before them.

    The forecast is each industry's recent weekly volume times a day-of-week share, estimated across
    all industries over the past year. The baseline uses uniform shares. Both are evaluated by the mean
    absolute error of the daily totals.
    """
    daily = _daily_postings(fact, companies, dates)
    forecast_end = lit(daily.selectExpr("max(day)").first()[0]).cast("date")
    forecast_start = date_sub(forecast_end, horizon_days - 1)
    daily = daily.withColumn("ahead", datediff("day", forecast_start))

    history = daily.filter("ahead < 0")
    levels = history.groupBy("industry").agg(
        expr(
            f"sum(if(ahead >= {-7 * LEVEL_WEEKS}, postings, 0)) / {LEVEL_WEEKS} AS per_week"
        )
    )
    weekday_share = get(lit(_weekday_shares(history)), expr("ahead % 7"))
    forecast = (
        levels.selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS ahead")
        .join(daily, ["industry", "ahead"], "left")
        .select(
            "industry",
            date_add(forecast_start, "ahead").alias("forecast_date"),
            expr("coalesce(postings, 0) AS actual_postings"),
            (col("per_week") * weekday_share).alias("predicted_postings"),
            expr("per_week / 7 AS baseline"),
        )
    )
    daily_errors = forecast.groupBy("forecast_date").agg(
        expr("sum(actual_postings) AS postings"),
        expr("abs(sum(predicted_postings - actual_postings)) AS model"),
        expr("abs(sum(baseline - actual_postings)) AS baseline"),
    )
    scores = daily_errors.selectExpr(
        "sum(postings) AS test_rows",
        "avg(model) AS model_error",
        "avg(baseline) AS baseline_error",
    )
    return Estimates(forecast.drop("baseline"), scores)


def _daily_postings(
    fact: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    industries = companies.select("company_id", "industry").dropna()
    listed_times = dates.select("date_id", "listed_time").dropna()
    return materialize(
        with_dimensions(fact, company_id=industries, date_id=listed_times)
        .groupBy("industry", calendar_date("listed_time").alias("day"))
        .agg(expr("count(*) AS postings"))
    )


def _weekday_shares(history: DataFrame) -> list[float]:
    """Return the smoothed share of postings per weekday, starting with the first forecast day's weekday."""
    recent = history.filter(f"ahead >= {-7 * SEASONALITY_WEEKS}")
    weekday_counts = dict(
        recent.groupBy(expr("pmod(ahead, 7)")).sum("postings").collect()
    )
    smoothed = [weekday_counts.get(weekday, 0) + 1 for weekday in range(7)]
    return [count / sum(smoothed) for count in smoothed]
