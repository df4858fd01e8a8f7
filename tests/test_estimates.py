"""Tests that validate sketches, samples and models against exact results and held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from starmart.models.applies import estimate_applies
from starmart.models.forecast import backtest_posting_volume
from starmart.models.industry import predict_industries
from starmart.models.salary import estimate_salaries
from starmart.plans.dashboard import views_vs_applies_sample
from starmart.plans.periods import hiring_companies_approx
from starmart.plans.snapshot import read_snapshot
from starmart.queries import analysis, dashboard, models
from starmart.sources.dataset import Dataset
from starmart.storage import read_table
from tests.builders import make_batch, write_dataset
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)

# Maps each model to the reference SQL for all output columns except the last, which holds the estimate.
KNOWN_COLUMNS_SQL = {
    models.applies_model: models.VIEWED_JOBS_SQL,
    models.salary_model: models.STATED_SALARIES_SQL,
    models.industry_model: models.STATED_INDUSTRIES_SQL,
    models.company_segments: models.COMPANY_PROFILES_SQL,
    models.posting_volume_forecast: models.LATEST_DAILY_POSTINGS_SQL,
}


def split_train_test(predictions) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = predictions.to_pandas()
    return pdf[pdf.data_split == "train"], pdf[pdf.data_split == "test"]


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = dict(connect_duckdb(data_dir).sql(analysis.SORTED_SALARIES_SQL).fetchall())
    estimated = analysis.salary_quartiles_approx(spark, data_dir).collect()
    for industry, count, minimum, *quartiles, maximum in estimated:
        values = exact.pop(industry)
        assert (count, minimum, maximum) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )
    assert not exact


def test_approx_company_counts_are_within_tolerance(spark, data_dir):
    exact = collect_sorted_rows(
        connect_duckdb(data_dir).sql(analysis.HIRING_COMPANIES_SQL).to_arrow_table()
    )
    estimated = collect_sorted_rows(analysis.hiring_companies_approx(spark, data_dir))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert group == exact_group
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_company_sketches_stay_accurate_at_high_cardinality_and_after_merging(spark):
    jobs = spark.range(600_000).selectExpr(
        "'a' AS industry",
        "2024 AS cal_year",
        "int(id / 100000) AS cal_month",
        "id % 250000 AS company_id",
    )
    for row in hiring_companies_approx(jobs).collect():
        assert row.hiring_companies == pytest.approx(
            100_000 if row.grain == "month" else 250_000, rel=0.05
        )


def test_stratified_sample_is_capped_weighted_representative_and_deterministic(
    spark, data_dir
):
    jobs = connect_duckdb(data_dir).sql(dashboard.TOP_INDUSTRY_POSTINGS_SQL).df()
    sample_table = dashboard.views_vs_applies_sample(spark, data_dir).toArrow()
    sample = sample_table.to_pandas()
    assert sample.job_id.is_unique and len(sample.merge(jobs)) == len(sample)
    for industry, population in jobs.groupby("industry"):
        stratum = sample[sample.industry == industry]
        assert len(stratum) == min(len(population), 200)
        assert np.allclose(stratum.weight, len(population) / len(stratum))
        for column in ("views", "job_id"):
            thresholds = population[column].unique()
            cdf_diffs = (
                (stratum[column] <= x).mean() - (population[column] <= x).mean()
                for x in thresholds
            )
            assert max(map(abs, cdf_diffs)) < 0.2
    assert_rows(
        views_vs_applies_sample(read_snapshot(spark, data_dir).repartition(5)),
        collect_sorted_rows(sample_table),
    )


def test_applies_model_beats_global_rate_baseline_without_label_leakage(
    spark, sample_dir
):
    predictions = models.applies_model(spark, sample_dir).toArrow()
    train, test = split_train_test(predictions)
    error = (test.predicted_applies - test.applies).abs().mean()
    baseline = (
        (test.views * train.applies.sum() / train.views.sum() - test.applies)
        .abs()
        .mean()
    )
    assert error <= 0.85 * baseline

    star = Dataset(spark, sample_dir).star()
    relabelled = star.fact.withColumn(
        "applies", expr("if(job_id % 5 = 0, 1000, applies)")
    )
    estimates = estimate_applies(relabelled, star.companies)
    assert_rows(
        estimates.predictions.drop("applies"),
        collect_sorted_rows(predictions.drop_columns("applies")),
    )
    assert estimates.scores.first().model_error == pytest.approx(
        (test.predicted_applies - 1000).abs().mean()
    )


def test_salary_model_beats_median_baseline_and_publishes_scores(
    spark, sample_dir, tmp_path
):
    train, test = split_train_test(
        models.salary_model(spark, sample_dir, str(tmp_path)).toArrow()
    )
    error = np.log(test.predicted_salary / test.stated_salary).abs().median()
    baseline = np.log(train.stated_salary.median() / test.stated_salary).abs().median()
    assert error <= 0.8 * baseline
    published_scores = tuple(read_table(spark, str(tmp_path)).first())
    assert published_scores == pytest.approx((len(test), error, baseline), rel=0.03)


def test_models_retain_rare_word_and_industry_at_high_cardinality(spark):
    # Two companies share each synthetic word and industry, except the last, unique to the top-paying company.
    keys = [key for key in range(4_000) if key % 5][:3_001]
    pay_fields = {"pay_period": "YEARLY", "currency": "USD"}
    postings = [
        pay_fields
        | {
            "job_id": key,
            "company_id": key,
            "title": f"w{i // 2}",
            "med_salary": 3e4 + key % 9 * 5e3,
        }
        for i, key in enumerate(keys)
    ]
    postings[-1]["med_salary"] = 4e5
    holdout = [
        {"job_id": key, "company_id": key, "title": word}
        for key, word in ((5, "w1500"), (10, "new"))
    ]
    industries = [
        {"company_id": key, "industry": f"i{i // 2}"} for i, key in enumerate(keys)
    ]
    batch = make_batch(spark, postings + holdout, industries)

    rare, unseen = (
        estimate_salaries(batch)
        .predictions.where("job_id % 5 = 0")
        .sort("job_id")
        .collect()
    )
    assert rare.predicted_salary > 1.02 * unseen.predicted_salary
    predictions = predict_industries(
        batch.postings, batch.company_industries
    ).predictions
    assert predictions.where("company_id = 5").first().predicted_industry == "i1500"


def test_industry_model_beats_majority_class_baseline_without_label_leakage(
    spark, sample_dir
):
    predictions = models.industry_model(spark, sample_dir).toArrow()
    train, test = split_train_test(predictions)
    baseline = (test.stated_industry == train.stated_industry.mode()[0]).mean()
    assert (test.predicted_industry == test.stated_industry).mean() >= baseline + 0.15
    accuracy = (test.predicted_industry == test.stated_industry).mean()
    assert tuple(spark.table("industry_scores").first()) == pytest.approx(
        (len(test), accuracy, baseline)
    )

    dataset = Dataset(spark, sample_dir)
    masked_industry = expr("if(company_id % 5 = 0, 'x', industry)")
    relabelled = dataset.company_industries().withColumn("industry", masked_industry)
    rerun_predictions = predict_industries(dataset.postings(), relabelled).predictions
    columns = ["company_id", "predicted_industry"]
    assert_rows(
        rerun_predictions.select(columns),
        collect_sorted_rows(predictions.select(columns)),
    )


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    pdf = models.company_segments(spark, sample_dir).toPandas()
    features = np.c_[
        np.log(pdf.postings),
        np.log1p(pdf.mean_views),
        pdf.remote_share,
        pdf.sponsored_share,
    ]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert squared_distances[pdf.index, pdf.segment].sum() <= 0.55 * (points**2).sum()


def test_forecast_beats_trailing_mean_baseline_without_lookahead(spark, sample_dir):
    star = Dataset(spark, sample_dir).star()
    estimates = backtest_posting_volume(star.fact, star.companies, star.dates)
    totals = (
        estimates.predictions.toPandas().groupby("forecast_date").sum(numeric_only=True)
    )
    first_day = f"DATE '{totals.index[0]}'"
    [(trailing_mean,)] = connect_duckdb(sample_dir).sql(f"""SELECT count(industry) / 28
            FROM stored_fact JOIN stored_companies USING (company_id) JOIN stored_dates USING (date_id)
            WHERE {first_day} - listed_time::DATE BETWEEN 1 AND 28""").fetchall()
    error = (totals.predicted_postings - totals.actual_postings).abs().mean()
    baseline = (trailing_mean - totals.actual_postings).abs().mean()
    assert error <= 0.85 * baseline
    assert estimates.scores.first()[1:] == pytest.approx((error, baseline))

    filtered_dates = star.dates.where(
        f"date(listed_time) NOT BETWEEN {first_day} AND {first_day} + 20"
    )
    rerun_predictions = backtest_posting_volume(
        star.fact, star.companies, filtered_dates
    ).predictions
    assert_rows(
        rerun_predictions.drop("actual_postings"),
        collect_sorted_rows(estimates.predictions.drop("actual_postings")),
    )


@pytest.mark.parametrize("model", KNOWN_COLUMNS_SQL)
def test_models_return_valid_estimates_for_edge_case_rows(spark, odd_dir, model):
    result = model(spark, odd_dir).toArrow()
    assert_matches_sql(
        result.drop_columns(result.column_names[-1]), KNOWN_COLUMNS_SQL[model], odd_dir
    )
    estimates = result.columns[-1].to_pylist()
    if model is models.industry_model:
        assert set(estimates) <= set(split_train_test(result)[0].stated_industry)
    else:
        assert all(0 <= estimate < math.inf for estimate in estimates)


@pytest.mark.parametrize("model", KNOWN_COLUMNS_SQL)
@pytest.mark.parametrize("key", [1, 5], ids=["one training row", "no training row"])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, model, key):
    ids = dict.fromkeys(["job_id", "company_id", "salary_id", "date_id"], key)
    dataset = write_dataset(
        tmp_path,
        postings=[
            ids
            | {
                "title": "",
                "med_salary": 9.0,
                "pay_period": "YEARLY",
                "currency": "USD",
            }
        ],
        company_industries=[ids | {"industry": "Mining"}],
        stored_fact=[ids | {"views": 4, "applies": 1, "apply_rate": 25.0}],
    )
    rows = model(spark, dataset).collect()
    assert len(rows) == (0 if model is models.posting_volume_forecast else 1)
    for *_, estimate in rows:
        if model is models.industry_model:
            assert estimate == ("Mining" if key == 1 else None)
        else:
            assert 0 <= estimate < math.inf
