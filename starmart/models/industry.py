"""Predict an industry for companies that have none in the lookup table."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    xxhash64,
)

from starmart.functions.text import words
from starmart.models.training import IS_TEST, IS_TRAIN, Estimates, data_split
from starmart.operators.joins import lookup_join
from starmart.plans.star import get_first_per_company, deduplicate_postings
from starmart.schemas import BIGINT, STRING, build_schema
from starmart.storage import materialize_all, settle

COMPANY_COLUMNS = ("company_id", "data_split", "stated_industry")
PREDICTION_SCHEMA = build_schema(company_id=BIGINT, likeliest=STRING)
# Companies are scored in blocks of about this many (company, word) pairs.
USES_PER_BLOCK = 50_000

# Pickle the scoring code by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def predict_industries(
    postings: DataFrame, company_industries: DataFrame, smoothing: float = 0.5
) -> Estimates:
    """Compute ``predicted_industry`` for every company with a non-null job title, evaluated by accuracy.

    The model is naive Bayes over the words in a company's job titles, each weighted by 1 + log of the
    number of jobs containing it. It is stored as DataFrames, so it covers every word and every industry.
    A company is scored against the industries with which it shares a word. If there are none, it falls
    back to the most frequent industry, which is also the baseline prediction.

    A frequent word occurs in most companies and most industries. To avoid shuffling their cross product,
    each block of companies receives the model rows for its words once and is scored within one task.
    """
    word_weights = settle(_title_word_weights(postings, company_industries))
    train = word_weights.where(IS_TRAIN).withColumnRenamed(
        "stated_industry", "industry"
    )
    word_scores, industry_stats = materialize_all(
        train.where("word IS NOT NULL")
        .groupBy("word", "industry")
        .agg(log1p(F.sum("weight") / smoothing).alias("evidence")),
        train.groupBy("industry").agg(
            expr("count(DISTINCT company_id) AS companies"),
            expr("sum(weight) AS total"),
        ),
    )
    vocab_size = word_scores.selectExpr("count(DISTINCT word)").scalar()
    majority_class = industry_stats.selectExpr(
        "min(struct(-companies, industry)).industry"
    ).scalar()
    priors = industry_stats.select(
        "industry",
        log("companies").alias("prior"),
        log(col("total") + smoothing * vocab_size).alias("dilution"),
    )

    block = pmod(
        xxhash64("company_id"), lit(word_weights.count() // USES_PER_BLOCK + 1)
    ).alias("block")
    block_words, priors = materialize_all(
        word_weights.select(block, "word").distinct(), priors
    )
    model = lookup_join(block_words, word_scores, "word", spread_by="block")
    model = lookup_join(model, priors, "industry", spread_by="word")
    scored = (
        word_weights.select(block, "company_id", "word", "weight")
        .groupBy("block")
        .cogroup(model.groupBy("block"))
        .applyInArrow(_predict_block, PREDICTION_SCHEMA)
    )
    predictions = settle(
        word_weights.select(*COMPANY_COLUMNS)
        .distinct()
        .join(scored.hint("merge"), "company_id", "left")
        .select(
            *COMPANY_COLUMNS,
            coalesce("likeliest", majority_class).alias("predicted_industry"),
        )
    )

    def accuracy(prediction_col: str) -> Column:
        return avg((col("stated_industry") == col(prediction_col)).cast("int"))

    scores = (
        predictions.where(IS_TEST)
        .withColumn("commonest", majority_class)
        .agg(
            count("*").alias("test_rows"),
            accuracy("predicted_industry").alias("model_accuracy"),
            accuracy("commonest").alias("baseline_accuracy"),
        )
    )
    return Estimates(predictions, scores)


def _predict_block(uses: pa.Table, model: pa.Table) -> pa.Table:
    """Predict the most likely industry for each company in a block that has a word in ``model``.

    Ties go to the industry that sorts first.
    """
    industries, first_rows, industry_codes = np.unique(
        model["industry"].to_numpy(), return_index=True, return_inverse=True
    )
    log_prior, log_normalizer = (
        model[name].to_numpy()[first_rows] for name in ("prior", "dilution")
    )
    word_scores = model["evidence"].to_numpy()
    weights = uses["weight"].to_numpy()
    word_index = _row_indices_by_value(model, "word")
    title_words = uses["word"].to_pylist()

    company_ids, predictions = [], []
    for company_id, company_rows in _row_indices_by_value(uses, "company_id").items():
        if in_vocab_rows := [i for i in company_rows if title_words[i] in word_index]:
            rows_per_word = [word_index[title_words[i]] for i in in_vocab_rows]
            model_rows = np.concatenate(rows_per_word)
            weighted_scores = word_scores[model_rows] * np.repeat(
                weights[in_vocab_rows], list(map(len, rows_per_word))
            )
            candidates = np.flatnonzero(np.bincount(industry_codes[model_rows]))
            score_sums = np.bincount(industry_codes[model_rows], weighted_scores)[
                candidates
            ]
            neg_log_posterior = (
                weights[company_rows].sum() * log_normalizer[candidates]
                - log_prior[candidates]
                - score_sums
            )
            company_ids.append(company_id)
            predictions.append(
                industries[candidates[neg_log_posterior.round(6).argmin()]]
            )
    return pa.table(
        [pa.array(company_ids, pa.int64()), pa.array(predictions, pa.string())],
        PREDICTION_SCHEMA.names,
    )


def _row_indices_by_value(rows: pa.Table, column: str) -> dict[object, np.ndarray]:
    """Map each non-null value of ``column`` to its row indices."""
    return rows.select([column]).to_pandas().groupby(column).indices


def _title_word_weights(
    postings: DataFrame, company_industries: DataFrame
) -> DataFrame:
    """Compute the ``weight`` of each word in each company's job titles."""
    word_weights = (
        deduplicate_postings(
            postings.select("row_seq", "job_id", "company_id", "title")
        )
        .where("title IS NOT NULL")
        .select("company_id", explode_outer(words("title")).alias("word"))
        .groupBy("company_id", "word")
        .agg(expr("1 + ln(count(*)) AS weight"))
    )
    labels = get_first_per_company(company_industries, "industry").toDF(
        "company_id", "stated_industry"
    )
    labelled = lookup_join(
        word_weights, labels, "company_id", "left", spread_by="word", keys_like=postings
    )
    return labelled.select("*", data_split(isnotnull("stated_industry"), "company_id"))
