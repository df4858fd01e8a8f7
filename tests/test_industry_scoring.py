"""Tests that blockwise scoring matches naive Bayes without shuffling the company-industry cross product."""

import math
import random
from collections import Counter, defaultdict

from starmart.models import industry
from tests.builders import make_batch
from tests.compare import assert_rows
from tests.plans import get_operator_input_columns, written_tables


def test_blockwise_scoring_matches_naive_bayes_without_shuffling_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(industry, "USES_PER_BLOCK", 25, raising=False)
    rng = random.Random(0)
    titles = {
        company: [f"w{rng.randrange(12)}" for _ in range(4)] for company in range(60)
    }
    labels = {company: f"i{rng.randrange(7)}" for company in titles}
    jobs = [(company, title) for company in titles for title in titles[company]]
    batch = make_batch(
        spark,
        [
            {"job_id": job, "company_id": company, "title": title}
            for job, (company, title) in enumerate(jobs)
        ],
        [
            {"company_id": company, "industry": label}
            for company, label in labels.items()
        ],
    )
    with written_tables() as tables:
        predictions = industry.predict_industries(
            batch.postings, batch.company_industries
        ).predictions
    # Only the shuffle that counts training companies may carry both columns, with one label per company.
    assert (
        sum(
            {"company_id", "industry"} <= columns
            for columns in get_operator_input_columns("Exchange", tables)
        )
        == 1
    )

    weights = {
        key: {word: 1 + math.log(n) for word, n in Counter(titles[key]).items()}
        for key in titles
    }
    train = [company for company in titles if company % 5]
    model = defaultdict(Counter)
    for company in train:
        model[labels[company]].update(weights[company])
    class_counts = Counter(map(labels.get, train))
    vocab_size = len(set().union(*model.values()))

    def predict_label(words):
        def sort_key(label):
            total = sum(model[label].values()) + vocab_size / 2
            log_likelihood = sum(
                words[word] * math.log((model[label][word] + 0.5) / total)
                for word in words
            )
            return round(-log_likelihood - math.log(class_counts[label]), 6), label

        return min(
            (label for label in model if model[label].keys() & words), key=sort_key
        )

    expected = [(company, predict_label(weights[company])) for company in titles]
    assert_rows(predictions.select("company_id", "predicted_industry"), expected)
