"""Shared model utilities: the train/test split, token features and the result type."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, when

from starmart.functions import ColumnOrName

# One labelled row in this many is held out for testing.
HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 16
IS_TRAIN = "data_split = 'train'"
IS_TEST = "data_split = 'test'"


@dataclass(frozen=True)
class Estimates:
    """A model's ``predictions``, and one row of ``scores`` comparing it to a baseline on held-out data."""

    predictions: DataFrame
    scores: DataFrame


def data_split(is_labelled: Column, key: str) -> Column:
    """Assign each row to ``unlabeled``, ``test`` or ``train``.

    A labelled row's split depends only on its key, so it is stable across runs.
    """
    is_held_out = col(key) % HOLDOUT_MODULUS == 0
    split = when(~is_labelled, "unlabeled").when(is_held_out, "test").otherwise("train")
    return split.alias("data_split")


def category_tokens(**categories: ColumnOrName) -> Column:
    """Build an array with one ``name=value`` token per category. Null is treated as a distinct value."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in categories.items())
    )


def with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Hash ``tokens`` into a ``features`` vector, which bounds the model size without dropping tokens."""
    return HashingTF(
        numFeatures=num_features, inputCol="tokens", outputCol="features"
    ).transform(df)
