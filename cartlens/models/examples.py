"""Selection of training examples and feature columns from prepared events.

Models train on weighted rows (see ``operators.sampling.to_weighted_rows``): identical examples are
aggregated into a single row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.functions.numbers import is_finite
from cartlens.operators.cleaning import is_complete
from cartlens.operators.sampling import TRAIN_SHARE, split_weighted_rows
from cartlens.schemas import CART, PURCHASE
from cartlens.workspace import materialize

# Categorical columns are one-hot encoded; numeric columns are used directly.
CATEGORICAL_FEATURES = ("brand", "category")
PRICE_NUMERIC_FEATURES = ("hour", "day", "month")
EVENT_NUMERIC_FEATURES = ("price", *PRICE_NUMERIC_FEATURES)

# The L2 penalty for all linear models, applied to the weights of standardised features.
PENALTY = 0.1

# An event's label is the index of its type in this tuple, regardless of class frequency.
PURCHASE_CLASSES = (CART, PURCHASE)


@dataclass(frozen=True)
class TrainingSpec:
    """The L2 penalty and train/test split settings used to train and evaluate a model."""

    penalty: float = PENALTY
    train_share: float = TRAIN_SHARE
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.penalty < 0:
            raise ValueError(f"a penalty cannot be negative, as {self.penalty} is")

    def split(self, examples: DataFrame) -> DataFrame:
        """Return materialized, weighted examples with a train/test ``split`` column."""
        return materialize(split_weighted_rows(examples, self.train_share, self.seed))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events that have an event type, all model features and a finite price."""
    required_cols = ("event_type", *CATEGORICAL_FEATURES, *PRICE_NUMERIC_FEATURES)
    return events.filter(is_complete(required_cols) & is_finite(F.col("price")))


def label_events(
    events: DataFrame, classes: Sequence[str] = PURCHASE_CLASSES
) -> DataFrame:
    """Keep valid events whose type is in ``classes`` and add its zero-based index as ``label``."""
    label = F.array_position(F.lit(list(classes)), F.col("event_type")) - 1
    filtered_df = filter_valid_events(events).filter(F.col("event_type").isin(*classes))
    return filtered_df.withColumn("label", label.cast("int"))
