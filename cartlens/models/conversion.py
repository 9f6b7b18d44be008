"""Conversion model: predicts cart-to-purchase conversion from brand and user history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.parsing import utc_date
from cartlens.models.examples import PENALTY
from cartlens.models.linear import LinearModel
from cartlens.models.logistic import fit_logistic
from cartlens.models.purchase import predict_purchase
from cartlens.operators.carts import HISTORY_COUNTS
from cartlens.operators.sampling import TEST, TRAIN, to_weighted_rows

CONVERSION_NUMERIC_FEATURES = tuple(f"log_{count}" for count in HISTORY_COUNTS)


def split_by_date(carts: DataFrame, test_start_date: date) -> DataFrame:
    """Add ``split``: train for carts before ``test_start_date`` (UTC), otherwise test."""
    is_train = utc_date(F.col("carted_at")) < F.lit(test_start_date)
    return carts.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def _with_features(carts: DataFrame) -> DataFrame:
    log_features = dict(zip(CONVERSION_NUMERIC_FEATURES, map(F.log1p, HISTORY_COUNTS)))
    # Every linear model requires a category column. A constant value gets zero weight.
    return carts.withColumns({**log_features, "category": F.lit("")})


def build_conversion_examples(carts: DataFrame) -> DataFrame:
    """Group ``label_cart_events`` output by features, label and ``split`` into weighted rows."""
    return _with_features(
        to_weighted_rows(carts.select("brand", *HISTORY_COUNTS, "label", "split"))
    )


def fit_conversion_model(examples: DataFrame, penalty: float = PENALTY) -> LinearModel:
    """Fit a logistic regression model on materialized, weighted examples."""
    return fit_logistic(examples, CONVERSION_NUMERIC_FEATURES, penalty=penalty)


def predict_conversion(model: LinearModel, carts: DataFrame) -> DataFrame:
    """Add the predicted conversion ``probability`` for each cart."""
    return predict_purchase(model, _with_features(carts)).select(
        *carts.columns, "probability"
    )
