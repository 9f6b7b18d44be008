"""The price model: ridge regression of price on brand, category, hour, day and month."""

from collections import Counter
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.models.examples import (
    CATEGORICAL_FEATURES,
    PENALTY,
    PRICE_NUMERIC_FEATURES,
    filter_valid_events,
)
from cartlens.models.linear import LinearModel
from cartlens.models.ridge import (
    compute_cell_moments,
    cell_row_count,
    fit_ridge,
    compute_holdout_rmse,
)
from cartlens.operators.sampling import ensure_weighted, to_weighted_rows
from cartlens.sources.literals import create_literal_df
from cartlens.workspace import materialize, map_concurrently

PRICE_COLUMNS = (*CATEGORICAL_FEATURES, *PRICE_NUMERIC_FEATURES, "price")

_FOLD_ERRORS_SCHEMA = (
    "penalty double, fold int, train_rows long, test_rows long, rmse double"
)


def build_price_examples(events: DataFrame) -> DataFrame:
    """Aggregate valid events into weighted rows, grouped by the model's features and price."""
    return to_weighted_rows(filter_valid_events(events).select(*PRICE_COLUMNS))


def fit_price_model(
    examples: DataFrame, penalties: Sequence[float] = (PENALTY,)
) -> LinearModel:
    """Fit a model with one output per penalty on valid events, weighted or unweighted."""
    labelled = ensure_weighted(examples).withColumn("label", F.col("price"))
    return fit_ridge(
        materialize(compute_cell_moments(labelled, PRICE_NUMERIC_FEATURES)),
        PRICE_NUMERIC_FEATURES,
        penalties,
    )


def predict_price(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``, and an ``unseen`` flag for brands or categories not seen in training."""
    prediction = F.get("margins", 0).alias("prediction")
    return model.score(df).select(*df.columns, "unseen", prediction)


def cross_validate(
    events: DataFrame, penalties: Sequence[float], num_folds: int
) -> DataFrame:
    """Cross-validate by month and return ``penalty, fold, train_rows, test_rows, rmse``.

    A month's fold is its number modulo ``num_folds``. Events are scanned once: all fits and errors
    are computed from the moments per fold, brand and category.
    """
    examples = ensure_weighted(filter_valid_events(events)).withColumns(
        {"label": F.col("price"), "fold": F.pmod("month", F.lit(num_folds))}
    )
    cells = materialize(
        compute_cell_moments(examples, PRICE_NUMERIC_FEATURES, ["fold"])
    )
    fold_sizes = Counter(
        dict(cells.groupBy("fold").agg(F.sum(cell_row_count())).collect())
    )

    def evaluate_fold(fold: int) -> list[tuple]:
        is_holdout = F.col("fold") == fold
        train_rows = fold_sizes.total() - fold_sizes[fold]
        errors = [None] * len(penalties)
        if train_rows:
            model = fit_ridge(
                cells.filter(~is_holdout), PRICE_NUMERIC_FEATURES, penalties
            )
            errors = compute_holdout_rmse(
                model, cells.filter(is_holdout), PRICE_NUMERIC_FEATURES, len(penalties)
            )
        return [
            (p, fold, train_rows, fold_sizes[fold], rmse)
            for p, rmse in zip(penalties, errors)
        ]

    fold_results = map_concurrently(
        events.sparkSession, evaluate_fold, sorted(fold_sizes)
    )
    return create_literal_df(
        events.sparkSession, chain.from_iterable(fold_results), _FOLD_ERRORS_SCHEMA
    )


def best_penalty(errors: DataFrame) -> DataFrame:
    """Return the penalty with the lowest mean RMSE across the folds of ``cross_validate``."""
    mean_errors = (
        errors.groupBy("penalty").agg(F.avg("rmse").alias("mean_rmse")).dropna()
    )
    return mean_errors.orderBy("mean_rmse", "penalty").limit(1)
