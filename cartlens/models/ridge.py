"""Exact single-pass ridge regression on brand, category and a few numeric features.

The model minimises

    mean squared error + (penalty / s) * sum((weight * feature's standard deviation) ** 2)

using population standard deviations, where ``s`` is that of the label. This is the objective of
MLlib's ``LinearRegression``, whose exact solver is limited to 4,096 features and whose iterative
solver needs dozens of passes with such a small penalty. See ``least_squares`` for how brand
weights stay distributed.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.models.examples import CATEGORICAL_FEATURES
from cartlens.models.least_squares import (
    Features,
    LeastSquaresProblem,
    collect_category_moments,
    constant_weights,
    compute_example_moments,
    update_weights,
    moment_column_name,
)
from cartlens.models.linear import INTERCEPT, LinearModel
from cartlens.sources.literals import create_literal_df


def compute_cell_moments(
    examples: DataFrame, numeric_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute moments per brand and category: sufficient statistics for fitting and evaluation."""
    return compute_example_moments(
        examples, numeric_cols, (*group_cols, *CATEGORICAL_FEATURES)
    )


def cell_row_count() -> Column:
    """Return the number of examples aggregated into a row of ``compute_cell_moments``."""
    return F.col(moment_column_name(0, 0)).cast("long")


def compute_holdout_rmse(
    model: LinearModel, cells: DataFrame, numeric_cols: Sequence[str], num_outputs: int
) -> list[float]:
    """Compute the RMSE of each model output from the result of ``compute_cell_moments``."""

    def compute_rmse(output: int) -> Column:
        weights = model.number_weights(output)
        # The residual is linear in (1, numeric features, label), so moments give its sum of squares.
        coefs = [
            F.get("margins", output),
            *[weights[name] for name in numeric_cols],
            -1.0,
        ]
        squared_error = sum(
            F.col(moment_column_name(i, j))
            * (coefs[i] * coefs[j] * (1 if i == j else 2))
            for i, j in combinations_with_replacement(range(len(coefs)), 2)
        )
        return F.sqrt(F.abs(F.sum(squared_error)) / F.sum(cell_row_count()))

    scored_at_zero = model.score(
        cells.withColumns(dict.fromkeys(numeric_cols, F.lit(0)))
    )
    return list(scored_at_zero.agg(*map(compute_rmse, range(num_outputs))).first())


def fit_ridge(
    cells: DataFrame, numeric_cols: Sequence[str], penalties: Sequence[float]
) -> LinearModel:
    """Fit a model with one output per penalty on materialized ``compute_cell_moments`` rows."""
    features = Features.of(collect_category_moments(cells), numeric_cols)
    if not features.rows:
        intercept = (INTERCEPT, "", 1.0, [0.0] * len(penalties))
        return LinearModel(
            create_literal_df(cells.sparkSession, [intercept], LinearModel.SCHEMA)
        )

    cells = cells.withColumns({"rows": cell_row_count(), "start_0": F.lit(0.0)})
    if not features.label_variance:
        intercept_only = constant_weights(
            cells, "rows", features, [features.label_mean] * len(penalties)
        )
        return intercept_only.as_model(features)
    penalty_scale = features.rows / math.sqrt(features.label_variance)
    initial_weights = 0 * features.variances
    problems = [
        LeastSquaresProblem(0, penalty * penalty_scale, initial_weights)
        for penalty in penalties
    ]
    return update_weights(cells, features, problems)[0].as_model(features)
