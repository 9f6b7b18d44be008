"""Penalised least squares on brand, category and a few numeric features, for any number of brands.

Each example has exactly one brand, so a brand's optimal weight depends only on its own aggregates
and the non-brand weights. Eliminating brands from the normal equations leaves a reduced system
(the Schur complement) over categories, intercept and numeric features, in that order. Only that
system is collected to the driver; brand aggregates and weights stay distributed. The price model
solves one such problem, and the logistic models solve a short sequence of them.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartlens.models.convergence import warn_not_converged
from cartlens.models.linear import INTERCEPT, LinearModel
from cartlens.session import DIRECT_CATEGORIES_LIMIT
from cartlens.sources.literals import double_array_literal, create_literal_df
from cartlens.workspace import materialize, run_actions_concurrently

MAX_GRADIENT_STEPS = 1_000
_RESIDUAL_TOLERANCE = 1e-11


def moment_column_name(i: int, j: int, moment_set: int = 0) -> str:
    """Return the column name for the cross moment ``i, j`` of (1, numeric features, target)."""
    return f"product_{moment_set}_{min(i, j)}_{max(i, j)}"


def compute_example_moments(
    examples: DataFrame, numeric_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the min, max and weighted cross moments of (1, numeric features, label) per group."""
    values = ["1D", *[f"double({name})" for name in (*numeric_cols, "label")]]
    agg_exprs = [
        f"sum(copies * {values[i]} * {values[j]}) as {moment_column_name(i, j)}"
        for i, j in combinations_with_replacement(range(len(values)), 2)
    ]
    for i, value in enumerate(values):
        agg_exprs += [f"min({value}) as low_{i}", f"max({value}) as high_{i}"]
    return examples.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def collect_category_moments(cells: DataFrame) -> list[Row]:
    """Roll up the moments of (brand, category) cells by category and collect them."""
    agg_by_prefix = {"product": "sum", "low": "min", "high": "max"}
    prefixes = {name: name.split("_")[0] for name in cells.columns}
    agg_exprs = [
        f"{agg_by_prefix[prefix]}({name}) as {name}"
        for name, prefix in prefixes.items()
        if prefix in agg_by_prefix
    ]
    return cells.groupBy("category").agg(*map(F.expr, agg_exprs)).collect()


@dataclass(frozen=True)
class Features:
    """Summary statistics of the label and non-brand features, using population variances."""

    rows: float
    categories: list[str]
    numbers: Sequence[str]
    variances: np.ndarray
    label_mean: float
    label_variance: float

    @classmethod
    def of(cls, moments: Sequence[Row], numeric_cols: Sequence[str]) -> "Features":
        """Build from collected ``compute_example_moments`` rows, each covering one category."""
        counts = Counter()
        for row in moments:
            counts[row.category] += row[moment_column_name(0, 0)]
        num_rows = counts.total()
        categories = sorted(counts)

        def mean(i: int, j: int = 0) -> float:
            return sum(row[moment_column_name(i, j)] for row in moments) / max(
                num_rows, 1
            )

        def variance(i: int) -> float:
            varies = (
                len(
                    {
                        row[f"{bound}_{i}"]
                        for row in moments
                        for bound in ("low", "high")
                    }
                )
                > 1
            )
            return max(mean(i, i) - mean(i) ** 2, 0) * varies

        frequencies = np.array([counts[category] / num_rows for category in categories])
        *numeric_variances, label_variance = map(variance, range(len(numeric_cols) + 2))
        variances = np.append(frequencies * (1 - frequencies), numeric_variances)
        return cls(
            num_rows,
            categories,
            numeric_cols,
            variances,
            mean(len(numeric_cols) + 1),
            label_variance,
        )

    @property
    def intercept(self) -> int:
        """The index of the intercept in the reduced system."""
        return len(self.categories)

    @cached_property
    def place(self) -> Column:
        """The index of a row's category in the reduced system."""
        return (F.array_position(F.lit(self.categories), F.col("category")) - 1).cast(
            "int"
        )

    @cached_property
    def scales(self) -> np.ndarray:
        """Each feature's standard deviation: 0 for a constant feature, but 1 for the intercept."""
        return np.sqrt(self.variances) + (
            np.arange(len(self.variances)) == self.intercept
        )

    def brand_variance(self) -> Column:
        frequency = F.col("rows") / self.rows
        return frequency * (1 - frequency)


class Weights(NamedTuple):
    """Reduced-system weights (one row per output) and a ``brand, rows, weights`` DataFrame."""

    small: np.ndarray
    brands: DataFrame

    def as_model(self, features: Features, variance_factor: float = 1.0) -> LinearModel:
        brand_stddev = F.sqrt(features.brand_variance() * variance_factor)
        brand_df = self.brands.select(F.lit("brand"), "brand", brand_stddev, "weights")
        keys = [("category", category) for category in features.categories]
        keys += [(name, "") for name in (INTERCEPT, *features.numbers)]
        stddevs = np.sqrt(features.variances * variance_factor)
        stddevs[features.intercept] = 1.0
        terms = [
            (*key, *rest) for key, *rest in zip(keys, stddevs, self.small.T.tolist())
        ]
        non_brand_df = create_literal_df(
            brand_df.sparkSession, terms, LinearModel.SCHEMA
        )
        return LinearModel(materialize(non_brand_df.union(brand_df)))


def constant_weights(
    df: DataFrame, count_col: str, features: Features, intercepts: Sequence[float]
) -> Weights:
    """Return intercept-only weights that predict ``intercepts`` for every weighted row of ``df``."""
    reduced_weights = np.zeros((len(intercepts), len(features.variances)))
    zeros = double_array_literal(reduced_weights[:, 0]).alias("weights")
    reduced_weights[:, features.intercept] = intercepts
    return Weights(
        reduced_weights, df.groupBy("brand").agg(F.sum(count_col).alias("rows"), zeros)
    )


class LeastSquaresProblem(NamedTuple):
    """A least-squares fit of the cells' target, the residual of the initial weights ``start``.

    ``moments`` selects the set of moment columns. Each weight's penalty is its square times its
    feature's variance times ``strength``. Initial brand weights come from ``start_<moments>``.
    """

    moments: int
    strength: float
    start: np.ndarray


def _entry(index: Column | int, totals: Column) -> Column:
    return F.struct(F.lit(index).alias("place"), totals.alias("totals"))


class _NormalEquations:
    """The normal equations of several problems over the same materialized cells."""

    def __init__(
        self,
        cells: DataFrame,
        features: Features,
        problems: Sequence[LeastSquaresProblem],
    ):
        self._cells = cells
        self._features = features
        self._problems = problems
        self._width = width = len(features.numbers) + 1
        self._ridge = np.outer(
            [problem.strength for problem in problems], features.variances
        )

        def moment_array(template: str, j: int) -> Column:
            terms = (
                template.format(moment_column_name(0, j, problem.moments))
                for problem in problems
            )
            return F.expr(f"array({', '.join(terms)})")

        category_entries = F.sort_array(
            F.collect_list(_entry(features.place, moment_array("{}", 0)))
        )
        numeric_entries = [
            _entry(features.intercept + j, moment_array("sum({})", j))
            for j in range(width)
        ]
        brands = cells.groupBy("brand").agg(
            F.sum("rows").alias("rows"),
            F.array(*[F.max(f"start_{problem.moments}") for problem in problems]).alias(
                "starts"
            ),
            F.concat(category_entries, F.array(*numeric_entries)).alias("sums"),
            moment_array("sum({})", 0).alias("curvatures"),
            moment_array("sum({})", width).alias("targets"),
        )
        variance = features.brand_variance()
        brand_rhs = []
        inverse_curvatures = []
        for n, problem in enumerate(problems):
            ridge = variance * problem.strength
            brand_rhs.append(F.col("targets")[n] - ridge * F.col("starts")[n])
            inverse = F.try_divide(F.signum(variance), F.col("curvatures")[n] + ridge)
            inverse_curvatures.append(F.zeroifnull(inverse))
        self.brands = brands.withColumns(
            {"slopes": F.array(*brand_rhs), "factors": F.array(*inverse_curvatures)}
        )

    def explained(self, steps: np.ndarray) -> Column:
        """Return the part of a brand's right-hand side explained by ``steps``, per problem."""
        steps_by_index = double_array_literal(steps.T)

        def accumulate(acc: Column, entry: Column) -> Column:
            contributions = F.zip_with(
                entry["totals"], steps_by_index[entry["place"]], lambda a, b: a * b
            )
            return F.zip_with(acc, contributions, lambda a, b: a + b)

        return F.aggregate(
            "sums", double_array_literal(np.zeros(len(steps))), accumulate
        )

    def _through_brands(
        self, columns: Column, num_columns: int
    ) -> tuple[np.ndarray, float]:
        """Return the Schur correction for ``columns`` and the largest brand-only step."""
        terms = [
            F.expr(f"sum(row.totals[{n}] * column.totals[{n}] * factors[{n}])")
            for n in range(len(self._problems))
        ]
        brand_step = F.expr(
            "array_max(zip_with(slopes, factors, (a, b) -> abs(a * b))) as alone"
        )
        entries = (
            self.brands.select("sums", "factors", brand_step, columns.alias("columns"))
            .withColumn("column", F.explode("columns"))
            .withColumn("row", F.explode("sums"))
            .groupBy("row.place", "column.place")
            .agg(F.max("alone"), *terms)
            .collect()
        )
        correction = np.zeros((*self._ridge.shape, num_columns))
        for row, column, _, *totals in entries:
            correction[:, row, column] = totals
        return correction, max(entry[2] for entry in entries)

    def _border(self) -> np.ndarray:
        """Collect the intercept, numeric and target columns. The category block is diagonal."""
        intercept_idx = self._features.intercept
        width = self._width
        border = np.zeros((*self._ridge.shape, width + 1))
        for category_idx, row in enumerate(
            sorted(collect_category_moments(self._cells))
        ):
            for matrix, (moment_set, *_) in zip(border, self._problems):
                block = [
                    row[moment_column_name(i, j, moment_set)]
                    for i, j in np.ndindex(width, width + 1)
                ]
                matrix[intercept_idx:] += np.reshape(block, (width, width + 1))
                matrix[category_idx] = block[: width + 1]
        return border

    def _times(self, border: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Multiply the non-brand system matrix by ``steps``, without the Schur correction."""
        intercept_idx = self._features.intercept
        result = (
            np.einsum("pij,pj->pi", border[..., :-1], steps[:, intercept_idx:])
            + self._ridge * steps
        )
        result[:, :intercept_idx] += (
            border[:, :intercept_idx, 0] * steps[:, :intercept_idx]
        )
        result[:, intercept_idx:] += np.einsum(
            "pij,pi->pj", border[:, :intercept_idx, :-1], steps[:, :intercept_idx]
        )
        return result

    def solve(self) -> tuple[np.ndarray, float]:
        """Return the steps that solve the reduced system, and the largest brand-only step.

        Up to ``spark.cartlens.directCategories`` categories, the reduced matrix is collected.
        Larger systems use conjugate gradients, with one small job per matrix-vector product.
        """
        size = self._ridge.shape[1]
        is_active = self._features.scales > 0
        solve_directly = self._features.intercept <= DIRECT_CATEGORIES_LIMIT.of(
            self._cells
        )
        rhs_idx = size if solve_directly else 0
        brand_rhs = F.array(_entry(rhs_idx, F.col("slopes")))
        border, (correction, max_brand_step) = run_actions_concurrently(
            self._cells.sparkSession,
            self._border,
            lambda: self._through_brands(
                F.concat("sums", brand_rhs) if solve_directly else brand_rhs,
                rhs_idx + 1,
            ),
        )
        initial_weights = np.array([problem.start for problem in self._problems])
        rhs = (
            border[..., -1] - correction[..., -1] - self._ridge * initial_weights
        ) * is_active
        intercept_idx = self._features.intercept
        diagonal = np.hstack(
            [border[:, :intercept_idx, 0], border[:, intercept_idx:].diagonal(0, 1, 2)]
        )
        scaling = is_active / np.sqrt(
            np.maximum(diagonal + self._ridge, np.finfo(float).eps)
        )
        if not solve_directly:
            return self._conjugate_gradients(border, rhs, scaling**2), max_brand_step

        basis = (np.tile(vector, (len(initial_weights), 1)) for vector in np.eye(size))
        matrices = (
            np.stack([self._times(border, vector) for vector in basis], 2)
            - correction[..., :-1]
        )
        steps = [
            np.linalg.lstsq(matrix * np.outer(scale, scale), problem_rhs * scale)[0]
            * scale
            for matrix, problem_rhs, scale in zip(matrices, rhs, scaling)
        ]
        return np.array(steps), max_brand_step

    def _conjugate_gradients(
        self, border: np.ndarray, residual: np.ndarray, preconditioner: np.ndarray
    ) -> np.ndarray:
        def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.maximum(
                (left * right).sum(axis=1, keepdims=True), np.finfo(float).tiny
            )

        steps = np.zeros_like(residual)
        direction = preconditioner * residual
        sq_norm = dot(residual, direction)
        threshold = np.maximum(sq_norm * _RESIDUAL_TOLERANCE**2, np.finfo(float).tiny)
        for _ in range(MAX_GRADIENT_STEPS):
            if (sq_norm <= threshold).all():
                return steps
            correction, _ = self._through_brands(
                F.array(_entry(0, self.explained(direction))), 1
            )
            matvec = self._times(border, direction) - correction[..., 0]
            step_size = (sq_norm > threshold) * sq_norm / dot(direction, matvec)
            steps = steps + step_size * direction
            residual = residual - step_size * matvec
            prev_sq_norm = sq_norm
            sq_norm = dot(residual, preconditioner * residual)
            direction = preconditioner * residual + sq_norm / prev_sq_norm * direction
        warn_not_converged("the system of categories and numbers", MAX_GRADIENT_STEPS)
        return steps


def update_weights(
    cells: DataFrame,
    features: Features,
    problems: Sequence[LeastSquaresProblem],
    max_step: float = np.inf,
) -> tuple[Weights, float]:
    """Solve the problems and return the new weights and the largest scaled step before clipping.

    ``cells`` must be materialized, with the ``rows``, initial weights and moments of each brand
    and category. Steps are clipped to ``max_step``.
    """
    equations = _NormalEquations(cells, features, problems)
    steps, max_brand_step = equations.solve()
    step_norm = np.abs(steps * features.scales).max()
    if step_norm > max_step:
        steps *= max_step / step_norm

    def update_brand_weight(n: int) -> Column:
        step = (F.col("slopes")[n] - F.col("explained")[n]) * F.col("factors")[n]
        return F.col("starts")[n] + F.greatest(
            F.lit(-max_step), F.least(F.lit(max_step), step)
        )

    brands = equations.brands.withColumn(
        "explained", equations.explained(steps)
    ).select(
        "brand",
        "rows",
        F.array(*map(update_brand_weight, range(len(problems)))).alias("weights"),
    )
    return Weights(steps + [problem.start for problem in problems], brands), max(
        step_norm, max_brand_step
    )
