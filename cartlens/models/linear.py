"""A fitted linear model, stored as a table with one row per feature.

Scoring takes two joins and some arithmetic. It runs within whole-stage codegen, needs no ML vectors
and supports streaming DataFrames. A scoring job only has to load the stored table.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.models.examples import CATEGORICAL_FEATURES
from cartlens.operators.joins import fits_broadcast, skew_aware_lookup
from cartlens.sources.formats import read_folder, write_table

INTERCEPT = "intercept"


class Measure(NamedTuple):
    """A per-example expression of a feature's value, and the function that aggregates it."""

    term: Callable[[Column], Column]
    merge: Callable[[Column], Column] = F.sum


MOMENTS = {
    "frequency": Measure(lambda x: F.col("copies")),
    "total": Measure(lambda x: F.col("copies") * x),
    "squares": Measure(lambda x: F.col("copies") * x * x),
}


def measure_features(
    examples: DataFrame, numeric_cols: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate ``measures`` per ``feature, value`` over the examples that have the feature.

    ``value`` is the brand or category for indicator features and an empty string for numeric ones.
    Examples are pre-aggregated by brand and category, so only a few rows are exploded by feature.
    """

    def aggregate_measures(x: Column) -> Column:
        return F.struct(
            *[merge(term(x)).alias(name) for name, (term, merge) in measures.items()]
        )

    def build_entry(feature: str, value: Column, struct_col: str) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"), value.alias("value"), f"{struct_col}.*"
        )

    cells = examples.groupBy(*CATEGORICAL_FEATURES).agg(
        aggregate_measures(F.lit(1.0)).alias("of_indicators"),
        *[
            aggregate_measures(F.col(name).cast("double")).alias(f"of_{name}")
            for name in numeric_cols
        ],
    )
    entries = [
        build_entry(name, F.col(name), "of_indicators") for name in CATEGORICAL_FEATURES
    ]
    entries += [build_entry(name, F.lit(""), f"of_{name}") for name in numeric_cols]
    return (
        cells.select(F.inline(F.array(*entries)))
        .groupBy("feature", "value")
        .agg(
            *[
                measure.merge(F.col(name)).alias(name)
                for name, measure in measures.items()
            ]
        )
    )


class FeatureTable:
    """A materialized or stored table with one row per ``feature`` and ``value``."""

    SCHEMA: str

    def __init__(self, table: DataFrame):
        self.table = table

    def save(self, path: str) -> None:
        write_table(self.table, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(read_folder(spark, path, cls.SCHEMA))

    @cached_property
    def _number_rows(self) -> list:
        """The few non-categorical rows, collected to the driver."""
        return sorted(
            self.table.filter(~F.col("feature").isin(*CATEGORICAL_FEATURES)).collect()
        )

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table)

    def _look_up(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``brand_<column>`` and ``category_<column>``, null for unseen values."""
        # An indicator's variance approximates its relative frequency.
        frequency = (F.col("deviation") ** 2).alias("_share")
        for name in CATEGORICAL_FEATURES:
            lookup_cols = [
                F.col(column).alias(f"{name}_{column}") for column in columns
            ]
            lookup_df = self.table.filter(F.col("feature") == name).withColumnRenamed(
                "value", name
            )
            if self._is_small:
                df = df.join(
                    F.broadcast(lookup_df.select(name, *lookup_cols)), name, "left"
                )
            else:
                df = skew_aware_lookup(
                    df, lookup_df.select(name, *lookup_cols, frequency), name, "_share"
                )
                df = df.drop("_share")
        return df


class LinearModel(FeatureTable):
    """Weights of the unscaled features, one per output, with each feature's standard deviation."""

    SCHEMA = "feature string, value string, deviation double, weights array<double>"

    def number_weights(self, output: int = 0) -> dict[str, float]:
        """Return the weight of each numeric feature."""
        numeric_rows = [row for row in self._number_rows if row.feature != INTERCEPT]
        return {row.feature: row.weights[output] for row in numeric_rows}

    def margin_parts(self, output: int = 0) -> dict[str, Column]:
        """Return each feature's contribution to one margin, for rows returned by ``score``."""
        contributions = {
            name: F.zeroifnull(F.get(f"{name}_weights", output))
            for name in CATEGORICAL_FEATURES
        }
        weights = self.number_weights(output)
        return contributions | {
            name: F.col(name) * weight for name, weight in weights.items()
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margins``, one per output, and an ``unseen`` flag for new brands or categories.

        ``brand_weights`` and ``category_weights`` hold those features' margin contributions.
        """
        (intercepts,) = [
            row.weights for row in self._number_rows if row.feature == INTERCEPT
        ]
        margins = [
            sum(self.margin_parts(output).values(), F.lit(intercept))
            for output, intercept in enumerate(intercepts)
        ]
        is_unseen = F.greatest(
            *[F.isnull(f"{name}_weights") for name in CATEGORICAL_FEATURES]
        )
        return self._look_up(df, "weights").withColumns(
            {"margins": F.array(*margins), "unseen": is_unseen}
        )

    def scaled_weights(self, output: int = 0) -> DataFrame:
        """Return weights per standard deviation as ``feature, value, deviation, scaled_weight``."""
        scaled_weight = F.get("weights", output) * F.col("deviation")
        return self.table.select(
            "feature", "value", "deviation", scaled_weight.alias("scaled_weight")
        )
