"""One-hot encoding and feature scaling, with the vocabulary stored in a DataFrame.

MLlib's indexer and one-hot encoder embed every brand in the query plan. This encoder joins against
a lookup table instead, so plan size stays constant as the catalog grows.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.models.examples import CATEGORICAL_FEATURES
from cartlens.models.linear import MOMENTS, FeatureTable, Measure, measure_features
from cartlens.operators.ordering import running_totals
from cartlens.operators.sampling import ensure_weighted
from cartlens.sources.literals import create_literal_df
from cartlens.sources.vectors import struct_to_vector, sparse_vector_struct
from cartlens.workspace import materialize

_RANGE_MEASURES = {
    "low": Measure(lambda x: x, F.min),
    "high": Measure(lambda x: x, F.max),
}


class FeatureEncoder(FeatureTable):
    """Maps each feature to a vector index (``slot``) and scales by sample standard ``deviation``.

    Brands come first, then categories, each by descending frequency, then numeric features.
    Features are not centred, so vectors stay sparse. A constant feature is encoded as 0.
    """

    SCHEMA = "feature string, value string, slot int, deviation double"

    @classmethod
    def fit(cls, examples: DataFrame, numbers: Sequence[str]) -> "FeatureEncoder":
        """Fit slots and standard deviations in one pass over weighted or unweighted examples."""
        feature_names = [*CATEGORICAL_FEATURES, *numbers]
        # Reserve slots for the numeric features even if there are no examples.
        reserved_df = create_literal_df(
            examples.sparkSession,
            [(name, "") for name in numbers],
            "feature string, value string",
        )
        moments_df = (
            measure_features(
                ensure_weighted(examples), numbers, MOMENTS | _RANGE_MEASURES
            )
            .join(reserved_df, ["feature", "value"], "full")
            .withColumn(
                "block", F.array_position(F.lit(feature_names), F.col("feature"))
            )
            .withColumn("slots", F.lit(1))
        )
        sort_keys = ["block", F.desc("frequency"), "value"]
        indexed_df = running_totals(moments_df, [], sort_keys, ["slots", "frequency"])
        num_rows = F.col("frequency_total") / len(feature_names)
        sum_sq_dev = F.greatest(
            F.col("squares") - F.col("total") ** 2 / num_rows, F.lit(0.0)
        )
        has_variance = (F.col("low") < F.col("high")) | (F.col("frequency") < num_rows)
        lookup_df = indexed_df.select(
            "feature",
            "value",
            (F.col("slots_running") - 1).cast("int").alias("slot"),
            F.when(has_variance, F.sqrt(sum_sq_dev / (num_rows - 1)))
            .otherwise(0.0)
            .alias("deviation"),
        )
        return cls(materialize(lookup_df))

    @cached_property
    def size(self) -> int:
        """The length of the feature vector."""
        return self.table.count()

    def _encode(self, df: DataFrame) -> DataFrame:
        numeric_rows = sorted(self._number_rows, key=lambda row: row.slot)
        encoded_cols = {}
        for name in CATEGORICAL_FEATURES:
            stddev = F.col(f"{name}_deviation")
            encoded_cols[f"{name}_value"] = F.when(stddev == 0, 0.0).otherwise(
                1 / stddev
            )
        for name, _, slot, stddev in numeric_rows:
            encoded_cols[f"{name}_slot"] = F.lit(slot)
            encoded_cols[f"{name}_value"] = (
                F.col(name) / stddev if stddev else F.lit(0.0)
            )

        feature_names = [*CATEGORICAL_FEATURES, *[row.feature for row in numeric_rows]]
        indices = F.array_compact(F.array(*[f"{name}_slot" for name in feature_names]))
        values = F.array_compact(F.array(*[f"{name}_value" for name in feature_names]))
        return (
            self._look_up(df, "slot", "deviation")
            .withColumns(encoded_cols)
            .withColumn("features", sparse_vector_struct(self.size, indices, values))
            .drop(*[f"{name}_deviation" for name in CATEGORICAL_FEATURES])
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector and its components, ``<name>_slot`` and ``<name>_value``.

        Both components are null for an unseen brand or category, which is omitted from the vector.
        """
        return self._encode(df).withColumn(
            "features", struct_to_vector(F.col("features"))
        )
