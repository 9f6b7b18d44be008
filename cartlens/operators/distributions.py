"""Histograms, exact quartiles and box plots.

All functions take weighted rows, where the ``copies`` column holds each row's frequency weight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import join_group_aggregates
from cartlens.operators.ordering import running_totals
from cartlens.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Fences are 1.5 * IQR beyond Q1 and Q3. The tolerance ensures a value on a fence is not an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def histogram(
    df: DataFrame, value_col: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``bin, bin_low, bin_high, n`` for equal-width bins from each group's min to max.

    Empty bins are included. If all values are equal, the range is padded by 0.5 on each side.
    """
    low, high = F.min(value_col), F.max(value_col)
    padding = F.when(low == high, 0.5).otherwise(0.0)
    ranges_df = materialize(
        df.groupBy(*by).agg(
            (low - padding).alias("_low"),
            (((high + padding) - (low - padding)) / bins).alias("_width"),
        )
    )
    start = F.col("_low")
    width = F.col("_width")
    bin_index = F.col("bin")
    assigned_bin = F.least(
        F.floor(F.try_divide(F.col(value_col) - start, width)), F.lit(bins - 1)
    )
    binned_df = join_group_aggregates(df, ranges_df, by).select(
        *ranges_df.columns, assigned_bin.cast("int").alias("bin"), "copies"
    )
    empty_bins_df = ranges_df.filter(start.isNotNull()).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        F.lit(0).alias("copies"),
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("copies").alias("n"))
        .select(
            *by,
            "bin",
            (start + bin_index * width).alias("bin_low"),
            (start + (bin_index + 1) * width).alias("bin_high"),
            "n",
        )
    )


def exact_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return ``q1, median, q3`` per group, interpolating linearly between adjacent values.

    Spark's ``percentile`` holds all distinct values of a group in one buffer. To avoid that,
    this derives each value's rank range from running totals.
    """
    counts_df = df.groupBy(*by, value_col).agg(F.sum("copies").alias("copies"))
    ranked_df = running_totals(counts_df, by, [value_col], ["copies"])

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("copies_running") > rank, F.col(value_col)))

    def quantile(fraction: float) -> Column:
        rank = (F.col("copies_total") - 1) * fraction
        lower = value_at_rank(F.floor(rank))
        upper = value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return ranked_df.groupBy(*by).agg(
        *[quantile(p).alias(name) for name, p in QUARTILES.items()]
    )


def with_iqr_fences(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add the group's quartiles, ``low_fence`` and ``high_fence`` to each row."""
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + FENCE_TOLERANCE
    fences_df = exact_quartiles(df, value_col, by).withColumns(
        {
            "low_fence": F.col("q1") - fence_offset,
            "high_fence": F.col("q3") + fence_offset,
        }
    )
    return join_group_aggregates(df, materialize(fences_df), by)


def box_plot(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's quartiles, whiskers (min and max within the fences) and outlier count."""
    is_inlier = F.col(value_col).between(F.col("low_fence"), F.col("high_fence"))
    return (
        with_iqr_fences(df, value_col, by)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("outliers"),
        )
    )
