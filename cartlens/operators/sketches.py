"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of input rows."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cartlens.functions.numbers import is_finite
from cartlens.functions.parsing import utc_date
from cartlens.operators.cleaning import events_with_timestamp
from cartlens.operators.distributions import QUARTILES
from cartlens.sources.literals import double_array_literal

# 2**15 HyperLogLog registers give a standard error of 0.6%.
HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Reducing a sketch to this many points adds a rank error of 1 / (2 * QUANTILE_POINTS).
QUANTILE_POINTS = 1_000
# Table-wide sketches are first merged in this many salt buckets, so no task merges them all.
SALT_BUCKETS = 256


def _salted_group_by(df: DataFrame, *by: str) -> GroupedData:
    salted_df = df.withColumn("_merge_group", F.spark_partition_id() % SALT_BUCKETS)
    return salted_df.groupBy(*by, "_merge_group")


def _distinct_sketch(column: str) -> Column:
    # Hash first so that nulls and empty strings, which the sketch would skip, are counted.
    return F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)


def _distinct_estimate(sketch: Column) -> Column:
    # Union the sketch with itself: without a union, its estimate depends on row order.
    return F.zeroifnull(F.hll_sketch_estimate(F.hll_union(sketch, sketch)))


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts as ``column_name, estimate, has_null``. Null counts as one value."""
    partial_sketches = _salted_group_by(df).agg(
        *[_distinct_sketch(name).alias(name) for name in columns],
        *[F.count_if(F.isnull(name)).alias(f"null_{name}") for name in columns],
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            _distinct_estimate(F.hll_union_agg(name)).alias("estimate"),
            (F.zeroifnull(F.sum(f"null_{name}")) > 0).alias("has_null"),
        )
        for name in columns
    ]
    return partial_sketches.agg(F.array(*column_stats).alias("lines")).select(
        F.inline("lines")
    )


def estimate_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max and approximate quartiles of each group's finite values.

    Each salt bucket's sketch is reduced to evenly spaced quantile points of equal weight. Only
    those points are merged, so a hot key does not collect the sketches of every task.
    """
    probabilities = double_array_literal(
        (np.arange(QUANTILE_POINTS) + 0.5) / QUANTILE_POINTS
    )
    partial_stats = _salted_group_by(df.filter(is_finite(F.col(value_col))), *by).agg(
        F.count("*").alias("weight"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias("marks"),
    )
    group_window = Window.partitionBy(*by)
    cumulative_fraction = F.sum("weight").over(group_window.orderBy("mark")) / F.sum(
        "weight"
    ).over(group_window)
    points = partial_stats.select(
        *by, "weight", "low", "high", F.explode("marks").alias("mark")
    )
    estimates = [
        F.min(F.when(F.col("reached") >= probability, F.col("mark"))).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return (
        points.withColumn("reached", cumulative_fraction)
        .groupBy(*by)
        .agg(
            F.call_function("div", F.sum("weight"), F.lit(QUANTILE_POINTS)).alias("n"),
            F.min("low").alias(f"min_{value_col}"),
            *estimates,
            F.max("high").alias(f"max_{value_col}"),
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's frequent non-null values, as ``column_name, value, estimate``.

    Estimated shares of the non-null rows have an error below ``0.1 * min_share``. Every value
    with a share of at least ``min_share`` is reported, and none below ``0.8 * min_share``.
    """
    # A frequent-items sketch with m counters has an error below 4/m of the row count.
    max_items_tracked = F.lit(math.ceil(4 / (0.1 * min_share)))
    top_k = F.lit(math.ceil(1 / (0.8 * min_share)))
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").dropna()
    partial_sketches = _salted_group_by(unpivoted_df, "column_name").agg(
        F.count("*").alias("n"),
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), max_items_tracked
        ).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_values = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        merged_sketches.select(
            "column_name", "n", top_values.alias("value", "estimate")
        )
        .filter(F.col("estimate") >= 0.9 * min_share * F.col("n"))
        .drop("n")
    )


def daily_user_sketches(raw_events: DataFrame) -> DataFrame:
    """Build an HLL sketch of ``users`` per UTC ``event_date``, to be stored and merged later."""
    return (
        events_with_timestamp(raw_events.filter(F.col("user_id").isNotNull()))
        .groupBy(utc_date(F.col("at")).alias("event_date"))
        .agg(_distinct_sketch("user_id").alias("users"))
    )


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct ``users`` in an inclusive date range."""
    return sketches.filter(F.col("event_date").between(start_date, end_date)).agg(
        _distinct_estimate(F.hll_union_agg("users")).alias("users")
    )


def estimate_rolling_users(sketches: DataFrame, window_days: int) -> DataFrame:
    """For each active day, estimate ``daily_users``, and ``trailing_users`` over ``window_days``."""
    is_same_day = F.col("_lag") == 0
    return (
        sketches.withColumn(
            "_lag", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("event_date", "_lag").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, _distinct_estimate(F.col("users")))).alias(
                "daily_users"
            ),
            _distinct_estimate(F.hll_union_agg("users")).alias("trailing_users"),
        )
        .filter(F.col("daily_users").isNotNull())
    )
