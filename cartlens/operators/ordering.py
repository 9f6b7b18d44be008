"""Ranking and running totals that stay parallel when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.workspace import materialize


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced early.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with a 1-based ``position``."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_running`` (inclusive cumulative sum) and ``<measure>_total`` per group.

    ``order_by`` must be unique within a group. A plain window would sort each group in one task,
    so rows are range-partitioned evenly instead. Only subtotals are combined across partitions.
    Each partition is then summed independently, from an offset row holding the preceding total.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_range", *by)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in measures}
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(preceding_window))
                for name in measures
            }
        )
        .withColumn("_opening", F.lit(True))
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(F.desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_running": F.sum(name).over(running_window) for name in measures
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in measures
    }
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(max(1, partitioned_df.rdd.getNumPartitions()), "_range")
        .withColumns(running_sums | totals)
        .filter(F.col("_opening").isNull())
        .drop("_range", "_opening")
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. Scales to groups of any size."""
    numbered_df = running_totals(
        df.withColumn("_row", F.lit(1)), by, order_by, ["_row"]
    )
    return numbered_df.select(*df.columns, F.col("_row_running").alias("position"))
