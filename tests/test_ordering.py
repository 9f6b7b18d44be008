"""Test that range-partitioned running totals match a window sum and split groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlens.operators.ordering import running_totals
from tests.helpers import LARGE_DATA_CONFIG, assert_rows_equal, collect_rows

ROW_COUNT = 8_000


@pytest.fixture
def lopsided(spark, settings):
    """Return a skewed DataFrame in which 90% of rows have a null group key."""
    settings(LARGE_DATA_CONFIG)
    id_col = F.col("id")
    group_key = F.when(id_col % 10 == 0, id_col % 7)
    return spark.range(ROW_COUNT).select(
        id_col, group_key.alias("group"), (id_col % 5).alias("n")
    )


@pytest.mark.parametrize("by", [[], ["group"]], ids=["whole table", "by group"])
def test_running_totals_match_window_sum(lopsided, by):
    window = Window.partitionBy(*by)
    expected_df = lopsided.select(
        "*", F.sum("n").over(window.orderBy(F.desc("id"))), F.sum("n").over(window)
    )
    result_df = running_totals(lopsided, by, [F.desc("id")], ["n"])
    assert_rows_equal(
        result_df.select(*lopsided.columns, "n_running", "n_total"),
        collect_rows(expected_df),
    )


def test_skewed_group_is_balanced_across_partitions(lopsided):
    result_df = running_totals(lopsided, ["group"], ["id"], ["n"])
    partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("n_running").alias("rows")
    )
    assert (
        max(partition.rows for partition in partition_sizes_df.collect())
        < ROW_COUNT / 5
    )
