"""Test that estimates stay within their documented error bounds."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.operators import sketches
from cartlens.plans import evaluation, mining, mining_sql, profiling
from cartlens.plans.common_sql import PARSED_LOG_CTE
from tests.exact_models import roc_auc
from tests.helpers import assert_rows_equal, collect_rows, run_sql


def test_distinct_estimate_ignores_duplicates_and_order(spark):
    df = spark.range(300_000, numPartitions=1)
    (baseline,) = collect_rows(sketches.estimate_distinct(df, ["id"]))
    assert baseline[1] == pytest.approx(300_000, rel=0.02)
    assert_rows_equal(
        sketches.estimate_distinct(df.union(df).repartition(7), ["id"]), [baseline]
    )


def test_price_quartiles(spark, any_dir):
    events = pd.read_parquet(f"{any_dir}/event_history.parquet")
    groups = events[np.isfinite(events.price)].groupby("category").price
    actual = profiling.approx_price_quartiles(spark, any_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        prices = sorted(groups.get_group(row.category))
        assert (row.n, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        rank_tolerance = 0.001 * row.n + 1
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            min_rank = max(1, math.ceil(quantile * row.n - rank_tolerance))
            assert (
                estimate
                in prices[min_rank - 1 : math.floor(quantile * row.n + rank_tolerance)]
            )


def test_quartiles_merge_across_skewed_partitions(spark):
    df = spark.range(150_000, numPartitions=2).union(
        spark.range(150_000, 200_000, 1, 17)
    )
    result_df = sketches.estimate_quartiles(
        df.selectExpr("1 as g", "double(id) as x"), "x", ["g"]
    )
    _, count, min_value, *quartiles, max_value = result_df.first()
    assert (count, min_value, max_value) == (200_000, 0, 199_999)
    assert quartiles == pytest.approx([50_000, 100_000, 150_000], abs=200)


def test_heavy_hitters(spark, any_dir):
    events = pd.read_parquet(f"{any_dir}/event_log.parquet")
    actual = profiling.approx_heavy_hitters(spark, any_dir).toPandas()
    assert actual.column_name.nunique() == 4
    for column, reported in actual.groupby("column_name"):
        counts = events[column].value_counts()
        frequencies = counts / counts.sum()
        assert set(frequencies[frequencies >= 0.01].index) <= set(reported.value)
        assert frequencies[reported.value].min() >= 0.008
        assert reported.estimate.to_numpy() == pytest.approx(
            counts[reported.value].to_numpy(), abs=0.001 * counts.sum()
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    value = (
        F.when(bucket < 10, "enough")
        .when(bucket < 17, "too few")
        .otherwise(F.hex("id"))
    )
    df = spark.range(400_000, numPartitions=5).select(value.alias("key"))
    (heavy_hitter,) = sketches.heavy_hitters(df, ["key"]).collect()
    assert heavy_hitter.value == "enough"
    assert heavy_hitter.estimate == pytest.approx(4_000, abs=400)


def test_active_users_are_estimated_from_stored_sketches(spark, any_dir, tmp_path):
    _, user_days = run_sql(
        f"""with {PARSED_LOG_CTE} select distinct clock::date, user_id from log
            where clock is not null and user_id is not null""",
        any_dir,
    )

    def get_expected_user_count(start_date, end_date):
        return pytest.approx(
            len({user for day, user in user_days if start_date <= day <= end_date}),
            rel=0.02,
        )

    actual = profiling.approx_weekly_active_users(
        spark, any_dir, str(tmp_path)
    ).collect()
    assert sorted(row.event_date for row in actual) == sorted(
        {day for day, _ in user_days}
    )
    for day, daily, weekly in actual:
        assert (daily, weekly) == (
            get_expected_user_count(day, day),
            get_expected_user_count(day - timedelta(days=6), day),
        )

    sketches_df = spark.read.parquet(str(tmp_path / "daily_user_sketches"))
    date_range = date(2025, 1, 15), date(2025, 2, 28)
    assert sketches.estimate_users_between(
        sketches_df, *date_range
    ).first().users == get_expected_user_count(*date_range)


def test_auc_by_category(spark, any_dir):
    scores = pd.read_parquet(f"{any_dir}/purchase_scores.parquet").fillna(
        {"category": "(null)"}
    )
    valid_scores = scores[scores.label.isin([0, 1]) & scores.probability.between(0, 1)]
    groups = valid_scores.groupby(["model_name", "category"])
    actual = (
        evaluation.approx_auc_by_category(spark, any_dir).fillna("(null)").collect()
    )
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group((row.model_name, row.category))
        assert (row.positives, row.negatives) == (
            group.label.sum(),
            (1 - group.label).sum(),
        )
        if row.positives and row.negatives:
            exact_auc = roc_auc(group.label, group.probability)
            assert row.auc == pytest.approx(
                exact_auc, abs=0.001 + 1 / (row.positives * row.negatives)
            )
        else:
            assert row.auc is None


def test_basket_size_statistics(spark, any_dir):
    sizes = sorted(
        size for _, _, size in run_sql(mining_sql.SESSION_BASKETS, any_dir)[1]
    )
    median = sizes[math.ceil(len(sizes) / 2) - 1]
    expected = (len(sizes), sizes[0], sizes[-1], sum(sizes) / len(sizes), median)
    assert_rows_equal(mining.basket_size_stats(spark, any_dir), [expected])
