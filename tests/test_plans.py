"""Regression tests for the physical plans that keep jobs efficient on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cartlens.operators import cleaning
from cartlens.operators.charts import combine_charts, event_charts
from cartlens.operators.joins import broadcast_if_small, skew_aware_lookup
from cartlens.operators.profiling import exploration_report
from cartlens.plans import evaluation, ingestion, mining, preparation, profiling, shop
from cartlens.sources.event_table import EventTable
from cartlens.sources.tables import EVENT_HISTORY, EVENT_LOG
from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_rows_equal,
    make_table_df,
    physical_plan,
)
from tests.shop_data import make_raw_event

MAX_SHUFFLES = {
    preparation.repeatable_view_sample: 0,
    preparation.dedup_events: 1,
    preparation.cleaning_reconciliation: 2,
    profiling.preview_events: 0,
    profiling.profile_raw_log: 1,
    profiling.approx_distinct_counts: 2,
    mining.session_baskets: 1,
    evaluation.confusion_matrix: 1,
    evaluation.threshold_sweep: 2,
    shop.session_summary: 3,
    shop.visits_by_inactivity: 3,
    shop.conversion_funnel: 3,
    shop.revenue_rollup: 2,
    shop.price_trend_by_category: 1,
}


@pytest.mark.parametrize("job", MAX_SHUFFLES, ids=lambda job: job.__name__)
def test_plan_has_one_scan_bounded_shuffles_and_no_python_udfs_or_joins(
    spark, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= MAX_SHUFFLES[job]
    assert not re.search("Python|Join|Cartesian", plan)


@pytest.mark.parametrize(
    "report, scans",
    [
        (exploration_report, 2),
        (lambda events_df: combine_charts(event_charts(events_df)), 1),
    ],
    ids=["profile", "charts"],
)
def test_reports_reuse_file_scans(spark, small_dir, pinned_plans, report, scans):
    result_df = report(EVENT_HISTORY.read(spark, small_dir))
    assert "".join([*pinned_plans, physical_plan(result_df)]).count("FileScan") == scans


def test_large_lookup_avoids_skew_from_hot_and_null_keys(spark, settings):
    settings(LARGE_DATA_CONFIG | {"spark.cartlens.broadcastLimitBytes": "1000"})
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "decode(id % 3, 0, 0, 1, id) as key"
    )
    lookup_df = skewed_df.dropna().groupBy("key").count()
    joined_df = skew_aware_lookup(skewed_df, lookup_df, "key", "count")
    assert_rows_equal(
        joined_df.groupBy("count").count(),
        [(None, 20_000), (1, 20_000), (20_000, 20_000)],
    )
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        <= 5_000
    )


def test_views_are_downsampled_before_single_shuffle(spark, small_dir):
    plan = physical_plan(cleaning.prepare_events(EVENT_LOG.read(spark, small_dir)))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "xxhash64" in before_shuffle and "Filter" not in after_shuffle


def test_session_baskets_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(mining.session_baskets(spark, small_dir))
    assert "EqualTo(event_type,purchase)" in plan
    assert (
        "ReadSchema: struct<event_type:string,user_session:string,product_name:string>"
        in plan
    )


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_limit(spark, settings, limit, join):
    settings({"spark.cartlens.broadcastLimitBytes": limit})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert join in physical_plan(
        spark.range(500).join(broadcast_if_small(spark.range(50)), "id")
    )


def test_stored_key_scan_is_pruned_to_batch_dates(spark, settings, tmp_path):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    events_df = make_table_df(spark, "event_log", [make_raw_event()])
    table = EventTable(str(tmp_path), events_df)
    table.insert_missing(events_df)
    (scan,) = re.findall("FileScan.*", physical_plan(table.missing(events_df)))
    assert re.search(r"PartitionFilters: \[[^]]*2025-03", scan)
    assert f"EqualTo(event_day,{(date(2025, 3, 2) - date(1970, 1, 1)).days})" in scan
    assert "ReadSchema: struct<event_key:binary,event_day:int>" in scan


def test_merge_shuffles_once_before_computing_event_keys(
    spark, small_dir, tmp_path, written_plans
):
    ingestion.merge_late_events(spark, small_dir, str(tmp_path))
    after_shuffle, before_shuffle = written_plans[f"{tmp_path}/events/batch=0"].split(
        "Exchange"
    )
    assert "sha2" in after_shuffle and "sha2" not in before_shuffle
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert after_shuffle.count("Sort [") == 1
