"""Test that samples and splits have the expected size and are independent of row order."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.models.examples import filter_valid_events
from cartlens.operators import sampling
from cartlens.plans import evaluation, modelling, preparation, profiling
from cartlens.sources.tables import EVENT_HISTORY, EVENT_LOG
from tests.helpers import assert_rows_equal, collect_rows
from tests.shop_data import generate_edge_case_tables, make_prepared_event, write_tables


@pytest.fixture(scope="module")
def reversed_dir(tmp_path_factory):
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    return write_tables(tmp_path_factory.mktemp("reversed"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_events,
        modelling.train_test_split,
        evaluation.actual_vs_predicted_sample,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_independent_of_row_order(spark, awkward_dir, reversed_dir, job):
    assert_rows_equal(job(spark, reversed_dir), collect_rows(job(spark, awkward_dir)))


def test_split_covers_input_and_writes_both_partitions(spark, medium_dir, tmp_path):
    result_df = modelling.train_test_split(spark, medium_dir, str(tmp_path))
    valid_df = filter_valid_events(EVENT_HISTORY.read(spark, medium_dir))
    assert_rows_equal(
        result_df.drop("split"),
        collect_rows(valid_df.select(result_df.drop("split").columns)),
    )
    for _, group in result_df.toPandas().groupby("event_type"):
        assert (
            abs((group.split == "train").mean() - 0.8) <= 0.01 + 2 / len(group) ** 0.5
        )
    for split in ("train", "test"):
        stored_df = spark.read.parquet(str(tmp_path / "model_input" / f"split={split}"))
        assert stored_df.count() == result_df.where(F.col("split") == split).count()


def test_duplicates_do_not_skew_split_ratio(spark):
    df = spark.range(30_000).select(F.greatest("id", F.lit(10_000)).alias("id"))
    split_counts_df = (
        sampling.split_weighted_rows(sampling.to_weighted_rows(df))
        .groupBy("split")
        .sum("copies")
    )
    assert dict(split_counts_df.collect()) == pytest.approx(
        {"train": 24_000, "test": 6_000}, abs=200
    )


def test_high_weight_rows_expand_across_partitions(spark):
    df = spark.range(1_000).select(F.greatest("id", F.lit(702)).alias("id"))
    expanded_df = sampling.expand_weighted_rows(sampling.to_weighted_rows(df), chunk=10)
    assert_rows_equal(expanded_df, collect_rows(df))
    rows_per_partition = Counter(
        collect_rows(expanded_df.where("id = 702").select(F.spark_partition_id()))
    )
    assert len(rows_per_partition) > 1 or spark.sparkContext.defaultParallelism == 1


def test_fractions_and_seed_are_configurable(spark, medium_dir):
    def count_by_event_type(df):
        return dict(df.groupBy("event_type").count().collect())

    input_counts = count_by_event_type(EVENT_LOG.read(spark, medium_dir))
    fractions = {"cart": 0.5, "purchase": 0.0}
    first, second = (
        count_by_event_type(
            preparation.repeatable_view_sample(spark, medium_dir, fractions, seed)
        )
        for seed in (1, 2)
    )
    assert (
        first["view"] == input_counts["view"]
        and "purchase" not in first
        and None not in first
    )
    assert first["cart"] == pytest.approx(input_counts["cart"] / 2, rel=0.06)
    assert first["cart"] != second["cart"]
    with pytest.raises(ValueError, match="from 0 to 1"):
        preparation.repeatable_view_sample(spark, medium_dir, {"view": 20})


def test_scatter_sample(spark, medium_dir):
    sample = evaluation.actual_vs_predicted_sample(spark, medium_dir).toPandas()
    scores = pd.read_parquet(f"{medium_dir}/price_scores.parquet")
    scores = scores.dropna(subset=["label", "prediction"])
    assert len(sample.merge(scores)) == len(sample) == sample.score_id.nunique()
    assert abs(len(sample) - 0.3 * len(scores)) < 5 * (0.21 * len(scores)) ** 0.5
    assert (sample.residual == sample.label - sample.prediction).all()
    row_max_by_model = (
        sample[["label", "prediction"]].max(axis=1).groupby(sample.model_name)
    )
    assert (sample.axis_max == row_max_by_model.transform("max")).all()


def test_duplicate_events_are_sampled_proportionally(spark, tmp_path):
    history = [make_prepared_event(user_id=str(user)) for user in range(20_000)] + [
        make_prepared_event(brand=None)
    ] * 9_000
    data_dir = write_tables(tmp_path, event_history=history)
    sample_counts, rerun_counts = (
        Counter(collect_rows(profiling.chart_event_sample(spark, data_dir)))
        for _ in "12"
    )
    assert sample_counts == rerun_counts
    assert not sample_counts - Counter(tuple(row.values()) for row in history)
    assert (
        abs(sample_counts.pop(tuple(make_prepared_event(brand=None).values())) - 90)
        < 5 * 89**0.5
    )
    assert abs(sample_counts.total() - 200) < 5 * 198**0.5
