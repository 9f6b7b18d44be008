"""Tests for cart history features, labels and the conversion model. All data is synthetic."""

import pandas as pd
import pytest

from cartlens.operators.carts import HISTORY_COUNTS, label_cart_events
from cartlens.plans.modelling import predict_cart_conversion
from cartlens.plans.modelling_sql import CART_OUTCOMES
from cartlens.sources.tables import EVENT_LOG
from tests.exact_models import ReferenceLogisticRegression, roc_auc
from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_rows_equal,
    make_table_df,
    read_csv,
    read_report_metrics,
    collect_rows,
)
from tests.shop_data import make_raw_event, format_event_time, write_tables

SECONDS_PER_DAY = 86_400


def raw_event_at(seconds, event_type, **overrides):
    return make_raw_event(
        event_time=format_event_time(seconds), event_type=event_type, **overrides
    )


def test_cart_labels_match_reference_query(spark, any_dir, settings):
    settings(LARGE_DATA_CONFIG)
    assert assert_matches_sql(
        label_cart_events(EVENT_LOG.read(spark, any_dir)), CART_OUTCOMES, any_dir
    )


def test_one_hour_conversion_window_includes_both_bounds(spark):
    labels_by_delay = {-1: 0, 0: 1, 1: 1, 3_600: 1, 3_601: 0}
    events, expected = [], []
    for start in (0, 1_800, 3_599):
        for delay, label in labels_by_delay.items():
            product_id = f"{start}+{delay}"
            events += [
                raw_event_at(start, "cart", product_id=product_id),
                raw_event_at(start + delay, "purchase", product_id=product_id),
                raw_event_at(
                    start, "purchase", product_id=product_id, user_session="another"
                ),
            ]
            expected.append((product_id, label))
    labelled_df = label_cart_events(make_table_df(spark, "event_log", events))
    assert_rows_equal(labelled_df.select("product_id", "label"), expected)


def test_history_counts_use_strictly_earlier_events_across_sessions(spark):
    events = [raw_event_at(0, "view", user_session="old")] * 2 + [
        raw_event_at(1, "view", price=None)
    ]
    events += [
        raw_event_at(2, "view", product_id="2"),
        raw_event_at(3, "purchase", product_id="2"),
    ]
    events += [
        raw_event_at(4, "view", user_id="u2"),
        make_raw_event(event_time="n/a", event_type="cart"),
    ]
    events += [
        raw_event_at(9, event_type) for event_type in ("view", "cart", "purchase")
    ]
    events += [
        raw_event_at(9, "cart", price="1"),
        raw_event_at(SECONDS_PER_DAY, "cart", user_session="new"),
    ]
    assert_rows_equal(
        label_cart_events(make_table_df(spark, "event_log", events)).select(
            "user_session", *HISTORY_COUNTS
        ),
        [("s1", 1, 0, 1), ("s1", 1, 0, 1), ("new", 2, 2, 2)],
    )


def test_probabilities_and_reports_match_reference_model(spark, medium_dir, tmp_path):
    result_df = predict_cart_conversion(spark, medium_dir, str(tmp_path))
    log_count_exprs = [f"log1p({column}) as {column}" for column in HISTORY_COUNTS]
    columns = [
        "brand",
        "'' as category",
        *log_count_exprs,
        "carted_at",
        "label",
        "split",
        "probability",
    ]
    carts_pdf = result_df.selectExpr(*columns).toArrow().to_pandas()
    train = carts_pdf[carts_pdf.split == "train"]
    test = carts_pdf[carts_pdf.split == "test"]
    assert (
        train.carted_at.max()
        < pd.Timestamp("2025-02-01", tz="UTC")
        <= test.carted_at.min()
    )
    expected = ReferenceLogisticRegression.fit(train, numbers=HISTORY_COUNTS).chances(
        carts_pdf
    )[:, 1]
    assert carts_pdf.probability.to_numpy() == pytest.approx(expected, abs=1e-3)

    metrics = read_report_metrics(spark, tmp_path / "classification_report")
    assert (metrics["rows", "train"], metrics["rows", "test"]) == (
        len(train),
        len(test),
    )
    assert metrics["training_labels", "1"] == train.label.sum()
    (results,) = read_csv(spark, tmp_path / "classification_results")
    assert list(results) == [
        "Model",
        "Accuracy",
        "Precision",
        "Recall",
        "F1",
        "AUC-ROC",
    ]
    auc = roc_auc(test.label, test.probability)
    assert float(results["AUC-ROC"]) == pytest.approx(auc)


def test_carts_after_split_date_do_not_leak_into_training(spark, tmp_path):
    train_events = [
        raw_event_at(n, "cart", product_id=str(n % 4), brand="ab"[n % 2])
        for n in range(9)
    ]
    train_events.append(raw_event_at(5, "purchase"))
    test_events = [
        raw_event_at(3 * SECONDS_PER_DAY + n, "cart", brand="bc"[n % 2])
        for n in range(20)
    ]

    def run_job(name, events):
        data_dir = write_tables(tmp_path / name, event_log=events)
        return predict_cart_conversion(spark, data_dir, split_date="2025-03-01")

    full_df = run_job("whole", train_events + test_events)
    assert full_df.where(
        "split = 'test' and probability between 0 and 1"
    ).count() == len(test_events)
    assert_rows_equal(
        full_df.where("split = 'train'"), collect_rows(run_job("past", train_events))
    )


def test_probability_is_null_for_single_class_training_data(spark, tmp_path):
    # Event timestamps are offsets from two hours before midnight.
    events = [
        raw_event_at(7_199, "cart", product_id="2"),
        raw_event_at(7_200, "cart"),
        raw_event_at(7_200, "purchase"),
    ]
    data_dir = write_tables(tmp_path, event_log=events)
    result_df = predict_cart_conversion(spark, data_dir, split_date="2025-02-28")
    expected = [(0, "train", None), (1, "test", None)]
    assert_rows_equal(result_df.select("label", "split", "probability"), expected)
