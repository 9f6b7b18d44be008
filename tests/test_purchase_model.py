"""Test logistic models against exact reference solutions and tree models on nonlinear data."""

import random

import numpy as np
import pandas as pd
import pytest
from cartlens.operators.sampling import expand_weighted_rows
from cartlens.plans import modelling, streams
from tests.exact_models import ReferenceLogisticRegression, roc_auc, load_labelled_rows
from tests.helpers import LARGE_DATA_CONFIG, read_csv, read_report_metrics
from tests.shop_data import make_prepared_event, write_tables

BINARY_EVENT_TYPES = ["cart", "purchase"]
MULTICLASS_EVENT_TYPES = ["view", "cart", "purchase"]


def test_classification_matches_reference_model_and_reports_metrics(
    spark, any_dir, tmp_path
):
    predictions = modelling.purchase_classification(
        spark, any_dir, str(tmp_path)
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    labelled_rows = load_labelled_rows(any_dir, "event_history", BINARY_EVENT_TYPES)
    assert (len(predictions), predictions.label.sum()) == (
        len(labelled_rows),
        labelled_rows.label.sum(),
    )
    assert abs(len(train) / len(predictions) - 0.8) < 0.01 + 2 / len(predictions) ** 0.5
    expected_probs = ReferenceLogisticRegression.fit(train).chances(predictions)[:, 1]
    assert predictions.probability.to_numpy() == pytest.approx(expected_probs, abs=2e-3)
    assert (predictions.prediction == (predictions.probability > 0.5)).all()

    (metrics,) = read_csv(spark, tmp_path / "classification_results")
    assert list(metrics) == [
        "Model",
        "Accuracy",
        "Precision",
        "Recall",
        "F1",
        "AUC-ROC",
    ]
    assert float(metrics["Accuracy"]) == pytest.approx(
        (test.label == test.prediction).mean()
    )
    expected_auc = roc_auc(test.label, test.probability)
    assert float(metrics["AUC-ROC"]) == pytest.approx(expected_auc)
    assert read_report_metrics(
        spark, tmp_path / "classification_report"
    ) == pytest.approx(
        {
            ("rows", "usable"): len(predictions),
            ("rows", "train"): len(train),
            ("rows", "test"): len(test),
            ("training", "accuracy"): (train.label == train.prediction).mean(),
            ("training", "auc"): roc_auc(train.label, train.probability),
            ("training_labels", "0"): (train.label == 0).sum(),
            ("training_labels", "1"): (train.label == 1).sum(),
        }
    )
    cells = read_csv(spark, tmp_path / "confusion_matrix")
    assert len(cells) == 4
    for cell in cells:
        cell_mask = (test.label == int(cell["label"])) & (
            test.prediction == int(cell["prediction"])
        )
        assert int(cell["n"]) == cell_mask.sum()


def test_weights_match_reference_model(spark, any_dir):
    weights = modelling.purchase_model_weights(spark, any_dir).toPandas()
    reference = ReferenceLogisticRegression.fit(
        load_labelled_rows(any_dir, "event_history", BINARY_EVENT_TYPES)
    )
    stddevs = np.append(reference.deviations[:-1], 1)
    assert len(weights) == len(reference.design.terms)
    weights = weights.set_index(["feature", "value"]).loc[reference.design.terms]
    assert weights.deviation.to_numpy() == pytest.approx(stddevs)
    assert weights.scaled_weight.to_numpy() == pytest.approx(
        reference.weights[1] * stddevs, abs=5e-4
    )


def test_backtest_trains_on_earlier_quarters_only(spark, any_dir):
    folds = modelling.backtest_purchase_model(spark, any_dir).toPandas()
    rows = load_labelled_rows(any_dir, "event_history", BINARY_EVENT_TYPES)
    rows = rows[rows.year.notna() & rows.month.between(1, 12)]
    quarter_index = rows.year * 4 + (rows.month - 1) // 3
    assert len(folds) == quarter_index.nunique() - 1
    for fold in folds.itertuples():
        test_quarter = fold.year * 4 + fold.quarter - 1
        train = rows[quarter_index < test_quarter]
        test = rows[quarter_index == test_quarter]
        true_class_probs = ReferenceLogisticRegression.fit(train).chances(test)[
            np.arange(len(test)), test.label
        ]
        assert (fold.train_rows, fold.test_rows) == (len(train), len(test))
        assert fold.log_loss == pytest.approx(
            -np.log(true_class_probs).mean(), rel=1e-4
        )
        assert fold.brier == pytest.approx(
            ((1 - true_class_probs) ** 2).mean(), rel=1e-4
        )


def test_multiclass_classifier_matches_reference_model(spark, any_dir):
    predictions = modelling.event_type_classifier(spark, any_dir).toPandas()
    reference = ReferenceLogisticRegression.fit(
        load_labelled_rows(any_dir, "event_history", MULTICLASS_EVENT_TYPES), classes=3
    )
    assert len(predictions) == len(
        load_labelled_rows(any_dir, "event_batch", MULTICLASS_EVENT_TYPES)
    )
    class_probs = predictions[["p_view", "p_cart", "p_purchase"]].to_numpy()
    assert class_probs == pytest.approx(reference.chances(predictions), abs=2e-3)


def test_stream_scoring_uses_model_trained_on_history(
    spark, any_dir, awkward_dir, settings
):
    settings(LARGE_DATA_CONFIG if any_dir == awkward_dir else {})
    predictions = streams.stream_score_purchases(spark, any_dir).toPandas()
    reference = ReferenceLogisticRegression.fit(
        load_labelled_rows(any_dir, "event_history", BINARY_EVENT_TYPES)
    )
    assert len(predictions) == len(
        load_labelled_rows(any_dir, "event_batch", BINARY_EVENT_TYPES)
    )
    assert predictions.probability.to_numpy() == pytest.approx(
        reference.chances(predictions)[:, 1], abs=2e-3
    )


def test_class_without_training_examples_has_zero_probability(spark, tmp_path):
    history = [make_prepared_event(event_type="view")] + [
        make_prepared_event(event_type="purchase")
    ] * 3
    data_dir = write_tables(
        tmp_path,
        event_history=history,
        event_batch=[make_prepared_event(event_type="cart")],
    )
    (row,) = modelling.event_type_classifier(spark, data_dir).collect()
    assert (row.p_view, row.p_cart, row.p_purchase) == pytest.approx(
        (0.25, 0, 0.75), abs=1e-3
    )
    assert modelling.purchase_model_weights(spark, data_dir).isEmpty()
    assert streams.stream_score_purchases(spark, data_dir).first().probability == 1.0


def test_tree_models_outperform_linear_models_on_nonlinear_data(spark, tmp_path):
    rng = random.Random(3)
    hours = [rng.randrange(24) for _ in range(1_500)]
    history = [
        make_prepared_event(
            event_type=BINARY_EVENT_TYPES[8 <= hour < 16], hour=hour, price=rng.random()
        )
        for hour in hours
    ]
    data_dir = write_tables(
        tmp_path / "data", event_history=[*history, make_prepared_event(brand=None)]
    )
    metrics = modelling.compare_purchase_models(
        spark, data_dir, str(tmp_path / "out")
    ).toPandas()
    auc = metrics.set_index("model_name").auc
    assert metrics.n.nunique() == 1
    assert max(auc["logistic_regression"], auc["one_hot_logistic_regression"]) < 0.65
    assert min(auc["random_forest"], auc["gradient_boosted_trees"]) > 0.95


def test_model_charts_match_metrics(spark, awkward_dir, tmp_path):
    chart_rows = modelling.model_report_and_charts(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    metrics = {row.item: row.y for row in chart_rows if "metric" in row.chart}
    assert set(metrics) == {
        "RMSE",
        "MAE",
        "R2",
        "Accuracy",
        "Precision",
        "Recall",
        "F1",
        "AUC-ROC",
    }

    def read_chart(name):
        return read_csv(spark, tmp_path / "results" / name)

    fpr, tpr = zip(
        *sorted((float(p["fpr"]), float(p["tpr"])) for p in read_chart("roc_curve"))
    )
    full_roc = pd.read_parquet(tmp_path / "models/roc_points").sort_values(
        ["fpr", "tpr"]
    )
    assert np.trapezoid(full_roc.tpr, full_roc.fpr) == pytest.approx(metrics["AUC-ROC"])
    assert {(0, 0), (1, 1)} < set(zip(fpr, tpr)) < set(zip(full_roc.fpr, full_roc.tpr))
    assert all(
        float(bar["score"]) == metrics[bar["metric"]]
        for bar in read_chart("metric_bars")
    )
    test_count = read_report_metrics(spark, tmp_path / "results/regression_report")[
        "rows", "test"
    ]
    assert (
        sum(int(bucket["n"]) for bucket in read_chart("residual_histogram"))
        == test_count
    )
    assert len(read_chart("actual_vs_predicted")) == pytest.approx(
        0.3 * test_count, rel=0.25
    )

    for name in ("actual_vs_predicted", "residual_histogram", "confusion_matrix"):
        assert sum(row.chart == name for row in chart_rows) == len(read_chart(name))
    assert sorted(row[-2:] for row in chart_rows if row.chart == "roc_curve") == list(
        zip(fpr, tpr)
    )
    cells = {row.item: row.y for row in chart_rows if row.chart == "confusion_matrix"}
    correct_count = cells["cart as cart"] + cells["purchase as purchase"]
    assert correct_count / sum(cells.values()) == pytest.approx(metrics["Accuracy"])
