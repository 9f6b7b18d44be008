"""Test the price model against an exact ridge regression reference solution."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from cartlens.models import price
from cartlens.models.encoder import FeatureEncoder
from cartlens.models.examples import PRICE_NUMERIC_FEATURES, filter_valid_events
from cartlens.plans import modelling
from cartlens.sources.tables import EVENT_HISTORY
from tests.exact_models import Design, predict_ridge, load_labelled_rows
from tests.helpers import (
    assert_rows_equal,
    make_table_df,
    read_csv,
    read_report_metrics,
    collect_rows,
)
from tests.shop_data import make_prepared_event, write_tables


def test_predictions_and_reports_match_reference_model(spark, any_dir, tmp_path):
    result_df = modelling.price_regression(spark, any_dir, str(tmp_path))
    valid_df = filter_valid_events(EVENT_HISTORY.read(spark, any_dir))
    assert_rows_equal(
        result_df.select(*price.PRICE_COLUMNS),
        collect_rows(valid_df.select(*price.PRICE_COLUMNS)),
    )

    scored_pdf = result_df.toPandas()
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    assert abs(len(train) / len(scored_pdf) - 0.8) < 0.01 + 2 / len(scored_pdf) ** 0.5
    assert scored_pdf.prediction.to_numpy() == pytest.approx(
        predict_ridge(train, scored_pdf), abs=1e-6
    )

    residuals = test.price - test.prediction
    (results,) = read_csv(spark, tmp_path / "regression_results")
    assert results.pop("Model") == "Linear Regression"
    assert {name: float(value) for name, value in results.items()} == pytest.approx(
        {
            "RMSE": (residuals**2).mean() ** 0.5,
            "MAE": residuals.abs().mean(),
            "R2": 1 - (residuals**2).mean() / test.price.var(ddof=0),
        }
    )
    train_mse = ((train.price - train.prediction) ** 2).mean()
    zero_features = train.head(1).assign(
        brand=None, category=None, hour=0, day=0, month=0
    )
    assert read_report_metrics(spark, tmp_path / "regression_report") == pytest.approx(
        {
            ("rows", "usable"): len(scored_pdf),
            ("rows", "train"): len(train),
            ("rows", "test"): len(test),
            ("training", "rmse"): train_mse**0.5,
            ("training", "r2"): 1 - train_mse / train.price.var(ddof=0),
            ("training", "intercept"): predict_ridge(train, zero_features)[0],
        }
    )


def test_stored_model_scores_new_batch(spark, any_dir, tmp_path):
    scored_pdf = modelling.score_new_prices(spark, any_dir, str(tmp_path)).toPandas()
    train = load_labelled_rows(any_dir, "event_history")
    seen_in_training = scored_pdf.brand.isin(train.brand) & scored_pdf.category.isin(
        train.category
    )
    assert len(scored_pdf) == len(load_labelled_rows(any_dir, "event_batch"))
    assert scored_pdf.unseen.any() and (scored_pdf.unseen == ~seen_in_training).all()
    assert scored_pdf.prediction.to_numpy() == pytest.approx(
        predict_ridge(train, scored_pdf), abs=1e-6
    )


def test_reported_weights_reproduce_reference_predictions(spark, awkward_dir):
    weight_rows = modelling.price_model_weights(spark, awkward_dir).collect()
    weights = {(row.feature, row.value): row.weight for row in weight_rows}
    train = load_labelled_rows(awkward_dir, "event_history")
    assert weights.keys() == set(Design.of(train, PRICE_NUMERIC_FEATURES).terms)
    predictions = Design(list(weights)).matrix(train) @ list(weights.values())
    assert predictions == pytest.approx(predict_ridge(train, train), abs=1e-6)


def test_cross_validation_matches_reference_model(spark, any_dir, tmp_path):
    cv_results_pdf = modelling.tune_price_penalty(
        spark, any_dir, str(tmp_path)
    ).toPandas()
    history_pdf = load_labelled_rows(any_dir, "event_history")
    assert len(cv_results_pdf) == 12
    for row in cv_results_pdf.itertuples():
        train = history_pdf[history_pdf.month % 3 != row.fold]
        test = history_pdf[history_pdf.month % 3 == row.fold]
        residuals = test.price - predict_ridge(train, test, row.penalty)
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.rmse == pytest.approx((residuals**2).mean() ** 0.5)
    (best_row,) = read_csv(spark, tmp_path / "best_penalty")
    assert (
        float(best_row["penalty"])
        == cv_results_pdf.groupby("penalty").rmse.mean().idxmin()
    )


def test_fold_without_training_rows_has_null_rmse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        event_history=[
            make_prepared_event(month=3),
            make_prepared_event(month=6, price=1.0),
        ],
    )
    cv_results_df = modelling.tune_price_penalty(spark, data_dir, penalties=[1])
    assert_rows_equal(cv_results_df, [(1.0, 0, 0, 2, None)])


def test_high_cardinality_solver_matches_direct_solver(spark, awkward_dir, settings):
    duplicate_events = [make_prepared_event(brand="brand1", price=80.0)] * 900
    events_df = EVENT_HISTORY.read(spark, awkward_dir).union(
        make_table_df(spark, "event_history", duplicate_events)
    )
    examples_df = price.build_price_examples(events_df)
    direct_model = price.fit_price_model(examples_df, [30.0, 0.1])
    settings({"spark.cartlens.directCategories": 2})
    model = price.fit_price_model(examples_df, [30.0, 0.1])
    scored_pdf = price.predict_price(model, filter_valid_events(events_df)).toPandas()
    assert scored_pdf.prediction.to_numpy() == pytest.approx(
        predict_ridge(scored_pdf, scored_pdf, 30), abs=1e-6
    )
    weight_tables = [
        sorted(fitted_model.table.collect()) for fitted_model in (model, direct_model)
    ]
    for term, expected in zip(*weight_tables, strict=True):
        assert term[:3] == pytest.approx(expected[:3])
        assert term.weights == pytest.approx(expected.weights, abs=1e-6)


def test_predictions_match_mllib_linear_regression(spark, small_dir):
    events_df = filter_valid_events(EVENT_HISTORY.read(spark, small_dir)).withColumn(
        "copies", F.lit(1)
    )
    features_df = FeatureEncoder.fit(events_df, PRICE_NUMERIC_FEATURES).transform(
        events_df
    )
    mllib_model = LinearRegression(
        labelCol="price", predictionCol="mllib", regParam=0.1
    ).fit(features_df)
    scored_df = price.predict_price(
        price.fit_price_model(events_df), mllib_model.transform(features_df)
    )
    assert (
        scored_df.agg(F.max(F.abs(F.col("prediction") - F.col("mllib")))).first()[0]
        < 1e-6
    )


@pytest.mark.parametrize(
    "history, expected",
    [
        ([], 0.0),
        ([make_prepared_event(price=0.1)], 0.1),
        (
            [
                make_prepared_event(price=0.1, brand=brand, hour=len(brand))
                for brand in ("a", "bb", "ccc")
            ],
            0.1,
        ),
        ([make_prepared_event(price=1.0), make_prepared_event(price=4.0)], 2.5),
    ],
    ids=["no rows", "one row", "constant price", "constant features"],
)
def test_degenerate_training_data_gives_constant_predictions(
    spark, tmp_path, history, expected
):
    batch = [
        make_prepared_event(),
        make_prepared_event(brand="new", category="new", hour=23),
    ]
    data_dir = write_tables(tmp_path, event_history=history, event_batch=batch)
    predictions = modelling.score_new_prices(spark, data_dir).toPandas().prediction
    np.testing.assert_allclose(predictions, [expected] * 2, rtol=1e-12)
