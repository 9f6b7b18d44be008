"""Test evaluation metrics against MLlib and direct calculations, on unweighted and weighted rows."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)

from cartlens.operators import evaluation
from cartlens.operators.sampling import to_weighted_rows
from cartlens.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def scores(spark):
    """Return predictions with few distinct probabilities to produce many ties and duplicates."""
    rng = np.random.default_rng(2)
    probabilities = (rng.integers(0, 11, 500) / 10).tolist()
    rows = [(int(rng.random() < prob), int(prob > 0.6), prob) for prob in probabilities]
    return create_literal_df(
        spark, rows, "label int, prediction int, probability double"
    )


def test_metrics_match_mllib(scores):
    mllib_df = scores.select(*[scores[name].cast("double") for name in scores.columns])
    mllib_df = mllib_df.withColumnRenamed("probability", "rawPrediction")
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    evaluators = [
        MulticlassClassificationEvaluator(metricName=name) for name in metric_names
    ]
    evaluators.append(BinaryClassificationEvaluator(numBins=0))
    expected = [evaluator.evaluate(mllib_df) for evaluator in evaluators]
    assert_rows_equal(evaluation.classification_quality(scores), [(500, *expected)])

    regression_metrics = [
        RegressionEvaluator(metricName=m).evaluate(mllib_df)
        for m in ("rmse", "mae", "r2")
    ]
    assert_rows_equal(
        evaluation.regression_quality(scores), [(500, *regression_metrics)]
    )


@pytest.mark.parametrize(
    "measure",
    [
        evaluation.regression_quality,
        evaluation.residual_bins,
        evaluation.classification_quality,
        evaluation.confusion_cells,
        evaluation.calibration_bins,
    ],
    ids=lambda measure: measure.__name__,
)
def test_weighted_rows_give_same_metrics_as_duplicate_rows(scores, measure):
    assert_rows_equal(measure(to_weighted_rows(scores)), collect_rows(measure(scores)))


def test_r2_is_numerically_stable_for_large_low_variance_labels(spark):
    rows = [(1e9 + offset, 1e9, weight) for offset, weight in ((0.0, 3), (1.0, 1))]
    weighted_df = create_literal_df(
        spark, rows, "label double, prediction double, copies long"
    )
    assert evaluation.regression_quality(weighted_df).first().r2 == pytest.approx(
        -1 / 3, abs=1e-6
    )


def test_auc_standard_error_matches_pairwise_calculation(scores):
    scores_pdf = scores.toPandas()
    positives, negatives = (
        scores_pdf.probability[scores_pdf.label == label].to_numpy() for label in (1, 0)
    )
    concordance = (np.sign(np.subtract.outer(positives, negatives)) + 1) / 2
    variance = sum(
        means.var(ddof=1) / len(means)
        for means in (concordance.mean(0), concordance.mean(1))
    )
    actual = evaluation.auc_intervals(scores, [], 0.9).first()
    assert (actual.auc, actual.standard_error) == pytest.approx(
        (concordance.mean(), variance**0.5)
    )
    assert actual.auc_high - actual.auc == pytest.approx(
        1.6449 * variance**0.5, rel=1e-4
    )
