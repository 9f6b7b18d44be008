"""Jobs that prepare features and train, evaluate and apply the price, purchase and cart models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.models import conversion, price, purchase
from cartlens.models.encoder import FeatureEncoder
from cartlens.models.examples import (
    EVENT_NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    PENALTY,
    PRICE_NUMERIC_FEATURES,
    TrainingSpec,
    label_events,
    filter_valid_events,
)
from cartlens.models.linear import LinearModel
from cartlens.operators import profiling
from cartlens.operators.carts import CONVERSION_SECONDS, label_cart_events
from cartlens.operators.sampling import (
    TRAIN_SHARE,
    expand_weighted_rows,
    select_test_rows,
    split_weighted_rows,
    to_weighted_rows,
    select_train_rows,
)
from cartlens.schemas import EVENT_TYPES
from cartlens.sources.formats import write_table, write_report
from cartlens.sources.tables import EVENT_BATCH, EVENT_HISTORY, EVENT_LOG
from cartlens.stages import modelling
from cartlens.workspace import resolve_output_dir, materialize


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a deterministic train/test split of the model input, partitioned by ``split``."""
    job_dir = resolve_output_dir(spark, "train_test_split", output_dir)
    columns = ["event_type", "price", *CATEGORICAL_FEATURES, *PRICE_NUMERIC_FEATURES]
    examples = to_weighted_rows(
        filter_valid_events(EVENT_HISTORY.read(spark, data_dir)).select(*columns)
    )
    model_input = expand_weighted_rows(split_weighted_rows(examples, train_share, seed))
    return write_table(model_input, f"{job_dir}/model_input", partition_by=["split"])


def label_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the brands, categories and event types in the model input by descending frequency."""
    valid_events = filter_valid_events(EVENT_HISTORY.read(spark, data_dir))
    return profiling.index_values(
        profiling.value_counts(valid_events, [*CATEGORICAL_FEATURES, "event_type"])
    )


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature encoder on historical events, save and reload it, and encode the new month.

    Writes ``encoder`` and ``features``, which includes the feature vectors. Returns the components
    of each vector.
    """
    job_dir = resolve_output_dir(spark, "encode_features", output_dir)
    feature_cols = [*CATEGORICAL_FEATURES, *PRICE_NUMERIC_FEATURES]
    history = filter_valid_events(EVENT_HISTORY.read(spark, data_dir))
    FeatureEncoder.fit(history, PRICE_NUMERIC_FEATURES).save(f"{job_dir}/encoder")

    encoder = FeatureEncoder.load(spark, f"{job_dir}/encoder")
    batch = filter_valid_events(EVENT_BATCH.read(spark, data_dir)).select(*feature_cols)
    encoded = write_table(encoder.transform(batch), f"{job_dir}/features")
    return encoded.select(
        *feature_cols,
        F.lit(encoder.size).alias("vector_size"),
        *[
            f"{name}_{suffix}"
            for name in CATEGORICAL_FEATURES
            for suffix in ("slot", "value")
        ],
        *[f"{name}_value" for name in PRICE_NUMERIC_FEATURES],
    )


def price_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = PENALTY,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the price model on 80% of history, report metrics and score every valid event."""
    job_dir = resolve_output_dir(spark, "price_regression", output_dir)
    spec = TrainingSpec(penalty, train_share, seed)
    result = modelling.try_price_model(
        EVENT_HISTORY.read(spark, data_dir), job_dir, spec
    )
    return expand_weighted_rows(
        result.scores.select(*price.PRICE_COLUMNS, "split", "prediction", "copies")
    )


def price_model_weights(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Return price model coefficients for each brand and category, and for hour, day and month."""
    history = filter_valid_events(EVENT_HISTORY.read(spark, data_dir))
    weights = price.fit_price_model(history, [penalty]).table
    return weights.select("feature", "value", F.get("weights", 0).alias("weight"))


def score_new_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the price model on the full history, save and reload it, and score the new month."""
    job_dir = resolve_output_dir(spark, "score_new_prices", output_dir)
    history = filter_valid_events(EVENT_HISTORY.read(spark, data_dir))
    price.fit_price_model(history).save(f"{job_dir}/price_model")

    model = LinearModel.load(spark, f"{job_dir}/price_model")
    batch = filter_valid_events(EVENT_BATCH.read(spark, data_dir))
    scored = price.predict_price(
        model, batch.select("product_id", *price.PRICE_COLUMNS)
    )
    return write_table(scored, f"{job_dir}/scored_prices")


def tune_price_penalty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = (0.1, 10, 100, 1000),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate the price model's regularisation penalties over months and save the best."""
    job_dir = resolve_output_dir(spark, "tune_price_penalty", output_dir)
    cv_errors = price.cross_validate(
        EVENT_HISTORY.read(spark, data_dir), penalties, folds
    )
    write_report(price.best_penalty(cv_errors), f"{job_dir}/best_penalty")
    return cv_errors


def purchase_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = PENALTY,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the purchase model on 80% of history, report metrics and score carts and purchases."""
    job_dir = resolve_output_dir(spark, "purchase_classification", output_dir)
    spec = TrainingSpec(penalty, train_share, seed)
    result = modelling.try_purchase_model(
        EVENT_HISTORY.read(spark, data_dir), job_dir, spec
    )
    return expand_weighted_rows(result.scores.drop("margin"))


def purchase_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase model's scaled coefficients for each brand, category and numeric feature.

    The result is empty unless the history contains both classes (carts and purchases).
    """
    examples = materialize(
        purchase.purchase_examples(EVENT_HISTORY.read(spark, data_dir))
    )
    has_both_classes = examples.agg(F.min("label") < F.max("label")).scalar()
    return (
        purchase.fit_purchase_model(examples).scaled_weights().filter(has_both_classes)
    )


def purchase_input_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the purchase model's drop in test performance without each of its six features."""
    events = EVENT_HISTORY.read(spark, data_dir)
    examples = TrainingSpec(seed=seed).split(purchase.purchase_examples(events))
    model = purchase.fit_purchase_model(select_train_rows(examples))
    return purchase.input_importance(model, select_test_rows(examples))


def backtest_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the purchase model on each quarter, training only on earlier data."""
    return purchase.backtest_by_quarter(EVENT_HISTORY.read(spark, data_dir))


def predict_cart_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date | str = "2025-02-01",
    within_seconds: int = CONVERSION_SECONDS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Predict the probability that each cart event converts to a purchase within an hour.

    Uses point-in-time features: the brand and the user's prior views, carts and purchases. The
    model trains on cart events before ``split_date`` (UTC); the saved metrics cover the rest.
    """
    job_dir = resolve_output_dir(spark, "predict_cart_conversion", output_dir)
    test_start_date = date.fromisoformat(str(split_date))
    carts = label_cart_events(EVENT_LOG.read(spark, data_dir), within_seconds)
    carts = materialize(conversion.split_by_date(carts, test_start_date))
    return modelling.try_conversion_model(carts, job_dir, penalty)


def event_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict view, cart and purchase probabilities for each event in the new month."""
    model = purchase.fit_event_type_model(EVENT_HISTORY.read(spark, data_dir))
    batch = label_events(EVENT_BATCH.read(spark, data_dir), EVENT_TYPES)
    model_input = batch.select(
        "event_type", *CATEGORICAL_FEATURES, *EVENT_NUMERIC_FEATURES
    )
    return purchase.predict_event_type(model, model_input)


def compare_purchase_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare a random forest and boosted trees with logistic regression on the same features."""
    job_dir = resolve_output_dir(spark, "compare_purchase_models", output_dir)
    events = EVENT_HISTORY.read(spark, data_dir)
    metrics = modelling.compare_with_ensembles(
        events, f"{job_dir}/models", TrainingSpec(seed=seed)
    )
    return write_report(metrics, f"{job_dir}/model_comparison")


def model_report_and_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train both models, write their metrics and chart tables, and return one combined table.

    The charts are ``actual_vs_predicted``, ``residual_histogram``, ``metric_bars``,
    ``confusion_matrix`` and ``roc_curve``.
    """
    job_dir = resolve_output_dir(spark, "model_report_and_charts", output_dir)
    events = EVENT_HISTORY.read(spark, data_dir)
    spec = TrainingSpec(seed=seed)
    tables = modelling.report_on_models(
        events, f"{job_dir}/results", f"{job_dir}/models", spec
    )
    return modelling.model_chart_points(tables)
