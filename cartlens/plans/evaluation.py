"""Jobs that evaluate models from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.hashing import DEFAULT_SEED, uniform_hash
from cartlens.operators import evaluation
from cartlens.sources.formats import write_report
from cartlens.sources.tables import PRICE_SCORES, PURCHASE_SCORES
from cartlens.workspace import resolve_output_dir

PER_MODEL = ("model_name",)


def regression_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each price model's RMSE, MAE and R2."""
    report_dir = resolve_output_dir(spark, "regression_metrics", output_dir)
    metrics = evaluation.regression_quality(
        PRICE_SCORES.read(spark, data_dir), PER_MODEL
    )
    return write_report(metrics, f"{report_dir}/regression_metrics")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of each price model's residuals."""
    return evaluation.residual_bins(PRICE_SCORES.read(spark, data_dir), PER_MODEL)


def actual_vs_predicted_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = evaluation.SCATTER_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic sample of price scores for the actual vs. predicted chart."""
    scores = PRICE_SCORES.read(spark, data_dir).drop("scored_at", "category")
    sample = scores.filter(uniform_hash(["score_id"], seed) < fraction)
    return evaluation.scatter_points(sample, PER_MODEL)


def classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each classifier's accuracy, weighted precision, recall, F1 and exact AUC."""
    report_dir = resolve_output_dir(spark, "classification_metrics", output_dir)
    metrics = evaluation.classification_quality(
        PURCHASE_SCORES.read(spark, data_dir), PER_MODEL
    )
    return write_report(metrics, f"{report_dir}/classification_metrics")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's 2x2 confusion matrix of actual vs. predicted class."""
    return evaluation.confusion_cells(PURCHASE_SCORES.read(spark, data_dir), PER_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each classifier's ROC curve."""
    return evaluation.roc_points(PURCHASE_SCORES.read(spark, data_dir), PER_MODEL)


def auc_confidence_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute each classifier's exact AUC and confidence interval to tell real gains from noise."""
    return evaluation.auc_intervals(
        PURCHASE_SCORES.read(spark, data_dir), PER_MODEL, level
    )


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's cumulative share of purchases captured by top score decile."""
    return evaluation.gains_table(PURCHASE_SCORES.read(spark, data_dir), PER_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase precision and recall in 1% steps to help choose a decision threshold."""
    return evaluation.sweep_thresholds(PURCHASE_SCORES.read(spark, data_dir), PER_MODEL)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted probabilities with observed purchase rates."""
    return evaluation.calibration_bins(PURCHASE_SCORES.read(spark, data_dir), PER_MODEL)


def approx_auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's AUC in each category from binned scores, without ranking them."""
    return evaluation.binned_auc(
        PURCHASE_SCORES.read(spark, data_dir), [*PER_MODEL, "category"]
    )
