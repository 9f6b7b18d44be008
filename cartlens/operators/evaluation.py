"""Evaluation metrics for scored rows, computed for any number of models at once.

Price scores have ``label`` and ``prediction``. Purchase scores have ``label`` (1 purchase,
0 cart), ``prediction`` and ``probability``. Each metric excludes rows that are invalid for it.
``by`` lists the grouping columns, such as a model identifier. Scores may be weighted: an
optional ``copies`` column holds each row's frequency weight.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numbers import is_finite
from cartlens.operators.distributions import histogram
from cartlens.operators.joins import join_group_aggregates
from cartlens.operators.ordering import running_totals
from cartlens.operators.sampling import ensure_weighted, weighted_count, weighted_mean
from cartlens.sources.literals import create_literal_df
from cartlens.workspace import materialize

CLASSES = (0, 1)
# Number of bins in the residual histogram, and fraction of scores shown in the scatter plot.
RESIDUAL_BINS = 60
SCATTER_FRACTION = 0.3
# ROC chart thresholds are spaced 1 / ROC_STEPS apart.
ROC_STEPS = 1_000

_GRID_COUNTS_SCHEMA = "threshold double, positives long, negatives long"


def residual() -> Column:
    """Return ``label - prediction``, or null unless both are finite."""
    label = F.col("label")
    prediction = F.col("prediction")
    return F.when(is_finite(label) & is_finite(prediction), label - prediction)


def _with_residuals(scores: DataFrame) -> DataFrame:
    return scores.withColumn("residual", residual()).filter(
        F.col("residual").isNotNull()
    )


def _variance(value: Column) -> Column:
    """Return the weighted population variance aggregate, using moments about the unweighted mean.

    The naive ``E[x^2] - E[x]^2`` would lose precision on large values that are close together.
    """
    weight = F.col("copies")
    first_moment = F.covar_pop(weight, value) / F.avg(weight)
    second_moment = (
        F.covar_pop(weight * value, value) / F.avg(weight) - F.avg(value) * first_moment
    )
    return second_moment - first_moment * first_moment


def regression_quality(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n, rmse, mae, r2`` in one aggregation. ``r2`` is null if all labels are equal."""
    mse = weighted_mean(F.col("residual") * F.col("residual"))
    r2 = 1 - F.try_divide(mse, _variance(F.col("label")))
    return (
        ensure_weighted(_with_residuals(scores))
        .groupBy(*by)
        .agg(
            weighted_count().alias("n"),
            F.sqrt(mse).alias("rmse"),
            weighted_mean(F.abs("residual")).alias("mae"),
            F.when(F.min("label") < F.max("label"), r2).alias("r2"),
        )
    )


def residual_bins(
    scores: DataFrame, by: Sequence[str] = (), bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Return a histogram of each group's residuals."""
    residuals_df = ensure_weighted(_with_residuals(scores)).select(
        *by, "residual", "copies"
    )
    return histogram(residuals_df, "residual", bins, by)


def scatter_points(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``residual`` and ``axis_max``, the upper end of the group's ``y = x`` reference line."""
    points_df = _with_residuals(scores)
    axes_df = points_df.groupBy(*by).agg(
        F.max(F.greatest("label", "prediction")).alias("axis_max")
    )
    return join_group_aggregates(points_df, materialize(axes_df), by)


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    is_valid = F.col("label").isin(*CLASSES) & F.col("probability").between(0, 1)
    return ensure_weighted(scores).filter(is_valid)


def _class_counts() -> list[Column]:
    labels = {"positives": 1, "negatives": 0}
    return [
        weighted_count(F.col("label") == label).alias(name)
        for name, label in labels.items()
    ]


def _cell_count(label: int, prediction: int) -> Column:
    return weighted_count(
        (F.col("label") == label) & (F.col("prediction") == prediction)
    )


def _cumulative_class_counts(
    scores: DataFrame, by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Count classes per distinct probability, with running totals by descending probability."""
    counts_df = (
        _filter_valid_scores(scores)
        .groupBy(*by, "probability")
        .agg(*_class_counts(), *aggs)
    )
    return running_totals(
        counts_df, by, [F.desc("probability")], ["positives", "negatives"]
    )


def _roc_auc() -> Column:
    """Return the fraction of (purchase, cart) pairs ranked correctly, counting ties as half."""
    concordant = F.sum(
        F.col("negatives") * (F.col("positives_running") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant, F.sum("positives").cast("double") * F.sum("negatives")
    )


def classification_totals(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives, negatives, tp, tn, auc``, the inputs to the classification metrics."""
    classified_df = scores.filter(F.col("prediction").isin(*CLASSES))
    counts_df = _cumulative_class_counts(
        classified_df, by, _cell_count(1, 1).alias("tp"), _cell_count(0, 0).alias("tn")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("positives", "negatives", "tp", "tn")
    ]
    return counts_df.groupBy(*by).agg(*sum_exprs, _roc_auc().alias("auc"))


def confusion_matrix_from_totals(
    totals_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Derive the ``confusion_cells`` result from the output of ``classification_totals``."""
    stack_sql = (
        "stack(4, 0, 0, tn, 0, 1, negatives - tn, 1, 0, positives - tp, 1, 1, tp)"
    )
    return totals_df.selectExpr(*by, f"{stack_sql} as (label, prediction, n)")


def classification_quality(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, class-weighted precision, recall and F1, and the exact ROC AUC.

    A per-class metric with a zero denominator counts as 0. ``auc`` is null if a class is absent.
    """
    return metrics_from_totals(classification_totals(scores, by), by)


def metrics_from_totals(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the ``classification_quality`` result from the output of ``classification_totals``."""
    positives, negatives, tp, tn = map(F.col, ("positives", "negatives", "tp", "tn"))
    n = positives + negatives
    predicted_pos = tp + negatives - tn
    predicted_neg = tn + positives - tp

    def weighted_avg(pos_metric: Column, neg_metric: Column) -> Column:
        return (
            positives * F.zeroifnull(pos_metric) + negatives * F.zeroifnull(neg_metric)
        ) / n

    precision = weighted_avg(
        F.try_divide(tp, predicted_pos), F.try_divide(tn, predicted_neg)
    )
    f1 = weighted_avg(
        F.try_divide(2 * tp, predicted_pos + positives),
        F.try_divide(2 * tn, predicted_neg + negatives),
    )
    # Recall weighted by class frequency equals accuracy.
    accuracy = (tp + tn) / n
    return totals_df.select(
        *by,
        F.zeroifnull(n).alias("n"),
        accuracy.alias("accuracy"),
        precision.alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
        f1.alias("weighted_f1"),
        "auc",
    )


def confusion_cells(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's 2x2 confusion matrix as ``label, prediction, n``, including zeros."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            _cell_count(label, prediction).alias("n"),
        )
        for label in CLASSES
        for prediction in CLASSES
    ]
    return (
        ensure_weighted(scores)
        .filter(F.col("label").isin(*CLASSES) & F.col("prediction").isin(*CLASSES))
        .groupBy(*by)
        .agg(F.array(*cells).alias("cells"))
        .select(*by, F.inline("cells"))
    )


def roc_points(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``threshold, fpr, tpr`` for every distinct probability in groups with both classes.

    The curve's origin is the row with a null threshold.
    """

    def make_point(threshold: Column, fpr: Column, tpr: Column) -> Column:
        return F.struct(
            threshold.alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr")
        )

    origin = make_point(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0))
    point = make_point(
        F.col("probability"),
        F.col("negatives_running") / F.col("negatives_total"),
        F.col("positives_running") / F.col("positives_total"),
    )
    is_first = (F.col("positives_running") == F.col("positives")) & (
        F.col("negatives_running") == F.col("negatives")
    )
    return (
        _cumulative_class_counts(scores, by)
        .filter((F.col("positives_total") > 0) & (F.col("negatives_total") > 0))
        .select(
            *by,
            F.inline(
                F.when(is_first, F.array(origin, point)).otherwise(F.array(point))
            ),
        )
    )


def roc_grid(scores: DataFrame, steps: int = ROC_STEPS) -> DataFrame:
    """Return exact ``threshold, fpr, tpr`` on a uniform grid, giving at most ``steps + 2`` points.

    Redundant thresholds are omitted. The origin has a null threshold, as in ``roc_points``.
    """
    threshold = F.floor(F.col("probability") * steps) / steps
    counts_df = (
        _filter_valid_scores(scores)
        .groupBy(threshold.alias("threshold"))
        .agg(*_class_counts())
    )
    origin_df = create_literal_df(
        scores.sparkSession, [(None, 0, 0)], _GRID_COUNTS_SCHEMA
    )
    running_window = Window.orderBy(F.desc_nulls_first("threshold"))
    total_window = Window.partitionBy()
    rates = [
        F.try_divide(
            F.sum(count).over(running_window), F.sum(count).over(total_window)
        ).alias(rate)
        for rate, count in (("fpr", "negatives"), ("tpr", "positives"))
    ]
    return (
        counts_df.union(origin_df)
        .select("threshold", *rates)
        .dropna(subset=["fpr", "tpr"])
    )


def auc_intervals(
    scores: DataFrame, by: Sequence[str], confidence_level: float
) -> DataFrame:
    """Return ``positives, negatives, auc, standard_error, auc_low, auc_high`` (DeLong et al. 1988).

    A row's placement value is the fraction of the other class ranked above it. The standard error
    comes from the within-class variance of these values and requires at least two rows per class.
    """

    def placement_variance(target: str, other: str) -> Column:
        placement = F.try_divide(
            F.col(f"{other}_running") - F.col(other) / 2, f"{other}_total"
        )
        mean, mean_sq = (
            F.try_divide(F.sum(F.col(target) * placement**n), F.sum(target))
            for n in (1, 2)
        )
        return F.try_divide(F.abs(mean_sq - mean * mean), F.sum(target) - 1)

    variance = placement_variance("positives", "negatives")
    variance += placement_variance("negatives", "positives")
    margin_of_error = NormalDist().inv_cdf((1 + confidence_level) / 2) * F.col(
        "standard_error"
    )
    low = F.col("auc") - margin_of_error
    high = F.col("auc") + margin_of_error
    return (
        _cumulative_class_counts(scores, by)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc().alias("auc"),
            F.sqrt(variance).alias("standard_error"),
        )
        .withColumn("auc_low", F.when(low < 0, 0.0).otherwise(low))
        .withColumn("auc_high", F.when(high > 1, 1.0).otherwise(high))
    )


def gains_table(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``percent, purchases, gain, lift`` for the top 10%, 20%, ..., 100% of rows by score.

    ``gain`` is the fraction of all purchases captured, and ``lift`` compares it with random
    selection. Rows tied across a decile boundary are prorated.
    """
    row_count, running_count, total_count = (
        F.col(f"positives{suffix}") + F.col(f"negatives{suffix}")
        for suffix in ("", "_running", "_total")
    )

    def aggregate_top_percent(percent: int) -> Column:
        remaining = total_count * percent / 100 - (running_count - row_count)
        captured = (
            F.col("positives")
            * F.greatest(F.least(remaining, row_count), F.lit(0))
            / row_count
        )
        return F.struct(
            F.lit(percent).alias("percent"), F.sum(captured).alias("purchases")
        )

    return (
        _cumulative_class_counts(scores, by)
        .groupBy(*by, "positives_total")
        .agg(F.array(*map(aggregate_top_percent, range(10, 101, 10))).alias("cuts"))
        .select(*by, "positives_total", F.inline("cuts"))
        .withColumn("gain", F.try_divide("purchases", "positives_total"))
        .withColumn("lift", F.col("gain") * 100 / F.col("percent"))
        .drop("positives_total")
    )


def binned_auc(scores: DataFrame, by: Sequence[str], bins: int = 4096) -> DataFrame:
    """Return ``positives, negatives, auc``, treating probabilities in the same bin as tied."""
    running_window = Window.partitionBy(*by).orderBy(F.desc("_bin"))
    return (
        _filter_valid_scores(scores)
        .groupBy(*by, F.floor(F.col("probability") * bins).alias("_bin"))
        .agg(*_class_counts())
        .withColumn("positives_running", F.sum("positives").over(running_window))
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc().alias("auc"),
        )
    )


def sweep_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and purchase metrics at each threshold from 0 to 100 ``percent``.

    A probability above the threshold predicts a purchase. Each row is counted once, at the lowest
    threshold that classifies it as negative. The 101 results use running totals of those counts.
    """
    probability = F.col("probability")
    nearest_percent = F.rint(probability * 100).cast("int")
    first_negative_percent = nearest_percent + (
        probability > nearest_percent / 100
    ).cast("int")
    counts_entry = F.struct("percent", F.struct("positives", "negatives"))
    thresholds_df = (
        _filter_valid_scores(scores)
        .groupBy(*by, first_negative_percent.alias("percent"))
        .agg(*_class_counts())
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(counts_entry)).alias("rejected"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
        .withColumn("percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )
    running_window = Window.partitionBy(*by).orderBy("percent")
    rejected_counts = F.try_element_at("rejected", "percent")
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return (
        thresholds_df.withColumns(
            {
                "fn": F.sum(F.zeroifnull(rejected_counts["positives"])).over(
                    running_window
                ),
                "tn": F.sum(F.zeroifnull(rejected_counts["negatives"])).over(
                    running_window
                ),
            }
        )
        .withColumns({"tp": F.col("positives") - fn, "fp": F.col("negatives") - tn})
        .select(
            *by,
            "percent",
            tp,
            fp,
            fn,
            tn,
            F.try_divide(tp, tp + fp).alias("purchase_precision"),
            F.try_divide(tp, tp + fn).alias("purchase_recall"),
            F.try_divide(2 * tp, 2 * tp + fp + fn).alias("purchase_f1"),
        )
    )


def brier_score() -> Column:
    """Return an aggregate for the mean squared error between probability and label."""
    error = F.col("probability") - F.col("label")
    return weighted_mean(error * error)


def log_loss(margin: Column) -> Column:
    """Return an aggregate for the mean negative log-likelihood of the true label.

    Uses the log-odds in ``margin``, which stay accurate when a probability saturates at 1.
    """
    neg_margin = F.when(F.col("label") == 1, -margin).otherwise(margin)
    return weighted_mean(
        F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    )


def calibration_bins(
    scores: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare predicted and observed purchase rates in equal-width probability bins."""
    bin_index = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast(
        "int"
    )
    return (
        _filter_valid_scores(scores)
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            weighted_count().alias("n"),
            weighted_mean(F.col("probability")).alias("mean_probability"),
            weighted_mean(F.col("label")).alias("purchase_rate"),
            brier_score().alias("brier"),
        )
    )
