"""Compute chart data from the full dataset, for use with any plotting tool."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.functions.numbers import is_finite
from cartlens.operators import evaluation
from cartlens.operators.distributions import box_plot, histogram
from cartlens.operators.itemsets import count_by_size
from cartlens.operators.joins import union_all
from cartlens.operators.ordering import number_rows, top_rows
from cartlens.operators.rules import top_rules, rule_report
from cartlens.operators.sampling import expand_weighted_rows, sample_weighted_rows
from cartlens.workspace import materialize, run_actions_concurrently

# Bin count for the price histogram, and bar limits for top-N charts and rule charts.
PRICE_BINS = 10
MAX_BARS = 5
MAX_RULE_BARS = 15


def event_charts(events: DataFrame) -> dict[str, DataFrame]:
    """Build the five overview charts in one scan. ``position`` orders bars by descending count."""
    grouping_sets = [["category", "price"], ["brand"], ["product_name"]]
    # A column is null in rows from the other grouping sets, and every chart excludes nulls.
    event_counts = materialize(
        events.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
            F.count("*").alias("copies")
        )
    )
    price_counts = event_counts.filter(is_finite(F.col("price"))).select(
        "category", "price", "copies"
    )

    def build_bar_chart(column: str, limit: int | None = None) -> DataFrame:
        counts = (
            event_counts.dropna(subset=column)
            .groupBy(column)
            .agg(F.sum("copies").alias("count"))
        )
        order = [F.desc("count"), column]
        ranked = (
            top_rows(counts, order, limit) if limit else number_rows(counts, [], order)
        )
        return ranked.select("position", column, "count")

    price_bins, category_bars, box_plots = run_actions_concurrently(
        events.sparkSession,
        lambda: histogram(price_counts, "price", PRICE_BINS),
        lambda: build_bar_chart("category"),
        lambda: box_plot(price_counts.dropna(subset="category"), "price", ["category"]),
    )
    return {
        "price_hist": price_bins.toDF("bin", "low", "high", "count"),
        "category_bar": category_bars,
        "category_price": box_plots,
        "brand_bar": build_bar_chart("brand", MAX_BARS),
        "product_bar": build_bar_chart("product_name", MAX_BARS),
    }


def combine_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union charts into one long-format table of ``chart, item, measure, value``."""

    def unpivot_chart(name: str, chart: DataFrame) -> DataFrame:
        item_column, *measures = chart.drop("position").columns
        return chart.select(
            F.lit(name).alias("chart"),
            F.col(item_column).cast("string").alias("item"),
            *[F.col(measure).cast("double") for measure in measures],
        ).unpivot(["chart", "item"], measures, "measure", "value")

    return union_all(unpivot_chart(name, chart) for name, chart in charts.items())


def price_model_charts(
    weighted_scores: DataFrame, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Build a sampled actual vs. predicted price plot and a histogram of all residuals."""
    weighted_sample = sample_weighted_rows(
        weighted_scores, evaluation.SCATTER_FRACTION, seed, ignoring=["prediction"]
    )
    sample = expand_weighted_rows(weighted_sample)
    return {
        "actual_vs_predicted": evaluation.scatter_points(
            sample.select("label", "prediction")
        ),
        "residual_histogram": evaluation.residual_bins(weighted_scores),
    }


def purchase_model_charts(
    scores: DataFrame, results: DataFrame
) -> dict[str, DataFrame]:
    """Build a classifier's metric bar chart from ``results`` and its ROC curve from ``scores``."""
    model_column, *metrics = results.columns
    return {
        "metric_bars": results.unpivot(model_column, metrics, "metric", "score").drop(
            model_column
        ),
        "roc_curve": evaluation.roc_grid(scores),
    }


def size_bar_chart(counts: DataFrame) -> DataFrame:
    """Add a ``position`` that orders counts by ascending size (the first column).

    Sets with ``n`` members in total have fewer than ``sqrt(2 n)`` distinct sizes, so an
    unpartitioned window is safe.
    """
    position = F.row_number().over(Window.orderBy(counts.columns[0]))
    return counts.select(position.alias("position"), "*")


def rule_charts(itemsets: DataFrame, rules: DataFrame) -> dict[str, DataFrame]:
    """Build charts of all rules, the top rules by lift and confidence, and itemsets by size."""
    return {
        "rule_scatter": rule_report(rules),
        "rule_lift_bar": top_rules(rules, "lift", MAX_RULE_BARS),
        "rule_confidence_bar": top_rules(rules, "confidence", MAX_RULE_BARS),
        "itemset_size_bar": size_bar_chart(count_by_size(itemsets)),
    }
