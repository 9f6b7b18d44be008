"""Summary tables that combine the key metrics of multiple reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import itemsets, rules
from cartlens.operators.charts import size_bar_chart
from cartlens.operators.joins import union_all
from cartlens.schemas import VIEW
from cartlens.sources.formats import read_report
from cartlens.stages.mining import TOP_N, MiningAnalysis
from cartlens.workspace import run_actions_concurrently


def _build_section(
    name: str, df: DataFrame, label_col: Column | str, value_col: str, *extra_cols: str
) -> DataFrame:
    section = df.select(F.lit(name), *extra_cols, label_col, value_col).toDF(
        "section", *extra_cols, "label", "value"
    )
    casts = {
        "label": F.col("label").cast("string"),
        "value": F.col("value").cast("double"),
    }
    return section.withColumns(casts)


def summarize_mining(analysis: MiningAnalysis) -> DataFrame:
    """Summarize mining results as ``section, position, label, value``.

    Size distributions are ranked by ascending size, all other sections by descending value.
    """
    findings = analysis.found
    strong_rules, category_rules = run_actions_concurrently(
        findings.rules.sparkSession,
        lambda: rules.ranked_labels(analysis.strong_rules, "lift"),
        lambda: rules.ranked_labels(analysis.of_categories.rules, "lift"),
    )
    itemset_sizes = size_bar_chart(itemsets.count_by_size(findings.itemsets))
    top_rules = rules.ranked_labels(findings.rules, "confidence", TOP_N)
    sections = {
        "basket_sizes": (analysis.basket_sizes, "basket_size", "baskets"),
        "itemset_sizes": (itemset_sizes, "itemset_size", "itemsets"),
        "top_itemsets": (
            itemsets.top_itemsets(findings.itemsets, TOP_N),
            "items_str",
            "freq",
        ),
        "top_rules": (top_rules, "label", "confidence"),
        "strong_rules": (strong_rules, "label", "lift"),
        "category_rules": (category_rules, "label", "lift"),
    }
    return union_all(
        _build_section(name, *source, "position") for name, source in sections.items()
    )


def summarize_published_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """Summarize the reports of a completed workflow as ``section, label, value``.

    View events are downsampled, so their count is not representative of the log and is excluded.
    """
    load_report = partial(read_report, spark, results_dir)
    is_non_view_type = (F.col("section") == "event_type") & (F.col("item") != VIEW)
    pairs = load_report("top_itemsets_by_size").filter(F.col("list_name") == "pairs")
    means = load_report("rule_summary").unpivot(
        [], ["conf_avg", "lift_avg"], "measure", "mean"
    )
    sections = {
        "event_types": (
            load_report("event_profile").filter(is_non_view_type),
            "item",
            "value",
        ),
        "basket_sizes": (load_report("basket_sizes"), "basket_size", "baskets"),
        "top_pairs": (pairs, "items_str", "freq"),
        "rule_summary": (means, "measure", "mean"),
        "strong_rules": (
            load_report("strong_rules"),
            rules.rule_label(rules.PLAIN_ARROW),
            "lift",
        ),
    }
    return union_all(_build_section(name, *source) for name, source in sections.items())
