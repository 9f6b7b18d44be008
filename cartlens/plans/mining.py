"""Market basket analysis jobs for items purchased or viewed together.

The jobs accept the same ``mining`` overrides, so one configuration can drive every report:
``item`` (any string column), ``event_type`` (None for all events), ``min_basket_size``,
``min_support`` and ``min_confidence``. Job docstrings describe the default settings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import baskets, itemsets, rules
from cartlens.operators.baskets import Support
from cartlens.operators.chains import mine_frequent_sequences, mine_frequent_itemsets
from cartlens.operators.charts import MAX_RULE_BARS
from cartlens.operators.itemsets import (
    ALL_EVENT_MINING,
    CART_BRAND_MINING,
    CATEGORY_MINING,
    PRODUCT_MINING,
    MiningSpec,
)
from cartlens.operators.joins import union_all
from cartlens.operators.sampling import to_weighted_rows
from cartlens.operators.shoppers import first_views
from cartlens.sources.formats import write_report
from cartlens.sources.tables import EVENT_BATCH, EVENT_HISTORY, EVENT_LOG
from cartlens.stages.mining import TOP_N, mine_and_export
from cartlens.workspace import resolve_output_dir, materialize

# In a small group, 1% support is a single basket, so every subset of that basket would be frequent.
MIN_BASKETS_PER_GROUP = 3
SEQUENCE_SEPARATOR = " > "


def _entries(spark: SparkSession, data_dir: str, spec: MiningSpec) -> DataFrame:
    return baskets.basket_entries(EVENT_HISTORY.read(spark, data_dir), spec.basket)


def _basket_sizes(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    spec = PRODUCT_MINING.changed(**mining)
    return baskets.basket_sizes(_entries(spark, data_dir, spec), spec.basket.min_size)


def _itemsets(
    spark: SparkSession, data_dir: str, spec: MiningSpec = PRODUCT_MINING, **mining
) -> DataFrame:
    events = EVENT_HISTORY.read(spark, data_dir)
    return itemsets.mine_itemsets(events, spec.changed(**mining)).itemsets


def _rules(
    spark: SparkSession, data_dir: str, spec: MiningSpec = PRODUCT_MINING, **mining
) -> DataFrame:
    spec = spec.changed(**mining)
    return rules.derive_rules(_itemsets(spark, data_dir, spec), spec.min_confidence)


def session_baskets(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Build one basket per session with at least two distinct purchased product names."""
    spec = PRODUCT_MINING.changed(**mining)
    return baskets.build_baskets(_entries(spark, data_dir, spec), spec.basket.min_size)


def basket_size_distribution(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Count the purchase baskets of each size."""
    return baskets.size_distribution(_basket_sizes(spark, data_dir, **mining))


def basket_size_stats(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Compute the minimum, maximum, mean and median purchase basket size."""
    return baskets.size_statistics(_basket_sizes(spark, data_dir, **mining))


def mine_product_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **mining
) -> DataFrame:
    """Mine association rules for product names bought in one session; export itemsets and rules."""
    spec = PRODUCT_MINING.changed(**mining)
    job_dir = resolve_output_dir(spark, "mine_product_rules", output_dir)
    result = mine_and_export(
        EVENT_HISTORY.read(spark, data_dir), spec, job_dir, "product"
    )
    return rules.rule_report(result.rules)


def mine_category_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **mining
) -> DataFrame:
    """Mine and export association rules for categories bought in one session."""
    job_dir = resolve_output_dir(spark, "mine_category_rules", output_dir)
    events = EVENT_HISTORY.read(spark, data_dir)
    spec = CATEGORY_MINING.changed(**mining)
    return rules.rule_report(mine_and_export(events, spec, job_dir, "category").rules)


def cart_brand_rules(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Mine association rules for brands added to the cart in one session."""
    return rules.rule_report(_rules(spark, data_dir, CART_BRAND_MINING, **mining))


def frequent_product_itemsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **mining
) -> DataFrame:
    """Export product name itemsets with at least 1% support."""
    job_dir = resolve_output_dir(spark, "frequent_product_itemsets", output_dir)
    report = itemsets.itemset_report(_itemsets(spark, data_dir, **mining))
    return write_report(report, f"{job_dir}/product_itemsets")


def category_itemsets(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Return category itemsets with at least 0.5% support among category baskets."""
    return itemsets.itemset_report(
        _itemsets(spark, data_dir, CATEGORY_MINING, **mining)
    )


def all_event_itemsets(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Return frequent product name itemsets from session baskets covering all event types."""
    return itemsets.itemset_report(
        _itemsets(spark, data_dir, ALL_EVENT_MINING, **mining)
    )


def maximal_itemsets(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Return frequent itemsets that have no frequent proper superset."""
    return itemsets.itemset_report(
        itemsets.filter_maximal_itemsets(_itemsets(spark, data_dir, **mining))
    )


def closed_itemsets(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Return frequent itemsets that have no proper superset with the same support.

    All other frequent itemsets can be derived from these.
    """
    return itemsets.itemset_report(
        itemsets.filter_closed_itemsets(_itemsets(spark, data_dir, **mining))
    )


def top_itemsets_by_size(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Return the most frequent itemsets overall and among single items, pairs and triples."""
    return itemsets.top_itemset_lists(_itemsets(spark, data_dir, **mining))


def itemset_size_distribution(
    spark: SparkSession, data_dir: str, **mining
) -> DataFrame:
    """Count the frequent itemsets of each size."""
    return itemsets.count_by_size(_itemsets(spark, data_dir, **mining))


def monthly_itemsets(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Mine frequent itemsets from each month's purchases separately to track changes over time."""
    group_cols = ("year", "month")
    spec = PRODUCT_MINING.changed(**mining)
    support = Support(spec.min_support, MIN_BASKETS_PER_GROUP)
    entries = baskets.basket_entries(
        EVENT_HISTORY.read(spark, data_dir), spec.basket, group_cols
    )
    monthly_baskets = baskets.build_mining_baskets(
        entries, spec.basket.min_size, support, group_cols
    )
    return itemsets.itemset_report(
        mine_frequent_itemsets(
            materialize(to_weighted_rows(monthly_baskets)), support, group_cols
        )
    )


def session_sequences(
    spark: SparkSession, data_dir: str, min_support: float = PRODUCT_MINING.min_support
) -> DataFrame:
    """Mine frequent sequences of product names, ordered by first view within each session."""
    views = first_views(EVENT_LOG.read(spark, data_dir))
    return (
        mine_frequent_sequences(views, Support(min_support, MIN_BASKETS_PER_GROUP))
        .filter(F.size("items") > 1)
        .select(
            F.array_join("items", SEQUENCE_SEPARATOR).alias("sequence_str"),
            F.size("items").alias("sequence_length"),
            "freq",
            (F.col("freq") / F.col("baskets")).alias("support"),
        )
    )


def strong_rules(
    spark: SparkSession, data_dir: str, lift_above: float = rules.STRONG_LIFT, **mining
) -> DataFrame:
    """Rank product rules with lift above 1 and confidence of at least 40%."""
    spec = PRODUCT_MINING.changed(min_confidence=rules.STRONG_CONFIDENCE).changed(
        **mining
    )
    return rules.filter_strong_rules(
        _rules(spark, data_dir, spec), lift_above, spec.min_confidence
    )


def productive_rules(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Return product rules with higher confidence than all of their more general sub-rules."""
    spec = PRODUCT_MINING.changed(**mining)
    return rules.derive_productive_rules(
        _itemsets(spark, data_dir, spec), spec.min_confidence
    )


def rule_significance(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Compute leverage, conviction and the chi-square statistic for each product rule."""
    return rules.significance_report(_rules(spark, data_dir, **mining))


def top_rules_chart(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Return the top product rules by lift and by confidence, labelled for the bar charts."""
    product_rules = materialize(_rules(spark, data_dir, **mining))
    top_rules = union_all(
        rules.top_rules(product_rules, metric, TOP_N).select(
            F.lit(metric).alias("ranked_by"), "*"
        )
        for metric in ("lift", "confidence")
    )
    return top_rules.withColumn("in_chart", F.col("position") <= MAX_RULE_BARS)


def rule_metric_summary(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Summarise confidence, lift and support over all product rules."""
    return rules.summarise_rules(_rules(spark, data_dir, **mining))


def rule_threshold_grid(
    spark: SparkSession,
    data_dir: str,
    supports: Sequence[float] = (0.005, 0.01, 0.02, 0.05),
    confidences: Sequence[float] = (0.2, 0.3, 0.4),
    **mining,
) -> DataFrame:
    """Count itemsets and rules for each combination of support and confidence thresholds."""
    frequent_itemsets = _itemsets(
        spark, data_dir, **mining | {"min_support": min(supports)}
    )
    return rules.threshold_grid(frequent_itemsets, supports, confidences)


def validate_rules_on_new_month(
    spark: SparkSession, data_dir: str, **mining
) -> DataFrame:
    """Evaluate rules mined from historical events on the following month's baskets."""
    spec = PRODUCT_MINING.changed(**mining)
    historical_itemsets = _itemsets(spark, data_dir, spec)
    entries = baskets.basket_entries(EVENT_BATCH.read(spark, data_dir), spec.basket)
    batch_counts = rules.recount_itemsets(
        historical_itemsets, entries, spec.basket.min_size
    )
    return rules.reevaluate_rules(
        historical_itemsets, batch_counts, spec.min_confidence
    )
