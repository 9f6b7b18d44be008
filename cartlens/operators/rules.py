"""Derive, rank and apply association rules.

A rule table keeps the counts behind each metric (``freq``, ``antecedent_freq``,
``consequent_freq``, ``baskets``), so thresholds and rankings use exact fractions.
A rule's consequent is always a single item.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import (
    COUNT_DIGITS,
    ratio_above,
    ratio_at_least,
    ratio_sort_key,
    to_wide_decimal,
)
from cartlens.operators.baskets import build_filtered_baskets
from cartlens.operators.itemsets import leave_one_out
from cartlens.operators.joins import broadcast_if_small, join_group_aggregates
from cartlens.operators.ordering import number_rows, top_rows
from cartlens.operators.sampling import to_weighted_rows
from cartlens.workspace import materialize

# Rule formatting for exports and chart labels.
ANTECEDENT_SEPARATOR = " + "
RULE_ARROW = "  →  "
PLAIN_ARROW = " > "
REPORT_COLUMNS = ("antecedent_str", "consequent_str", "support", "confidence", "lift")

# A rule is considered actionable if its lift is above 1 and its confidence is at least 40%.
STRONG_LIFT = 1.0
STRONG_CONFIDENCE = 0.4


def _lift_fraction() -> tuple[Column, Column]:
    return (
        to_wide_decimal(F.col("freq")) * F.col("baskets"),
        to_wide_decimal(F.col("antecedent_freq")) * F.col("consequent_freq"),
    )


def _all_rules(itemsets: DataFrame) -> DataFrame:
    antecedents = itemsets.select(
        F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("consequent"), F.col("freq").alias("consequent_freq")
    )
    observed, expected = _lift_fraction()
    return (
        leave_one_out(itemsets)
        .join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .withColumns(
            {
                "antecedent_str": F.array_join("antecedent", ANTECEDENT_SEPARATOR),
                "consequent_str": F.col("consequent"),
                "support": F.try_divide("freq", "baskets"),
                "confidence": F.try_divide("freq", "antecedent_freq"),
                "lift": F.try_divide(observed.cast("double"), expected.cast("double")),
            }
        )
    )


def _is_confident(min_confidence: float) -> Column:
    return ratio_at_least(F.col("freq"), F.col("antecedent_freq"), min_confidence)


@dataclass(frozen=True)
class StrongRuleThresholds:
    """Lower bounds on lift (exclusive) and confidence (inclusive) for a strong rule."""

    lift_above: float = STRONG_LIFT
    min_confidence: float = STRONG_CONFIDENCE

    def is_met(self) -> Column:
        return ratio_above(*_lift_fraction(), self.lift_above) & _is_confident(
            self.min_confidence
        )


def derive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive the association rules that meet ``min_confidence`` from frequent itemsets."""
    return _all_rules(itemsets).filter(_is_confident(min_confidence))


def rule_report(rules: DataFrame) -> DataFrame:
    """Select each rule's antecedent and consequent strings, support, confidence and lift."""
    return rules.select(*REPORT_COLUMNS)


def _ranking(rules: DataFrame, metric: str) -> tuple[DataFrame, list[Column | str]]:
    freq = F.col("freq")
    sort_keys = {
        "confidence": ratio_sort_key(freq, F.col("antecedent_freq")),
        # The basket count is the same for every rule, so the lift sort key can omit it.
        "lift": ratio_sort_key(freq, _lift_fraction()[1], 2 * COUNT_DIGITS),
    }
    keyed = rules.select(*REPORT_COLUMNS, sort_keys[metric].alias("_measure"))
    return keyed, [F.desc("_measure"), "antecedent_str", "consequent_str"]


def rule_label(arrow: str = RULE_ARROW) -> Column:
    """Format a rule as its antecedent and consequent separated by ``arrow``."""
    return F.concat("antecedent_str", F.lit(arrow), "consequent_str")


def top_rules(rules: DataFrame, metric: str, limit: int) -> DataFrame:
    """Return the top rules by 'lift' or 'confidence', with ``position`` and ``rule_label``."""
    ranked = top_rows(*_ranking(rules, metric), limit)
    return ranked.select("position", *REPORT_COLUMNS, rule_label().alias("rule_label"))


def ranked_labels(rules: DataFrame, metric: str, limit: int | None = None) -> DataFrame:
    """Return ``position, label`` and 'lift' or 'confidence' for all rules, or the top ``limit``.

    Labels are formatted as ``a + b > c``. Ties are broken by label in ascending order.
    """
    keyed, (metric_desc, *_) = _ranking(rules, metric)
    keyed = keyed.withColumn("label", rule_label(PLAIN_ARROW))
    order = [metric_desc, "label"]
    ranked = (
        number_rows(keyed, [], order)
        if limit is None
        else top_rows(keyed, order, limit)
    )
    return ranked.select(F.col("position").cast("int"), "label", metric)


def filter_strong_rules(
    rules: DataFrame,
    lift_above: float = STRONG_LIFT,
    min_confidence: float = STRONG_CONFIDENCE,
) -> DataFrame:
    """Return the rules that meet both thresholds, ranked by descending lift in ``position``."""
    keyed, order = _ranking(
        rules.filter(StrongRuleThresholds(lift_above, min_confidence).is_met()), "lift"
    )
    return number_rows(keyed, [], order).select(
        *REPORT_COLUMNS, F.col("position").cast("int")
    )


def derive_productive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return report rows for rules with higher confidence than all of their sub-rules.

    A sub-rule uses a proper subset of the antecedent. ``improvement`` is the gain over the best one
    (Bayardo et al. 1999). For an empty antecedent, confidence is the consequent's support.
    """
    rules = materialize(_all_rules(itemsets))
    sub_rules = rules.select(
        "antecedent", "consequent", "freq", "antecedent_freq"
    ).toDF("part", "consequent", "hits", "cases")
    subset_masks = F.sequence(F.lit(0), F.pow(2, F.size("antecedent")).cast("long") - 2)
    antecedent_subset = F.filter(
        "antecedent", lambda _, index: F.bit_get("choice", index) == 1
    )
    sub_rule_freq = F.coalesce("hits", "consequent_freq")
    subset_freq = F.coalesce("cases", "baskets")
    improves_confidence = to_wide_decimal(
        F.col("freq")
    ) * subset_freq > to_wide_decimal(sub_rule_freq) * F.col("antecedent_freq")
    return (
        rules.filter(_is_confident(min_confidence))
        .withColumn("choice", F.explode(subset_masks))
        .withColumn("part", antecedent_subset)
        .join(sub_rules, ["part", "consequent"], "left")
        .groupBy("antecedent", *REPORT_COLUMNS)
        .agg(
            F.every(improves_confidence).alias("leads"),
            F.max(sub_rule_freq / subset_freq).alias("rival"),
        )
        .filter("leads")
        .select(
            *REPORT_COLUMNS, (F.col("confidence") - F.col("rival")).alias("improvement")
        )
    )


def significance_report(rules: DataFrame) -> DataFrame:
    """Return each rule's report row with three metrics of deviation from independence.

    ``leverage`` is observed minus expected support. ``conviction`` is the ratio of expected to
    observed rule failures, and is null if the rule never fails. ``chi_square`` tests the 2x2
    contingency table of antecedent and consequent, and is null if either is in every basket.
    """
    basket_count, antecedent_freq, consequent_freq = (
        F.col(name).cast("double")
        for name in ("baskets", "antecedent_freq", "consequent_freq")
    )
    observed, expected = _lift_fraction()
    deviation = (observed - expected).cast("double")
    expected_failures = (
        antecedent_freq * (basket_count - consequent_freq) / basket_count
    )
    marginal_product = (
        antecedent_freq
        * consequent_freq
        * (basket_count - antecedent_freq)
        * (basket_count - consequent_freq)
    )
    return rules.select(
        *REPORT_COLUMNS,
        (deviation / basket_count**2).alias("leverage"),
        F.try_divide(expected_failures, antecedent_freq - F.col("freq")).alias(
            "conviction"
        ),
        F.try_divide(basket_count * deviation**2, marginal_product).alias("chi_square"),
    )


def summarise_rules(rules: DataFrame) -> DataFrame:
    """Return one row with the rule count and summary statistics for each metric."""
    return rules.agg(
        F.count("*").alias("rule_count"),
        *[
            agg_func(metric).alias(f"{prefix}_{stat_name}")
            for metric, prefix in (
                ("confidence", "conf"),
                ("lift", "lift"),
                ("support", "supp"),
            )
            for stat_name, agg_func in (("min", F.min), ("max", F.max), ("avg", F.avg))
        ],
    ).drop("supp_avg")


def threshold_grid(
    itemsets: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Count itemsets and rules per threshold pair, given itemsets mined at the lowest support."""
    meets_support = [
        ratio_at_least(F.col("freq"), F.col("baskets"), threshold)
        for threshold in supports
    ]
    meets_confidence = [_is_confident(threshold) for threshold in confidences]
    rule_flags = derive_rules(itemsets, min(confidences)).select(
        F.array(*meets_support).alias("frequent"),
        F.array(*meets_confidence).alias("confident"),
        ratio_above(*_lift_fraction(), 1).alias("positive"),
    )
    all_flags = itemsets.select(F.array(*meets_support).alias("frequent")).unionByName(
        rule_flags, allowMissingColumns=True
    )

    def aggregate_cell(support_idx: int, confidence_idx: int) -> Column:
        is_frequent = F.col("frequent")[support_idx]
        is_rule = is_frequent & F.col("confident")[confidence_idx]
        return F.struct(
            F.lit(float(supports[support_idx])).alias("min_support"),
            F.lit(float(confidences[confidence_idx])).alias("min_confidence"),
            F.count_if(is_frequent & F.col("confident").isNull()).alias(
                "itemset_count"
            ),
            F.count_if(is_rule).alias("rule_count"),
            F.count_if(is_rule & F.col("positive")).alias("positive_rules"),
        )

    cells = starmap(
        aggregate_cell, product(range(len(supports)), range(len(confidences)))
    )
    return all_flags.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def _frequent_items(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter(F.size("items") == 1).select(F.get("items", 0).alias("item"))


def _join_contained_patterns(
    baskets: DataFrame, patterns: DataFrame, items_col: str
) -> DataFrame:
    """Join each basket, as ``basket``, to the patterns whose ``items_col`` is a subset of it.

    A pattern's first item is the join key, so only baskets containing that item are checked.
    """
    keyed_patterns = materialize(
        patterns.withColumn("_filed_under", F.get(items_col, 0))
    )
    return (
        baskets.withColumnRenamed("items", "basket")
        .withColumn("_filed_under", F.explode("basket"))
        .join(broadcast_if_small(keyed_patterns), "_filed_under")
        .filter(F.size(F.array_except(items_col, "basket")) == 0)
    )


def suggest_items(
    session_items: DataFrame, itemsets: DataFrame, min_confidence: float
) -> DataFrame:
    """Recommend items for each session as ``user_session, item, rule_count, confidence``.

    A rule applies if the session contains its entire antecedent but not its consequent.
    """
    rules = derive_rules(itemsets, min_confidence).select(
        "antecedent", "consequent", "confidence"
    )
    return (
        _join_contained_patterns(
            build_filtered_baskets(session_items, _frequent_items(itemsets), 1),
            rules,
            "antecedent",
        )
        .filter(~F.array_contains("basket", F.col("consequent")))
        .groupBy("user_session", F.col("consequent").alias("item"))
        .agg(F.count("*").alias("rule_count"), F.max("confidence").alias("confidence"))
    )


def suggestion_outcomes(suggestions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count the sessions each item was ``suggested`` to and how many of them ``bought`` it.

    ``hit_rate`` is ``bought / suggested``, for comparison with the rules' ``mean_confidence``.
    """
    purchased_items = purchases.distinct().withColumn("taken", F.lit(True))
    return (
        suggestions.join(purchased_items, ["user_session", "item"], "left")
        .groupBy("item")
        .agg(
            F.count("*").alias("suggested"),
            F.count("taken").alias("bought"),
            (F.count("taken") / F.count("*")).alias("hit_rate"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


def recount_itemsets(
    itemsets: DataFrame, session_items: DataFrame, min_size: int
) -> DataFrame:
    """Recount itemsets over baskets built from ``session_items``, keeping zero counts."""
    baskets = materialize(
        to_weighted_rows(
            build_filtered_baskets(
                session_items, _frequent_items(itemsets), min_size
            ).select("items")
        )
    )
    total = baskets.agg(F.zeroifnull(F.sum("copies")).alias("baskets"))
    counts = (
        _join_contained_patterns(baskets, itemsets.select("items"), "items")
        .select("items", "copies")
        .unionByName(itemsets.select("items", F.lit(0).alias("copies")))
        .groupBy("items")
        .agg(F.sum("copies").alias("freq"))
    )
    return materialize(join_group_aggregates(counts, total, []))


def reevaluate_rules(
    itemsets: DataFrame, recounted: DataFrame, min_confidence: float
) -> DataFrame:
    """Return each rule of ``itemsets`` with its new count, confidence and lift in ``recounted``."""
    metrics = ("freq", "confidence", "lift")
    recounted_rules = _all_rules(recounted).select(
        "antecedent",
        "consequent",
        *[F.col(name).alias(f"new_{name}") for name in metrics],
    )
    return (
        derive_rules(itemsets, min_confidence)
        .join(recounted_rules, ["antecedent", "consequent"])
        .select(*REPORT_COLUMNS, *[f"new_{name}" for name in metrics])
    )
