"""Mine frequent itemsets and association rules from baskets, and write the results and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators import baskets, itemsets, rules
from cartlens.operators.charts import rule_charts, size_bar_chart
from cartlens.operators.itemsets import MiningResult, MiningSpec
from cartlens.operators.profiling import metrics_to_report
from cartlens.sources.formats import write_reports
from cartlens.workspace import materialize, run_actions_concurrently

TOP_N = 20


@dataclass(frozen=True)
class Findings(MiningResult):
    """A mining result with its materialized association rules."""

    rules: DataFrame


@dataclass(frozen=True)
class MiningAnalysis:
    """Item-level and category-level findings, strong rules and the basket size distribution."""

    found: Findings
    of_categories: Findings
    strong_rules: DataFrame
    basket_sizes: DataFrame


def mine_and_export(
    events: DataFrame, spec: MiningSpec, results_dir: str, prefix: str
) -> Findings:
    """Mine the baskets defined by ``spec`` and write five CSV reports named with ``prefix``.

    ``_itemsets`` and ``_rules`` contain the full results. ``_top_itemsets`` and ``_top_rules`` list
    the most frequent itemsets and the highest-lift rules. ``_mining_report`` counts the events of
    the selected type, the baskets, the itemsets and the rules.
    """
    mined = itemsets.mine_itemsets(events, spec)
    rules_df = materialize(rules.derive_rules(mined.itemsets, spec.min_confidence))
    counts = {
        "events": F.lit(mined.events),
        "baskets": F.lit(mined.baskets),
        "itemsets": mined.itemsets.groupBy().count().scalar(),
        "rules": F.col("count"),
    }
    reports = {
        f"{prefix}_itemsets": itemsets.itemset_report(mined.itemsets),
        f"{prefix}_rules": rules.rule_report(rules_df),
        f"{prefix}_top_itemsets": itemsets.top_itemsets(mined.itemsets, TOP_N),
        f"{prefix}_top_rules": rules.top_rules(rules_df, "lift", TOP_N),
        f"{prefix}_mining_report": metrics_to_report(
            rules_df.groupBy().count(), {"counts": counts}
        ),
    }
    write_reports(reports, results_dir)
    return Findings(**vars(mined), rules=rules_df)


def _write_basket_reports(
    events: DataFrame, spec: baskets.BasketSpec, results_dir: str
) -> DataFrame:
    sizes = baskets.basket_sizes(baskets.basket_entries(events, spec), spec.min_size)
    sizes = materialize(sizes.select("basket_size"))
    reports = {
        "basket_sizes": size_bar_chart(baskets.size_distribution(sizes)),
        "basket_size_stats": baskets.size_statistics(sizes),
    }
    return write_reports(reports, results_dir)["basket_sizes"]


def _write_mining_reports(
    findings: Findings, thresholds: rules.StrongRuleThresholds, results_dir: str
) -> None:
    strong_rules = rules.filter_strong_rules(
        findings.rules, thresholds.lift_above, thresholds.min_confidence
    )
    reports = {
        "top_itemsets_by_size": itemsets.top_itemset_lists(findings.itemsets),
        "rule_summary": rules.summarise_rules(findings.rules),
        "strong_rules": strong_rules.select("position", *rules.REPORT_COLUMNS),
    }
    write_reports(reports | rule_charts(findings.itemsets, findings.rules), results_dir)


def _build_counts_report(analysis: MiningAnalysis) -> DataFrame:
    findings = analysis.found
    counts = {
        "events_of_type": F.lit(findings.events),
        "filtered_events": F.lit(findings.entries),
        "baskets": F.lit(findings.baskets),
        "itemsets": findings.itemsets.groupBy().count().scalar(),
        "rules": findings.rules.groupBy().count().scalar(),
        "strong_rules": F.col("count"),
        "category_baskets": F.lit(analysis.of_categories.baskets),
    }
    return metrics_to_report(
        analysis.strong_rules.groupBy().count(), {"counts": counts}
    )


def mine_and_report(
    events: DataFrame,
    spec: MiningSpec,
    category_spec: MiningSpec,
    results_dir: str,
    thresholds: rules.StrongRuleThresholds = rules.StrongRuleThresholds(),
) -> MiningAnalysis:
    """Mine items and categories once each, and write all reports as CSV.

    Writes the ``product_`` and ``category_`` reports of ``mine_and_export``, plus the rule
    charts, ``basket_sizes``, ``basket_size_stats``, ``top_itemsets_by_size``, ``rule_summary``,
    ``strong_rules`` and ``mining_counts``. Strong rules are a subset of the mined rules.
    """
    events = baskets.materialise_basket_events(
        events, [spec.basket, category_spec.basket]
    )

    def mine_items() -> Findings:
        findings = mine_and_export(events, spec, results_dir, "product")
        _write_mining_reports(findings, thresholds, results_dir)
        return findings

    item_findings, category_findings, sizes = run_actions_concurrently(
        events.sparkSession,
        mine_items,
        lambda: mine_and_export(events, category_spec, results_dir, "category"),
        lambda: _write_basket_reports(events, spec.basket, results_dir),
    )
    analysis = MiningAnalysis(
        item_findings,
        category_findings,
        item_findings.rules.filter(thresholds.is_met()),
        sizes,
    )
    write_reports({"mining_counts": _build_counts_report(analysis)}, results_dir)
    return analysis
