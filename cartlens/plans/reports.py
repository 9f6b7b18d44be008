"""Jobs that write a full set of reports in one run and return their summary metrics."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.operators.cleaning import VIEW_FRACTION
from cartlens.operators.itemsets import CART_BRAND_MINING, CATEGORY_MINING
from cartlens.operators.rules import StrongRuleThresholds
from cartlens.sources.tables import EVENT_HISTORY, EVENT_LOG
from cartlens.stages.headlines import summarize_mining, summarize_published_results
from cartlens.stages.mining import mine_and_report
from cartlens.stages.workflow import Settings, Workflow
from cartlens.workspace import resolve_output_dir


def publish_full_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view_fraction: float = VIEW_FRACTION,
    seed: int = DEFAULT_SEED,
    **mining,
) -> DataFrame:
    """Prepare the raw log once, publish all reports and return their summary metrics.

    Overwrites the reports in ``results``: the prepared table's schema, preview and profile, metrics
    for both models, basket and rule reports, and all chart tables. The returned
    ``section, label, value`` rows are read back from there, so they match the published output.
    """
    input_path, fmt = EVENT_LOG.locate(spark, data_dir)
    settings = Settings(fmt, view_fraction=view_fraction, seed=seed).with_mining(
        **mining
    )
    output_path = resolve_output_dir(spark, "publish_full_report", output_dir)
    workflow = Workflow(spark, input_path, output_path, settings)
    workflow.run()
    return summarize_published_results(spark, workflow.results_dir)


def mining_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strong_lift: float = StrongRuleThresholds.lift_above,
    strong_confidence: float = StrongRuleThresholds.min_confidence,
    category_support: float = CATEGORY_MINING.min_support,
    category_confidence: float = CATEGORY_MINING.min_confidence,
    **mining,
) -> DataFrame:
    """Mine itemsets once (cart brands by default) and write all basket, itemset and rule reports.

    All reports use the ``mining`` settings, and categories are mined from the same events.
    Returns the size distributions, top itemsets and rules as ``section, position, label, value``.
    """
    output_path = resolve_output_dir(spark, "mining_report", output_dir)
    spec = CART_BRAND_MINING.changed(**mining)
    category_spec = CATEGORY_MINING.on_events_of(spec).changed(
        min_support=category_support, min_confidence=category_confidence
    )
    events = EVENT_HISTORY.read(spark, data_dir)
    thresholds = StrongRuleThresholds(strong_lift, strong_confidence)
    return summarize_mining(
        mine_and_report(events, spec, category_spec, output_path, thresholds)
    )
