"""Score buyers relative to each other on recency, frequency and spend (RFM).

Each metric's distinct values are ranked with distributed running totals and joined back to the
buyers. This avoids sorting all buyers in one task and shuffling on heavily skewed values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.parsing import parse_price, utc_date
from cartlens.operators.cleaning import is_complete, events_with_timestamp
from cartlens.operators.joins import skew_aware_lookup
from cartlens.operators.ordering import running_totals
from cartlens.operators.sampling import to_weighted_rows
from cartlens.schemas import PURCHASE
from cartlens.workspace import materialize, map_concurrently

SCORE_LEVELS = 5

# Maps each score to its source column in ``compute_buyer_totals``. Higher values score higher.
_SCORE_SOURCE_COLUMNS = {
    "recency_score": "last_date",
    "frequency_score": "orders",
    "spend_score": "spend",
}
_AMOUNT_DECIMAL_TYPE = "decimal(38,18)"


def compute_buyer_totals(raw: DataFrame) -> DataFrame:
    """Aggregate purchases with a valid time and price into ``user_id, last_date, orders, spend``.

    Duplicates and purchases without a user or session are dropped. Each session is one order.
    ``spend`` holds a ``rounded`` sum and an ``exact`` sum to 18 decimal places, so that
    0.10 + 0.20 ties with 0.30. Amounts over 20 digits fall back to a floating-point sum.
    """
    price = parse_price(F.col("price"))
    is_purchase = (F.col("event_type") == PURCHASE) & is_complete(
        ["user_id", "user_session"]
    )
    purchases = events_with_timestamp(
        raw.filter(is_purchase & price.isNotNull()).distinct()
    )
    exact_sum = F.when(F.count("amount") == F.count("*"), F.try_sum("amount"))
    rounded_sum = F.coalesce(exact_sum.cast("double"), F.sum(price))
    return (
        purchases.withColumn("amount", F.col("price").try_cast(_AMOUNT_DECIMAL_TYPE))
        .groupBy("user_id")
        .agg(
            utc_date(F.max("at")).alias("last_date"),
            F.count_distinct("user_session").alias("orders"),
            F.struct(rounded_sum.alias("rounded"), exact_sum.alias("exact")).alias(
                "spend"
            ),
        )
    )


def _score_lookup(buyers: DataFrame, score_name: str, levels: int) -> DataFrame:
    """Map each distinct value of the source metric to its score and buyer count (``copies``)."""
    metric = _SCORE_SOURCE_COLUMNS[score_name]
    ranked = running_totals(
        to_weighted_rows(buyers.select(metric)), [], [metric], ["copies"]
    )
    count_below = F.col("copies_running") - F.col("copies")
    level = 1 + F.call_function("div", levels * count_below, F.col("copies_total"))
    return materialize(
        ranked.select(metric, "copies", level.cast("int").alias(score_name))
    )


def score_buyers(raw: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Score each buyer's ``recency_days``, ``orders`` and ``spend`` from 1 to ``levels``.

    A score is ``1 + floor(levels * fraction of buyers ranked strictly lower)``, so ties get the
    same score. Recency is relative to the UTC date of the latest purchase across all buyers.
    """
    if levels < 1:
        raise ValueError(f"a score has at least one level, not {levels}")
    scored = buyers = materialize(compute_buyer_totals(raw))
    lookups = map_concurrently(
        raw.sparkSession,
        lambda name: _score_lookup(buyers, name, levels),
        _SCORE_SOURCE_COLUMNS,
    )
    for metric, lookup in zip(_SCORE_SOURCE_COLUMNS.values(), lookups):
        scored = skew_aware_lookup(scored, lookup, metric, "copies").drop("copies")
    latest_date = buyers.agg(F.max("last_date")).scalar()
    return scored.select(
        "user_id",
        F.date_diff(latest_date, "last_date").alias("recency_days"),
        "orders",
        F.col("spend.rounded").alias("spend"),
        *_SCORE_SOURCE_COLUMNS,
    )
