"""Build session baskets, the input to all pattern mining.

Events are first converted to *entries*, rows of ``user_session, item``. A basket is the set of
distinct items in a session.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import ratio_at_least
from cartlens.operators.cleaning import is_complete
from cartlens.operators.joins import broadcast_if_small, join_group_aggregates
from cartlens.schemas import PURCHASE
from cartlens.session import SMALL_VOCABULARY_LIMIT
from cartlens.workspace import materialize


@dataclass(frozen=True)
class BasketSpec:
    """Configuration for building baskets from events.

    Attributes:
        item: the column that identifies an item.
        event_type: the event type to include, or None for all events.
        min_size: the minimum number of distinct items; smaller baskets are dropped.
        also_required: additional columns that must be non-null.
    """

    item: str = "product_name"
    event_type: str | None = PURCHASE
    min_size: int = 2
    also_required: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that must be non-null for an event to be included."""
        return "user_session", self.item, *self.also_required

    def is_entry(self) -> Column:
        """Return a predicate that is true when all required columns are non-null."""
        return is_complete(self.required)


@dataclass(frozen=True)
class Support:
    """Minimum support, as a ``share`` and a ``count`` of baskets. A pattern must meet both."""

    share: float
    count: int = 1

    def __post_init__(self):
        if not 0 < self.share <= 1:
            raise ValueError(f"support must be above 0 and at most 1, not {self.share}")

    def is_met(self, freq: Column, basket_count: Column) -> Column:
        return (freq >= self.count) & ratio_at_least(freq, basket_count, self.share)


def filter_basket_events(events: DataFrame, spec: BasketSpec) -> DataFrame:
    """Filter events to the spec's event type, if it has one."""
    if spec.event_type is None:
        return events
    return events.filter(F.col("event_type") == spec.event_type)


def materialise_basket_events(
    events: DataFrame, specs: Sequence[BasketSpec]
) -> DataFrame:
    """Materialize the rows and columns needed by any of ``specs`` for reuse across passes.

    If a spec includes all event types, return the input unchanged to avoid copying every row.
    """
    event_types = {spec.event_type for spec in specs}
    if None in event_types:
        return events
    required_columns = {
        name.lower() for spec in specs for name in ("event_type", *spec.required)
    }
    columns = [name for name in events.columns if name.lower() in required_columns]
    return materialize(
        events.filter(F.col("event_type").isin(*event_types)).select(*columns)
    )


def basket_entries(
    events: DataFrame, spec: BasketSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ``user_session, item`` row for each event that matches ``spec``.

    With ``by`` columns, a session has one basket per combination of their non-null values.
    """
    valid_events = filter_basket_events(events, spec).filter(
        is_complete(by) & spec.is_entry()
    )
    return valid_events.select(*by, "user_session", F.col(spec.item).alias("item"))


def build_baskets(entries: DataFrame, min_size: int) -> DataFrame:
    """Return ``user_session, items, basket_size`` with sorted items. Supports streaming input.

    Partial aggregation deduplicates items within each task, so a session's shuffle size depends
    on its distinct items rather than its event count.
    """
    return (
        entries.groupBy("user_session")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("basket_size", F.size("items"))
        .filter(F.col("basket_size") >= min_size)
    )


def basket_sizes(
    entries: DataFrame, min_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``user_session, basket_size`` without collecting items into arrays."""
    return (
        entries.groupBy(*by, "user_session")
        .agg(F.count_distinct("item").cast("int").alias("basket_size"))
        .filter(F.col("basket_size") >= min_size)
    )


def size_distribution(sizes: DataFrame) -> DataFrame:
    """Count baskets by size."""
    return sizes.groupBy("basket_size").agg(F.count("*").alias("baskets"))


def size_statistics(sizes: DataFrame) -> DataFrame:
    """Return one row with the basket count and the min, max, mean and approximate median size."""
    return sizes.agg(
        F.count("*").alias("baskets"),
        F.min("basket_size").alias("min_size"),
        F.max("basket_size").alias("max_size"),
        F.avg("basket_size").alias("mean_size"),
        F.percentile_approx("basket_size", 0.5, 50_000).alias("median_size"),
    )


def _has_min_size(min_size: int) -> Column:
    """Return an aggregate predicate on basket size, avoiding a second shuffle for sizes up to 2."""
    if min_size > 2:
        return F.count_distinct("item") >= min_size
    return F.min("item") < F.max("item") if min_size == 2 else F.lit(True)


def build_filtered_baskets(
    entries: DataFrame,
    allowed_items: DataFrame,
    min_size: int,
    by: Sequence[str] = (),
    collect: str = "item",
) -> DataFrame:
    """Build baskets of at least ``min_size`` items, collecting only those in ``allowed_items``.

    Array length is bounded by ``allowed_items`` regardless of basket size. Arrays may be empty.
    """
    item_flags = materialize(
        allowed_items.select(*by, "item", F.lit(True).alias("_wanted"))
    )
    items = F.sort_array(F.collect_set(F.when(F.col("_wanted"), F.col(collect))))
    return (
        entries.join(broadcast_if_small(item_flags), [*by, "item"], "left")
        .groupBy(*by, "user_session")
        .agg(items.alias("items"), _has_min_size(min_size).alias("_counts"))
        .filter("_counts")
        .drop("_counts")
    )


def build_mining_baskets(
    entries: DataFrame,
    min_size: int,
    support: Support,
    by: Sequence[str] = (),
    collect: str = "item",
    vocabulary: int | None = None,
) -> DataFrame:
    """Return one row per basket, with a bounded ``items`` array that includes its frequent items.

    A small vocabulary already bounds the arrays, so they are built in a single shuffle.
    Otherwise, only items with enough entries to be frequent are collected; there are at most
    (entries per basket / support) of them. ``collect`` is the column to collect for each item.
    ``vocabulary`` is the distinct item count, if the caller has already computed it.
    """
    if vocabulary is None:
        vocabulary = entries.select("item").distinct().count()
    sessions = entries.groupBy(*by, "user_session")
    if vocabulary <= SMALL_VOCABULARY_LIMIT.of(entries):
        baskets = sessions.agg(F.sort_array(F.collect_set(collect)).alias("items"))
        return baskets.filter(F.size("items") >= min_size).drop("user_session")

    eligible_sessions = sessions.agg(_has_min_size(min_size).alias("_counts")).filter(
        "_counts"
    )
    totals = materialize(
        eligible_sessions.groupBy(*by).agg(F.count("*").alias("baskets"))
    )
    item_counts = join_group_aggregates(
        entries.groupBy(*by, "item").count(), totals, by
    )
    is_candidate = (F.col("baskets") > 0) & support.is_met(
        F.col("count"), F.col("baskets")
    )
    baskets = build_filtered_baskets(
        entries, item_counts.filter(is_candidate), min_size, by, collect
    )
    return baskets.drop("user_session")
