"""Frequent itemset mining and reporting.

An itemset table has the columns ``items`` (sorted), ``freq`` (number of baskets containing all
the items) and ``baskets`` (total baskets mined). Every subset of an itemset is also included.
"""

from dataclasses import dataclass, replace

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import min_count_for_share
from cartlens.operators.baskets import (
    BasketSpec,
    Support,
    basket_entries,
    build_mining_baskets,
    filter_basket_events,
)
from cartlens.operators.chains import mine_frequent_itemsets
from cartlens.operators.joins import union_all
from cartlens.operators.ordering import top_rows
from cartlens.operators.sampling import weighted_count, to_weighted_rows
from cartlens.schemas import CART
from cartlens.session import FP_TREE_ITEMS_LIMIT
from cartlens.workspace import materialize

ITEM_SEPARATOR = " | "

# Top-N itemset lists as (name, itemset size or None for any size, row limit).
TOP_ITEMSET_LISTS = (
    ("all", None, 20),
    ("singles", 1, 15),
    ("pairs", 2, 15),
    ("triples", 3, 10),
)

_BASKET_FIELDS = {
    "item": "item",
    "event_type": "event_type",
    "min_basket_size": "min_size",
}
MINING_SETTINGS = (*_BASKET_FIELDS, "min_support", "min_confidence")


@dataclass(frozen=True)
class MiningSpec:
    """Mining configuration: basket definition, minimum support and minimum confidence."""

    basket: BasketSpec = BasketSpec()
    min_support: float = 0.01
    min_confidence: float = 0.3

    def changed(self, **overrides) -> "MiningSpec":
        """Return a copy with the given ``MINING_SETTINGS`` overridden."""
        basket_keys = overrides.keys() & _BASKET_FIELDS
        basket_overrides = {
            _BASKET_FIELDS[name]: overrides.pop(name) for name in basket_keys
        }
        return replace(
            self, basket=replace(self.basket, **basket_overrides), **overrides
        )

    def on_events_of(self, other: "MiningSpec") -> "MiningSpec":
        """Return a copy that uses the event filter and minimum basket size of ``other``."""
        required_cols = (other.basket.item, *other.basket.also_required)
        basket = replace(
            other.basket, item=self.basket.item, also_required=required_cols
        )
        return replace(self, basket=basket)


PRODUCT_MINING = MiningSpec()
# There are few categories, so lower thresholds still give a short list. Products and categories
# are mined from the same purchases: those with a product name.
CATEGORY_MINING = MiningSpec(
    BasketSpec("category", also_required=("product_name",)), 0.005, 0.2
)
CART_BRAND_MINING = MiningSpec(BasketSpec("brand", CART))
ALL_EVENT_MINING = MiningSpec(BasketSpec(event_type=None))


@dataclass(frozen=True)
class MiningResult:
    """A materialized itemset table and its input counts.

    ``events`` counts events of the selected type; ``entries`` counts those with a session and item.
    """

    itemsets: DataFrame
    baskets: int
    events: int
    entries: int


def mine_itemsets(events: DataFrame, spec: MiningSpec = PRODUCT_MINING) -> MiningResult:
    """Find all frequent itemsets, of any size.

    Parallel FP-growth needs the fewest passes, but a single task may hold an FP-tree with a node
    for every basket entry. Above ``spark.cartlens.treeLimitItems`` entries, itemsets are
    mined by aggregating over the distinct baskets instead.
    """
    support = Support(spec.min_support)
    entries_df = basket_entries(events, spec.basket)
    item_counts_df = (
        filter_basket_events(events, spec.basket)
        .groupBy(spec.basket.item)
        .agg(
            F.count("*").alias("_events"),
            F.count_if(spec.basket.is_entry()).alias("_entries"),
        )
    )
    sum_exprs = [F.zeroifnull(F.sum(name)) for name in ("_events", "_entries")]
    n_items, n_events, n_entries = item_counts_df.agg(F.count("*"), *sum_exprs).first()
    baskets_df = build_mining_baskets(
        entries_df, spec.basket.min_size, support, vocabulary=n_items
    )
    if n_entries > FP_TREE_ITEMS_LIMIT.of(events):
        weighted_df = materialize(to_weighted_rows(baskets_df))
        n_baskets = weighted_df.agg(weighted_count()).first()[0]
        return MiningResult(
            mine_frequent_itemsets(weighted_df, support), n_baskets, n_events, n_entries
        )

    baskets_df = materialize(baskets_df)
    n_baskets = baskets_df.count()
    # MLlib computes ceil(minSupport * n_baskets) in floating point, so 7% of 100 baskets becomes 8.
    # Subtracting 0.5 from the exact count guarantees that it rounds up to the intended value.
    adjusted_support = (
        (min_count_for_share(spec.min_support, n_baskets) - 0.5) / n_baskets
        if n_baskets
        else 1.0
    )
    frequent_df = (
        FPGrowth(itemsCol="items", minSupport=adjusted_support)
        .fit(baskets_df)
        .freqItemsets
    )
    itemsets = frequent_df.select(
        F.sort_array("items").alias("items"),
        "freq",
        F.lit(n_baskets).cast("long").alias("baskets"),
    )
    return MiningResult(materialize(itemsets), n_baskets, n_events, n_entries)


def itemset_report(itemsets: DataFrame) -> DataFrame:
    """Return any grouping columns followed by ``items_str, freq, support, itemset_size``."""
    group_cols = [
        name for name in itemsets.columns if name not in ("items", "freq", "baskets")
    ]
    return itemsets.select(
        *group_cols,
        F.array_join("items", ITEM_SEPARATOR).alias("items_str"),
        "freq",
        (F.col("freq") / F.col("baskets")).alias("support"),
        F.size("items").alias("itemset_size"),
    )


def top_itemsets(itemsets: DataFrame, limit: int, size: int | None = None) -> DataFrame:
    """Report the most frequent itemsets with their ``position``, optionally filtered by size."""
    report_df = itemset_report(
        itemsets if size is None else itemsets.filter(F.size("items") == size)
    )
    top_df = top_rows(report_df, [F.desc("freq"), "items_str"], limit)
    return top_df.select("position", *report_df.columns)


def top_itemset_lists(itemsets: DataFrame) -> DataFrame:
    """Return the most frequent itemsets overall and among single items, pairs and triples."""
    return union_all(
        top_itemsets(itemsets, limit, size).select(F.lit(name).alias("list_name"), "*")
        for name, size, limit in TOP_ITEMSET_LISTS
    )


def count_by_size(itemsets: DataFrame) -> DataFrame:
    """Count the itemsets of each size."""
    grouped = itemsets.groupBy(F.size("items").alias("itemset_size"))
    return grouped.agg(F.count("*").alias("itemsets"))


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Return every split of each itemset into one ``consequent`` and a non-empty ``antecedent``."""
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )


def filter_maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep itemsets with no frequent superset. Checking supersets one item larger is sufficient."""
    subsets_df = leave_one_out(itemsets).select(F.col("antecedent").alias("items"))
    return itemsets.join(subsets_df, "items", "left_anti")


def filter_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep itemsets with no equally frequent superset. Their counts determine all other counts."""
    subsets_df = leave_one_out(itemsets).select(
        F.col("antecedent").alias("items"), "freq"
    )
    return itemsets.join(subsets_df, ["items", "freq"], "left_anti")
