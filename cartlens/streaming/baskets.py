"""Streaming jobs that incrementally maintain baskets and pairwise association rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.operators.baskets import (
    BasketSpec,
    Support,
    basket_entries,
    build_filtered_baskets,
    build_baskets,
)
from cartlens.operators.cleaning import is_complete, typed_events
from cartlens.operators.itemsets import PRODUCT_MINING, MiningSpec
from cartlens.operators.rules import derive_rules
from cartlens.sources.batch_tables import AppendTable, UpsertTable
from cartlens.streaming.runner import (
    StreamingTable,
    StreamTarget,
    start_foreach_batch,
    start_upsert_stream,
)
from cartlens.workspace import materialize

# Pairs are counted incrementally only for baskets up to this size.
MAX_NARROW_BASKET_SIZE = 128

_BASKETS_SCHEMA = "user_session string, items array<string>"
_COUNTS_SCHEMA = "items array<string>, wide_session string, freq long"
_RULES_SCHEMA = (
    "antecedent string, consequent string, freq long, support double, confidence double, "
    "lift double"
)


def start_session_baskets_stream(
    raw_events: DataFrame, target: StreamTarget, spec: BasketSpec = BasketSpec()
) -> StreamingTable:
    """Build each session's basket from complete raw events and upsert into ``session_baskets``."""
    entries = basket_entries(typed_events(raw_events.filter(is_complete())), spec)
    baskets = build_baskets(entries, spec.min_size)
    return start_upsert_stream(baskets, ["user_session"], target, "session_baskets")


def _item_pairs(items: Column) -> Column:
    def pair_with_later_items(first: Column, index: Column) -> Column:
        return F.transform(
            F.slice(items, index + 2, F.size(items)), lambda x: F.array(first, x)
        )

    return F.flatten(F.transform(items, pair_with_later_items))


def _basket_count_deltas(
    basket: Column, sign: int, min_size: int, narrow_width: int
) -> Column:
    """Return a basket's itemset count increments, or decrements if ``sign`` is -1.

    The empty itemset tracks the total basket count. A basket larger than ``narrow_width`` emits
    its items keyed by session instead of pairs, deferring pairing until frequent items are known.
    """

    def to_deltas(itemsets: Column, session: Column) -> Column:
        return F.transform(
            itemsets,
            lambda items: F.struct(
                items.alias("items"),
                session.alias("wide_session"),
                F.lit(sign).alias("freq"),
            ),
        )

    null_session = F.lit(None).cast("string")
    singletons = F.transform(basket, lambda item: F.array(item))
    base_deltas = to_deltas(
        F.concat(F.array(F.slice(basket, 1, 0)), singletons), null_session
    )
    pairing_deltas = F.when(
        F.size(basket) <= narrow_width, to_deltas(_item_pairs(basket), null_session)
    ).otherwise(to_deltas(singletons, F.col("user_session")))
    return F.when(
        F.size(basket) >= min_size, F.concat(base_deltas, pairing_deltas)
    ).otherwise(F.array())


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("items", "wide_session").agg(F.sum("freq").alias("freq"))


def _derive_pair_rules(counts: DataFrame, spec: MiningSpec) -> DataFrame:
    counts = materialize(counts)
    is_wide_entry = F.col("wide_session").isNotNull()
    num_baskets, num_wide_entries = counts.agg(
        F.zeroifnull(F.sum(F.when(F.size("items") == 0, F.col("freq")))),
        F.count_if(is_wide_entry),
    ).first()
    is_frequent = Support(spec.min_support).is_met(F.col("freq"), F.lit(num_baskets))
    itemsets = counts.filter(~is_wide_entry).select("items", "freq")
    if num_wide_entries:
        item = F.get("items", 0).alias("item")
        frequent_items = itemsets.filter((F.size("items") == 1) & is_frequent).select(
            item
        )
        wide_entries = counts.filter(is_wide_entry).select(
            F.col("wide_session").alias("user_session"), item
        )
        wide_pairs = build_filtered_baskets(wide_entries, frequent_items, 1).select(
            F.explode(_item_pairs(F.col("items"))), F.lit(1)
        )
        itemsets = (
            itemsets.union(wide_pairs).groupBy("items").agg(F.sum("freq").alias("freq"))
        )
    frequent_itemsets = itemsets.filter(is_frequent).withColumn(
        "baskets", F.lit(num_baskets)
    )
    return derive_rules(frequent_itemsets, spec.min_confidence).withColumn(
        "antecedent", F.col("antecedent_str")
    )


def start_pair_rules_stream(
    events: DataFrame,
    target: StreamTarget,
    spec: MiningSpec = PRODUCT_MINING,
    narrow_width: int = MAX_NARROW_BASKET_SIZE,
) -> StreamingTable:
    """Maintain pairwise association rules in ``pair_rules`` from a stream of prepared events.

    For each changed basket, a micro-batch subtracts its previous contribution from the stored
    counts and adds the new one. Rules are derived from the counts without rereading past events.
    """
    spark = events.sparkSession
    output_dir = target.folder
    baskets = UpsertTable(
        spark,
        f"{output_dir}/baskets",
        StructType.fromDDL(_BASKETS_SCHEMA),
        ["user_session"],
    )
    counts = UpsertTable(
        spark,
        f"{output_dir}/counts",
        StructType.fromDDL(_COUNTS_SCHEMA),
        ["items", "wide_session"],
    )
    rules = AppendTable(
        spark, f"{output_dir}/pair_rules", StructType.fromDDL(_RULES_SCHEMA)
    )
    count_deltas = F.concat(
        _basket_count_deltas(F.col("items"), 1, spec.basket.min_size, narrow_width),
        _basket_count_deltas(F.col("before"), -1, spec.basket.min_size, narrow_width),
    )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        incoming = materialize(build_baskets(entries, 1))
        existing = baskets.read_keys(incoming).withColumnRenamed("items", "before")
        merged_items = F.sort_array(
            F.array_union("items", F.coalesce("before", "items"))
        )
        changed = materialize(
            incoming.join(existing, "user_session", "left")
            .withColumn("items", merged_items)
            .filter(~F.col("items").eqNullSafe(F.col("before")))
        )
        # Write counts first: until they are committed, a retry must still see the old baskets.
        counts.merge(
            batch_id,
            materialize(_sum_counts(changed.select(F.inline(count_deltas)))),
            _sum_counts,
        )
        baskets.upsert(batch_id, changed)
        rules.replace(batch_id, _derive_pair_rules(counts.read(), spec))

    query = start_foreach_batch(
        basket_entries(events, spec.basket), target, process_batch
    )
    return StreamingTable(query, rules.read)
