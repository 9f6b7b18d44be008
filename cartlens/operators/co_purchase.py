"""Find each item's exact top-k partners by co-occurrence, for baskets of any size.

A guest session can contain most of the catalog, so enumerating all pairs in every basket is
infeasible. Baskets are split at a size threshold that keeps both cases cheap:

* In a *narrow* basket, each item has fewer partners than the threshold. All pairs are counted,
  and those that occur once and cannot share a wide basket are pruned immediately.
* *Wide* baskets are rare. Each item has an array of the wide baskets that contain it, and
  co-occurrences are counted by intersecting those arrays.

The remaining pairs co-occur only in wide baskets. Consider the narrowest basket that such a pair
shares; all their other shared baskets are wider. Items in that basket that belong to the same
wider baskets form an equivalence class of partners, and only the first few in each class, its
*leaders*, can reach the top k. The widest basket generates no candidates, the second widest has one
class, and so on. A basket's items are compared with its leaders by matrix multiplication in
fixed-size blocks, and each block emits only the top candidates per item.

Pruning is lossless: any omitted pair is outranked by enough candidates to fill the top k.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import ratio_sort_key
from cartlens.operators.baskets import basket_sizes, build_baskets
from cartlens.operators.joins import (
    broadcast_if_small,
    skew_aware_lookup,
    join_group_aggregates,
)
from cartlens.operators.ordering import top_per_group, top_rows
from cartlens.workspace import materialize

MIN_BASKET_SIZE = 2
# A single co-occurrence is treated as noise. The wide-basket logic requires at least two.
MIN_CO_OCCURRENCES = 2
MAX_NARROW_BASKET_SIZE = 128
TILE_SIDE = 2_048

# The size threshold doubles until the wide basket count is at most this multiple of it.
_WIDE_PER_WIDTH = 8
_MAX_DOUBLINGS = 64


def _choose_basket_split(sizes: DataFrame, narrow_width: int) -> tuple[int, int, int]:
    """Return the total basket count, the size threshold and the number of baskets above it."""
    size_bucket = F.ceil(F.log2("basket_size"))
    bucket_counts = {
        2**power: count for power, count in sizes.groupBy(size_bucket).count().collect()
    }
    threshold = narrow_width
    while True:
        wide_count = sum(
            count for size, count in bucket_counts.items() if size > threshold
        )
        if wide_count <= _WIDE_PER_WIDTH * threshold:
            return sum(bucket_counts.values()), threshold, wide_count
        threshold *= 2


def _narrow_basket_pairs(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Generate pairs of ``items`` per narrow basket, flagging those that ``may_share`` a wide one.

    An item's signature is a bitmask of its wide basket IDs, modulo 64.
    """
    signature_expr = "aggregate(wide, 0L, (bits, basket) -> bits | shiftleft(1L, basket)) as signature"
    with_signatures = skew_aware_lookup(
        entries, items.selectExpr("item", "baskets", signature_expr), "item", "baskets"
    )
    members = F.sort_array(F.collect_list(F.struct("item", "signature"))).alias(
        "members"
    )
    return (
        with_signatures.filter(F.isnotnull("baskets"))
        .groupBy("user_session")
        .agg(members)
        .select("members", F.posexplode("members").alias("index", "low"))
        .withColumn(
            "high", F.explode(F.slice("members", F.col("index") + 2, F.size("members")))
        )
        .selectExpr(
            "low.item as low",
            "high.item as high",
            "1 as narrow",
            "low.signature & high.signature != 0 as may_share",
        )
    )


def _top_candidates_per_block(
    memberships: DataFrame, leaders: DataFrame, tie_breakers: Sequence[str], top_k: int
) -> DataFrame:
    """Return candidate ``item, leader`` pairs from each block.

    A pair is pruned if ``top_k`` leaders that sort earlier by ``tie_breakers`` share at least as
    many baskets with the item.
    """

    def select_candidates(
        block_key: tuple, items: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        def build_membership_matrix(table: pa.Table) -> np.ndarray:
            wider = table["wider"].combine_chunks()
            matrix = np.zeros((len(table), block_key[0].as_py()), "float32")
            matrix[
                wider.value_parent_indices().to_numpy(), wider.flatten().to_numpy()
            ] = 1
            return matrix

        candidates = candidates.sort_by([(name, "ascending") for name in tie_breakers])
        shared_counts = (
            build_membership_matrix(items) @ build_membership_matrix(candidates).T
        ).astype("int32")
        # Each pass selects (marks -1) the leaders whose count exceeds all earlier unselected ones.
        for _ in range(top_k):
            shared_counts[
                np.diff(np.maximum.accumulate(shared_counts.clip(0), axis=1), prepend=0)
                > 0
            ] = -1
        item_idx, leader_idx = np.nonzero(shared_counts < 0)
        return pa.table(
            {
                "item": items["item"].take(item_idx),
                "leader": candidates["item"].take(leader_idx),
            }
        )

    group_keys = ("basket", "row", "column")
    blocks = memberships.groupBy(*group_keys).cogroup(leaders.groupBy(*group_keys))
    return blocks.applyInArrow(select_candidates, "item string, leader string")


def _wide_basket_candidates(
    items: DataFrame, wide_baskets: DataFrame, tie_breakers: Sequence[str], top_k: int
) -> DataFrame:
    memberships = (
        items.select("*", F.posexplode("wide").alias("index", "basket"))
        .filter(F.col("index") > 0)
        .select(
            "item",
            "baskets",
            "basket",
            F.slice("wide", 1, F.col("index")).alias("wider"),
        )
    )
    # Keep top_k + 1 because an item may be among its own top leaders.
    leaders = materialize(
        top_per_group(memberships, ["basket", "wider"], tie_breakers, top_k + 1)
    )
    grid_shapes = (
        leaders.groupBy("basket")
        .agg(F.ceil(F.count("*") / TILE_SIDE).alias("columns"))
        .join(wide_baskets, "basket")
        .select(
            "basket", "columns", F.ceil(F.col("basket_size") / TILE_SIDE).alias("rows")
        )
    )
    grid_shapes = broadcast_if_small(materialize(grid_shapes))

    def assign_blocks(
        members: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return members.join(grid_shapes, "basket").select(
            # Both sides derive from memberships; re-alias to avoid ambiguous column references.
            *[F.col(name).alias(name) for name in memberships.columns],
            F.pmod(F.xxhash64("item"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    block_inputs = assign_blocks(memberships, "row", "column"), assign_blocks(
        leaders, "column", "row"
    )
    return (
        _top_candidates_per_block(*block_inputs, tie_breakers, top_k + 1)
        .filter(F.col("item") != F.col("leader"))
        .select(
            F.least("item", "leader").alias("low"),
            F.greatest("item", "leader").alias("high"),
            F.lit(0).alias("narrow"),
            F.lit(True).alias("may_share"),
        )
    )


def _partner_candidates(
    entries: DataFrame, tie_breakers: Sequence[str], top_k: int, narrow_width: int
) -> DataFrame:
    """Return pairs in both directions with exact counts, including each item's ``top_k`` partners.

    ``tie_breakers`` orders partners with equal co-occurrence counts and may reference their
    ``baskets`` and ``item`` columns.
    """
    sizes = materialize(basket_sizes(entries, MIN_BASKET_SIZE))
    basket_count, threshold, wide_count = _choose_basket_split(sizes, narrow_width)
    widest_first = [F.desc("basket_size"), "user_session"]
    ranked = top_rows(
        sizes.filter(F.col("basket_size") > threshold), widest_first, wide_count
    )
    wide_baskets = broadcast_if_small(
        materialize(ranked.withColumnRenamed("position", "basket"))
    )
    narrow_entries = entries.join(wide_baskets, "user_session", "left_anti")
    narrow_baskets = materialize(build_baskets(narrow_entries, MIN_BASKET_SIZE))
    wide_items = (
        entries.join(wide_baskets, "user_session").select("item", "basket").distinct()
    )
    narrow_items = narrow_baskets.select(
        "user_session", F.explode("items").alias("item")
    )
    items = materialize(
        wide_items.unionByName(narrow_items, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.sort_array(F.collect_list("basket")).alias("wide"),
        )
        .filter(F.col("baskets") >= MIN_CO_OCCURRENCES)
    )

    candidates = _narrow_basket_pairs(narrow_items, items)
    if wide_count >= MIN_CO_OCCURRENCES:
        candidates = candidates.unionByName(
            _wide_basket_candidates(items, wide_baskets, tie_breakers, top_k)
        )
    lookup = broadcast_if_small(items)
    shared_wide_count = F.size(F.array_intersect("low_wide", "high_wide"))
    pairs = (
        candidates.groupBy("low", "high")
        .agg(F.sum("narrow").alias("narrow"), F.bool_or("may_share").alias("may_share"))
        .filter((F.col("narrow") >= MIN_CO_OCCURRENCES) | F.col("may_share"))
        .join(lookup.toDF("low", "low_baskets", "low_wide"), "low")
        .join(lookup.toDF("high", "high_baskets", "high_wide"), "high")
        .withColumn("together", F.col("narrow") + shared_wide_count)
        .filter(F.col("together") >= MIN_CO_OCCURRENCES)
    )
    directed_pairs = [
        F.struct(
            F.col(source).alias("item"),
            F.col(target).alias("partner"),
            F.col(f"{source}_baskets").alias("item_baskets"),
            F.col(f"{target}_baskets").alias("partner_baskets"),
        )
        for source, target in (("low", "high"), ("high", "low"))
    ]
    return pairs.select(
        F.inline(F.array(*directed_pairs)),
        "together",
        F.lit(basket_count).alias("baskets"),
    )


def top_partners(
    entries: DataFrame, count: int, narrow_width: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return each item's top ``count`` partners by co-occurrence count.

    The output columns are ``item, position, partner, together, confidence, lift``.
    ``narrow_width`` affects performance only, not the result.
    """
    candidates = _partner_candidates(entries, ["item"], count, narrow_width)
    confidence = F.col("together") / F.col("item_baskets")
    return top_per_group(
        candidates, ["item"], [F.desc("together"), "partner"], count
    ).select(
        "item",
        "position",
        "partner",
        "together",
        confidence.alias("confidence"),
        (
            F.col("together").cast("double")
            * F.col("baskets")
            / (F.col("item_baskets").cast("double") * F.col("partner_baskets"))
        ).alias("lift"),
    )


def nearest_neighbours(
    entries: DataFrame, narrow_width: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return ``item, partner`` by highest Jaccard similarity, breaking ties by lowest partner."""
    union_size = F.col("item_baskets") + F.col("partner_baskets") - F.col("together")
    candidates = _partner_candidates(
        entries, ["baskets", "item"], 1, narrow_width
    ).withColumn("closeness", ratio_sort_key(F.col("together"), union_size))
    nearest = top_per_group(candidates, ["item"], [F.desc("closeness"), "partner"], 1)
    return nearest.select("item", "partner")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``item, group_id, group_size`` for the components of the ``nearest_neighbours`` graph.

    Similarity is symmetric and ties are broken consistently, so every path ends in a pair of
    mutual nearest neighbours. Each pass doubles the distance followed (pointer jumping).
    """
    edges = materialize(edges)
    is_mutual = F.col("onward") == F.col("item")
    ancestor = F.when(is_mutual, F.least("item", "partner")).otherwise(F.col("onward"))
    pointers = materialize(
        edges.join(edges.toDF("partner", "onward"), "partner").select(
            "item", ancestor.alias("reached"), is_mutual.alias("settled")
        )
    )
    for _ in range(_MAX_DOUBLINGS):
        unresolved = pointers.filter(~F.col("settled")).select(
            "item", F.col("reached").alias("via")
        )
        if unresolved.isEmpty():
            break
        updated = unresolved.join(
            pointers.withColumnRenamed("item", "via"), "via"
        ).drop("via")
        pointers = materialize(pointers.filter("settled").unionByName(updated))
    else:
        raise ValueError("the links run in a circle of more than two items")

    components = pointers.groupBy("reached").agg(
        F.min("item").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_group_aggregates(pointers, materialize(components), ["reached"]).select(
        "item", "group_id", "group_size"
    )
