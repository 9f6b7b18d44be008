"""Pattern mining for cases one FP-growth run cannot handle: sequences, many groups or large data.

A ``chain`` is a pattern prefix: items at strictly increasing positions in a basket. Ordering by
time gives sequences; ordering by item gives itemsets. Each pass extends only the frequent prefixes
by one item (prefix projection, Pei et al. 2001). Every pass is an aggregation, so the data never
has to fit in a single task's memory.

``rest`` is the basket suffix after a prefix. An item that is infrequent after a prefix is also
infrequent after any extension of it, so suffixes are pruned to frequent items before they are
materialized. This keeps suffixes short even for very wide baskets. Items are encoded as 64-bit
hashes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.baskets import Support, build_mining_baskets
from cartlens.operators.joins import skew_aware_lookup, union_all, join_group_aggregates
from cartlens.operators.sampling import to_weighted_rows
from cartlens.workspace import materialize

_PAIRS_PER_TASK = 5_000_000


class _ItemEncoding:
    """A reversible hash encoding that is collision-free for the items in the given baskets."""

    def __init__(self, baskets: DataFrame, items: Column):
        self._items = materialize(
            baskets.select(F.explode(items).alias("item")).distinct()
        )
        self._seed = 0
        while (
            not self._items.groupBy(self.of("item"))
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            self._seed += 1

    def of(self, item: Column | str) -> Column:
        return F.xxhash64(F.lit(self._seed), item)

    def named(self, patterns: DataFrame) -> DataFrame:
        """Decode each pattern's ``chain`` into an ``items`` column."""
        exploded = patterns.select("*", F.posexplode("chain").alias("index", "code"))
        return (
            exploded.join(self._items.withColumn("code", self.of("item")), "code")
            .groupBy(*patterns.columns)
            .agg(
                F.sort_array(F.collect_list(F.struct("index", "item")))["item"].alias(
                    "items"
                )
            )
        )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix with each item in ``rest``, keeping the suffix after that item.

    The optional ``tied`` column lists the items that share a position with another item.
    """
    exploded = prefixes.select("*", F.posexplode("rest").alias("index", "step"))
    suffix = F.slice("rest", F.col("index") + 2, F.size("rest"))
    if "tied" in prefixes.columns:
        position = F.get(
            "tied.at", F.array_position("tied.code", F.col("step")).cast("int") - 1
        )
        exploded = exploded.withColumn("place", F.explode(F.array(position)))
        tied_codes = F.filter("tied", lambda other: other["at"] == F.col("place"))[
            "code"
        ]
        suffix = F.when(F.isnull("place"), suffix).otherwise(
            F.array_except(suffix, tied_codes)
        )
    return exploded.withColumns(
        {"chain": F.concat("chain", F.array("step")), "rest": suffix}
    )


def _initial_prefixes(
    weighted_baskets: DataFrame, empty_prefixes: DataFrame
) -> DataFrame:
    """Build single-item prefixes, partitioned to balance the number of pairs per task.

    Spark sizes partitions by bytes, but a basket's cost is quadratic in its length. When needed,
    long baskets are salted so that their extensions are split across several tasks.
    """
    tasks_per_basket = F.size("rest") ** 2 / 2 / _PAIRS_PER_TASK
    num_tasks = math.ceil(weighted_baskets.agg(F.sum(tasks_per_basket)).first()[0] or 0)
    if num_tasks <= 2 * weighted_baskets.rdd.getNumPartitions():
        return _extend_prefixes(empty_prefixes)

    salted = (
        empty_prefixes.withColumn("salts", F.floor(tasks_per_basket) + 1)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .repartition(num_tasks, "rest", "salt")
    )
    return _extend_prefixes(materialize(salted)).filter(
        F.pmod("index", "salts") == F.col("salt")
    )


def _mine_frequent_patterns(
    weighted_baskets: DataFrame,
    encoding: _ItemEncoding,
    support: Support,
    by: Sequence[str],
) -> DataFrame:
    totals = materialize(
        weighted_baskets.groupBy(*by).agg(F.sum("copies").alias("baskets"))
    )
    prefixes = join_group_aggregates(weighted_baskets, totals, by).withColumn(
        "chain", F.slice("rest", 1, 0)
    )
    prefix_key = F.struct(*by, "chain").alias("family")
    state_columns = prefixes.drop("copies").columns
    levels = []
    while True:
        frequent = materialize(
            prefixes.withColumn("next", F.explode("rest"))
            .groupBy(*by, "baskets", "chain", "next")
            .agg(F.sum("copies").alias("freq"))
            .filter(support.is_met(F.col("freq"), F.col("baskets")))
        )
        levels.append(frequent.withColumn("chain", F.concat("chain", F.array("next"))))
        extension_aggs = F.collect_list("next").alias("followers"), F.max("freq").alias(
            "freq"
        )
        extensions = materialize(
            frequent.groupBy(prefix_key)
            .agg(*extension_aggs)
            .filter(F.size("followers") > 1)
        )
        if extensions.isEmpty():
            return materialize(
                encoding.named(union_all(levels)).select(
                    *by, "items", "freq", "baskets"
                )
            )
        # The first pass prunes very few items, so the baskets are not worth materializing again.
        if len(levels) == 1:
            prefixes = _initial_prefixes(weighted_baskets, prefixes)
            continue
        with_extensions = skew_aware_lookup(
            prefixes.select("*", prefix_key), extensions, "family", "freq"
        )
        # Use explode to prune the suffix once; the filter would re-evaluate a plain column.
        pruned = with_extensions.filter(F.isnotnull("followers")).withColumn(
            "rest", F.explode(F.array(F.array_intersect("rest", "followers")))
        )
        grouped = pruned.filter(F.size("rest") > 1).groupBy(*state_columns)
        prefixes = _extend_prefixes(
            materialize(grouped.agg(F.sum("copies").alias("copies")))
        )


def mine_frequent_itemsets(
    weighted_baskets: DataFrame, support: Support, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``items, freq, baskets`` for each frequent itemset.

    Expects the output of ``build_mining_baskets`` as materialized weighted rows. Each group has
    its own basket count and support threshold, but all groups are mined in the same passes.
    """
    encoding = _ItemEncoding(weighted_baskets, F.col("items"))
    suffix = F.transform("items", lambda item: encoding.of(item)).alias("rest")
    return _mine_frequent_patterns(
        weighted_baskets.select(*by, suffix, "copies"), encoding, support, by
    )


def mine_frequent_sequences(
    entries: DataFrame, support: Support, min_size: int = 2
) -> DataFrame:
    """Return ``items, freq, baskets`` for frequent in-session item sequences of any length.

    ``entries`` has one ``user_session, item, at`` row for each item in a session.
    """

    def to_ranked_step(entry: Column) -> Column:
        rank = F.array_position("times", entry["at"])
        return F.struct(entry["item"].alias("item"), rank.alias("at"))

    def is_tied(step: Column) -> Column:
        return F.get("steps", step["at"].cast("int"))["at"] == step["at"]

    def encode_step(step: Column) -> Column:
        return F.struct(encoding.of(step["item"]).alias("code"), step["at"].alias("at"))

    timestamped_entries = entries.withColumn("seen", F.struct("at", "item"))
    baskets = build_mining_baskets(
        timestamped_entries, min_size, support, collect="seen"
    )
    # Replace timestamps with ranks so sessions with the same sequence share one weighted row.
    with_times = baskets.withColumn("times", F.explode(F.array("items.at")))
    weighted_baskets = materialize(
        to_weighted_rows(
            with_times.select(F.transform("items", to_ranked_step).alias("steps"))
        )
    )
    encoding = _ItemEncoding(weighted_baskets, F.col("steps.item"))
    suffix = F.transform("steps", encode_step)["code"].alias("rest")
    tied_steps = F.transform(F.filter("steps", is_tied), encode_step).alias("tied")
    return _mine_frequent_patterns(
        weighted_baskets.select(suffix, tied_steps, "copies"), encoding, support, ()
    )
