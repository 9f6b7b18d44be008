"""Personal recommendations from shopper and product factors (implicit-feedback ALS).

MLlib's ``recommendForAllUsers`` scores every shopper against every product. A score cannot exceed
the product of the two factors' lengths, and popular products have by far the longest factors. So
products are tried in blocks from the longest down, and a shopper leaves as soon as no remaining
product could enter their list. The lists are exact, and most are final after the first block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.operators.joins import broadcast_if_small, skew_aware_lookup, union_all
from cartlens.operators.ordering import number_rows, running_totals
from cartlens.schemas import CART, PURCHASE, VIEW
from cartlens.workspace import materialize, map_concurrently

# How much interest in a product each kind of event shows.
EVENT_WEIGHTS = {VIEW: 1.0, CART: 3.0, PURCHASE: 5.0}

INITIAL_BLOCK_SIZE = 2_048
MAX_BLOCK_SIZE = 131_072

# MLlib numbers shoppers and products with 32 bits.
MAX_NUMBERS = 2**31 - 1

# MLlib keeps a buffer for each pair of blocks, so their number must not outgrow the data.
_INTERACTIONS_PER_BLOCK_PAIR = 10_000
_MIN_BLOCKS = 4
# Scores are single precision; their bound leaves this much room for rounding.
_ROUNDING_MARGIN = 1 + 1e-5
_SCORE_BATCH_SIZE = 4_000_000
# Each group of shoppers gets its own copy of a block, so a full group is as large as any block.
_USERS_PER_GROUP = MAX_BLOCK_SIZE
# The score is negated, so that plain sorting puts the best first and breaks ties by the lowest id.
_CANDIDATES_SCHEMA = "array<struct<cost: float, product_id: string>>"


@dataclass(frozen=True)
class Factors:
    """``user_id, features`` of the shoppers and ``product_id, features`` of the products."""

    shoppers: DataFrame
    products: DataFrame


def build_interactions(events: DataFrame) -> DataFrame:
    """``user_id, product_id, interest, bought``. Interest grows slowly with repeated events."""
    weights = F.map_from_arrays(
        F.lit(list(EVENT_WEIGHTS)), F.lit(list(EVENT_WEIGHTS.values()))
    )
    return (
        events.where(F.col("event_type").isin(*EVENT_WEIGHTS))
        .dropna(subset=["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg(
            F.log1p(F.sum(weights[F.col("event_type")])).alias("interest"),
            F.bool_or(F.col("event_type") == PURCHASE).alias("bought"),
        )
    )


class _ShardedIdIndex:
    """The shoppers or the products, numbered for MLlib.

    One with more interactions than a block should hold takes several numbers, its *shards*, which
    fall into different blocks. Those beyond ``MAX_NUMBERS`` take part in no block at all.
    """

    def __init__(self, interactions: DataFrame, key: str, number: str, block_size: int):
        self.key, self.number = key, number
        sizes = interactions.groupBy(key).agg(F.count("*").alias("uses"))
        sharded = sizes.withColumn("shards", F.ceil(F.col("uses") / block_size))
        placed = running_totals(sharded, [], [key], ["shards"])
        self._members = materialize(
            placed.withColumnRenamed("shards_running", "last").drop("shards_total")
        )

    def numbered(self, interactions: DataFrame) -> DataFrame:
        """Add this side's ``number``, and ``<number>_whole`` if that stands for all of a member."""
        number = F.col("last") - F.pmod(
            F.xxhash64("user_id", "product_id"), F.col("shards")
        )
        rows = skew_aware_lookup(interactions, self._members, self.key, "uses")
        return rows.select(
            *interactions.columns,
            F.when(number <= MAX_NUMBERS, number).alias(self.number),
            self._is_whole().alias(f"{self.number}_whole"),
        )

    def _is_whole(self) -> Column:
        return (F.col("shards") == 1) & (F.col("last") <= MAX_NUMBERS)

    def has_broken_members(self) -> bool:
        return not self._members.where(~self._is_whole()).isEmpty()

    def whole_factors(self, learnt: DataFrame) -> DataFrame:
        members = self._members.where(self._is_whole())
        return members.join(learnt.toDF("last", "features"), "last").select(
            self.key, "features"
        )


def _fold_in(
    ratings: DataFrame,
    key: str,
    others: DataFrame,
    rank: int,
    emphasis: float,
    penalty: float,
) -> DataFrame:
    """The best factor for each ``key``, given the factors of the ``others``: one step of ALS.

    Its equations are sums, which every task adds up for its own share of a key's ratings.
    """

    def products(weight: str) -> Column:
        places = map(sorted, np.ndindex(rank, rank))
        terms = (f"sum({weight} * features[{i}] * features[{j}])" for i, j in places)
        return F.expr(f"array({', '.join(terms)})")

    @F.arrow_udf("array<float>")
    def solve(matrices: pa.Array, sides: pa.Array, counts: pa.Array) -> pa.Array:
        ridges = penalty * counts.to_numpy()[:, None, None] * np.eye(rank)
        left = matrices.flatten().to_numpy().reshape(-1, rank, rank) + ridges
        factors = np.linalg.solve(left, sides.flatten().to_numpy().reshape(-1, rank, 1))
        return pa.array(list(factors[..., 0].astype("float32")))

    confidence = f"{emphasis}D * interest"
    sides = F.array(
        *[F.expr(f"sum((1 + {confidence}) * features[{i}])") for i in range(rank)]
    )
    sums = (
        ratings.join(others, others.columns[0])
        .groupBy(key)
        .agg(
            products(confidence).alias("own"),
            sides.alias("sides"),
            F.count("*").alias("n"),
        )
        .withColumn("of_all", others.agg(products("1D")).scalar())
    )
    matrices = F.zip_with("own", "of_all", lambda own, of_all: own + of_all)
    return materialize(
        sums.select(key, solve(matrices, "sides", "n").alias("features"))
    )


def learn_factors(
    interactions: DataFrame,
    rank: int = 16,
    emphasis: float = 4.0,
    penalty: float = 1.5,
    iterations: int = 8,
    seed: int = DEFAULT_SEED,
    blocks: int | None = None,
) -> Factors:
    """Factorise pinned ``interactions_of`` some events.

    ``emphasis`` is the weight that a unit of interest adds to a pair of shopper and product. A
    best seller or guest user is learnt in shards, and then gets the one factor that best fits all
    its interactions; so does whoever is beyond MLlib's numbers. The seeded start depends on the
    ``blocks`` of each side, which by default grow with the root of the interactions.
    """
    count = interactions.count()
    if not count:
        none = interactions.withColumn("features", F.array().cast("array<float>"))
        return Factors(
            none.select("user_id", "features"), none.select("product_id", "features")
        )

    blocks = blocks or max(
        _MIN_BLOCKS, math.isqrt(count // _INTERACTIONS_PER_BLOCK_PAIR)
    )
    shoppers, products = map_concurrently(
        interactions.sparkSession,
        lambda names: _ShardedIdIndex(interactions, *names, math.ceil(count / blocks)),
        [("user_id", "user"), ("product_id", "item")],
    )
    ratings = shoppers.numbered(products.numbered(interactions))
    model = ALS(
        ratingCol="interest",
        implicitPrefs=True,
        alpha=emphasis,
        regParam=penalty,
        rank=rank,
        maxIter=iterations,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=seed,
    ).fit(ratings.dropna(subset=["user", "item"]))

    def factors_of(
        side: _ShardedIdIndex, own: DataFrame, others: DataFrame
    ) -> DataFrame:
        whole = side.whole_factors(own)
        if not side.has_broken_members():
            return whole
        broken = ratings.where(~F.col(f"{side.number}_whole"))
        return whole.union(_fold_in(broken, side.key, others, rank, emphasis, penalty))

    return Factors(
        factors_of(
            shoppers, model.userFactors, model.itemFactors.toDF("item", "features")
        ),
        factors_of(
            products, model.itemFactors, model.userFactors.toDF("user", "features")
        ),
    )


def with_cold_start_users(factors: Factors, shoppers: DataFrame) -> Factors:
    """Give the average taste to those ``shoppers`` that no factor could be learnt for."""
    places = factors.shoppers.select(F.posexplode("features").alias("place", "x"))
    means = places.groupBy("place").agg(F.avg("x").cast("float").alias("x"))
    average = means.agg(
        F.sort_array(F.collect_list(F.struct("place", "x")))["x"]
    ).scalar()
    everyone = shoppers.select("user_id").dropna().distinct()
    known = everyone.join(factors.shoppers, "user_id", "left")
    return Factors(
        known.withColumn("features", F.coalesce("features", average)), factors.products
    )


def _factor_norm() -> Column:
    squares = F.aggregate(
        "features", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2
    )
    return F.sqrt(squares).alias("length")


def _top_products_in_block(shoppers: pa.Table, block: pa.Table, count: int) -> pa.Array:
    """Each shopper's best products of a block, leaving out those at the ``owned`` offsets."""
    by_id = block.sort_by("product_id")
    names = by_id["product_id"].combine_chunks()
    places = np.argsort(by_id["offset"].to_numpy())
    values = by_id["features"].combine_chunks().flatten().to_numpy()
    products = values.astype("float32").reshape(len(block), -1).T
    step = max(1, _SCORE_BATCH_SIZE // len(block))
    taken = min(count, len(block))

    def best_for(features: pa.Array, owned: pa.Array) -> pa.Array:
        costs = -features.flatten().to_numpy().reshape(len(features), -1) @ products
        costs[
            owned.value_parent_indices().to_numpy(), places[owned.flatten().to_numpy()]
        ] = np.inf
        last = np.partition(costs, taken - 1, axis=1)[:, [taken - 1]]
        better, tied = costs < last, costs == last
        room = taken - better.sum(axis=1, keepdims=True)
        best = (better | tied & (tied.cumsum(axis=1, dtype="int32") <= room)) & (
            costs < np.inf
        )
        choices = pa.StructArray.from_arrays(
            [costs[best], names.take(best.nonzero()[1])], ["cost", "product_id"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, best.sum(axis=1).cumsum()), choices
        )

    pieces = shoppers.to_batches(step)
    return pa.concat_arrays(
        [best_for(piece["features"], piece["owned"]) for piece in pieces]
    )


def _merge_block_candidates(
    shoppers: DataFrame, block: DataFrame, count: int, groups: int
) -> DataFrame:
    """Merge a block into the shoppers' ``best``, in one task for each hashed group of them."""
    schema = (
        shoppers.drop("owned").withColumn("found", F.col("best")).schema.toNullable()
    )
    layout = to_arrow_schema(schema)

    def choose(group: pa.Table, products: pa.Table) -> pa.Table:
        if not len(group):
            return layout.empty_table()
        found = _top_products_in_block(group, products, count)
        return group.append_column("found", found).select(layout.names).cast(layout)

    dealt = shoppers.withColumn(
        "group", F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int")
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    # A block lies in few partitions. Spreading it first shares the copying among the tasks.
    spread = block.select("offset", "product_id", "features").repartition(groups)
    left, right = (
        rows.repartitionById(groups, "group").groupBy("group")
        for rows in (dealt, spread.select("*", everywhere))
    )
    best = F.slice(F.sort_array(F.concat("best", "found")), 1, count)
    return (
        left.cogroup(right)
        .applyInArrow(choose, schema)
        .withColumn("best", best)
        .drop("found")
    )


def recommend_unpurchased(
    factors: Factors,
    interactions: DataFrame,
    count: int,
    first_block: int = INITIAL_BLOCK_SIZE,
) -> DataFrame:
    """``user_id, position, product_id, score``: each shopper's best products not yet bought.

    Equal scores go by the lowest product id.
    """
    longest_first = [F.desc("length"), "product_id"]
    products = materialize(
        number_rows(factors.products.select("*", _factor_norm()), [], longest_first)
    )
    bought = interactions.where("bought").select("user_id", "product_id")
    waiting = factors.shoppers.select(
        "*", _factor_norm(), F.array().cast(_CANDIDATES_SCHEMA).alias("best")
    )
    finished = []
    start = 0
    size = first_block
    total = products.count()
    cores = products.sparkSession.sparkContext.defaultParallelism
    while start < total and (remaining := waiting.count()):
        ahead = products.withColumn("offset", F.col("position") - start - 1)
        block = ahead.where(F.col("offset").between(0, size - 1))
        owned = (
            bought.join(
                broadcast_if_small(block.select("product_id", "offset")), "product_id"
            )
            .groupBy("user_id")
            .agg(F.collect_list("offset").alias("owned"))
        )
        groups = max(min(cores, remaining), math.ceil(remaining / _USERS_PER_GROUP))
        scored = materialize(
            _merge_block_candidates(
                waiting.join(owned, "user_id", "left"), block, count, groups
            )
        )
        next_length = ahead.where(F.col("offset") == size).select("length").scalar()
        could_enter = (
            -F.get("best", count - 1)["cost"]
            <= F.col("length") * next_length * _ROUNDING_MARGIN
        )
        goes_on = F.coalesce(could_enter, F.size("best") < count)
        finished.append(scored.where(~goes_on))
        waiting = scored.where(goes_on)
        start = start + size
        size = min(4 * size, MAX_BLOCK_SIZE)

    listed = union_all([*finished, waiting]).select("user_id", F.posexplode("best"))
    return listed.select(
        "user_id",
        (F.col("pos") + 1).alias("position"),
        "col.product_id",
        (0 - F.col("col.cost").cast("double")).alias("score"),
    )


def popularity_factors(interactions: DataFrame) -> Factors:
    """Factors by which every shopper ranks the products by their number of buyers."""
    same_taste = F.array(F.lit(1).cast("float")).alias("features")
    buyers = F.array(F.count_if("bought").cast("float")).alias("features")
    return Factors(
        interactions.select("user_id").distinct().select("user_id", same_taste),
        interactions.groupBy("product_id").agg(buyers),
    )


def compare_with_best_sellers(
    interactions: DataFrame, later: DataFrame, count: int
) -> DataFrame:
    """``method, shoppers, purchases, hits, recall`` of the learnt factors and of best sellers.

    The purchases to find are those of ``later`` in which a known shopper bought a product for the
    first time. A hit is one that the shopper's ``count`` offers would have held.
    """
    pair = ["user_id", "product_id"]
    wanted = materialize(
        later.where("bought")
        .select(*pair)
        .join(interactions.where("bought"), pair, "left_anti")
        .join(interactions.select("user_id").distinct(), "user_id", "left_semi")
    )

    def outcome(method: str, factors: Factors) -> DataFrame:
        buyers = factors.shoppers.join(
            wanted.select("user_id").distinct(), "user_id", "left_semi"
        )
        offers = recommend_unpurchased(
            Factors(buyers, factors.products), interactions, count
        )
        return wanted.join(offers, pair, "left").agg(
            F.lit(method).alias("method"),
            F.count_distinct("user_id").alias("shoppers"),
            F.count("*").alias("purchases"),
            F.count("position").alias("hits"),
            F.try_divide(F.count("position"), F.count("*")).alias("recall"),
        )

    methods = {"factors": learn_factors, "best_sellers": popularity_factors}
    return union_all(
        map_concurrently(
            interactions.sparkSession,
            lambda method: outcome(method, methods[method](interactions)),
            methods,
        )
    )
