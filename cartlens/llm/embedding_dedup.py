"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. The upper levels of each label's tree
are DataFrames: a *cell* with too many points for one task is partitioned by nearest centre, and
cell pairs are expanded level by level and pruned when their covering radii rule out a link. Each
leaf cell gets a cover tree (see ``structures.cover_tree``), and each remaining cell pair gets one
dual-tree traversal. The traversal returns link counts and a spanning forest, so a large cluster of
near-duplicates is never expanded into all pairs.

Pruning depends on the data. For uniformly distributed high-dimensional directions, no balls are
well separated and the work per label is nearly quadratic, although task size stays bounded.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import lengths_to_offsets, concat_ranges
from cartlens.llm.components import group_linked_nodes
from cartlens.llm.structures.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    normalise_vectors,
    cosine_to_distance,
    find_linked_nodes,
)
from cartlens.llm.structures.forest import UnionFind
from cartlens.llm.workers import ship_package, with_kernel_columns
from cartlens.operators.joins import broadcast_if_small, skew_aware_lookup, union_all
from cartlens.operators.ordering import running_totals
from cartlens.session import FastPathLimit
from cartlens.workspace import materialize

MIN_COSINE = 0.98

# Maximum points per cover tree, and target size of a band of trees. Each task loads two bands.
MAX_CELL_POINTS = FastPathLimit("spark.cartlens.coverTreePoints", 4_096)
BAND_BYTES = FastPathLimit("spark.cartlens.coverTreeBandBytes", 8 * 1024 * 1024)

_MAX_CHILD_CELLS = 256
# Tie-breaker that spreads equidistant points across their nearest centres.
_TIE_BONUS = 1e-9

Traversal = Callable[[CoverTree, CoverTree, bool, float], Iterator[list[np.ndarray]]]


def _get_vector_type(df: DataFrame, column: str) -> str:
    """Return the vector type, keeping float32 to halve shuffle size. Tasks upcast it losslessly."""
    ((_, dtype),) = df.select(column).dtypes
    return dtype if dtype == "array<float>" else "array<double>"


def _hash_vectors(
    vectors: DataFrame, vec_id: str, embedding: str, label: str | None
) -> DataFrame:
    """Return ``vec_id, cell, vector`` and a 128-bit ``digest`` of the last two, null if invalid."""
    group_key = F.col(label) if label else F.lit(0)
    df = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.col(embedding).cast(_get_vector_type(vectors, embedding)).alias("vector"),
        F.when(
            group_key.isNotNull(), F.to_json(F.struct(group_key, F.size(embedding)))
        ).alias("cell"),
    )
    # Spark orders NaN above infinity, so the upper bound rejects it too.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_valid = (
        F.isnotnull("cell")
        & F.forall("vector", lambda component: component.isNotNull())
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    digest = F.struct(*[F.xxhash64(F.lit(seed), "cell", "vector") for seed in (1, 2)])
    return df.withColumn("digest", F.when(is_valid, digest))


def _deduplicate_points(df: DataFrame) -> DataFrame:
    points = (
        df.filter(F.isnotnull("digest"))
        .groupBy("digest", "cell", "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    # Node ids are non-deterministic, so checkpoint to keep them stable.
    return materialize(points.withColumn("node", F.monotonically_increasing_id()))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _normalise_vector_batch(vectors: pa.Array) -> list:
    return [
        [normalise_vectors(vector.values.to_numpy()[None])[0] for vector in vectors]
    ]


def _assign_nearest_centre(points: pa.Table, centres: pa.Table) -> pa.Table:
    nearest, distances = np.empty(0, int), np.empty(0)
    centres = centres.sort_by("slot")
    if len(points):
        unit_vectors = normalise_vectors(_to_matrix(points))
        centre_vectors = _to_matrix(centres)
        same_slot = points["slot"].to_numpy()[:, None] == centres["slot"].to_numpy()
        nearest = (unit_vectors @ centre_vectors.T + _TIE_BONUS * same_slot).argmax(
            axis=1
        )
        distances = np.linalg.norm(unit_vectors - centre_vectors[nearest], axis=1)
    passthrough = {name: points[name] for name in ("node", "copies", "vector")}
    return pa.table(
        {"cell": centres["child"].take(nearest), **passthrough, "distance": distances}
    )


def _split_cells(points: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Split oversized cells; return their points and each child's ``parent, cell, centre, radius``."""
    sample_hash = F.xxhash64("vector", F.lit(level))
    points = points.withColumns(
        {
            "slot": F.pmod(
                sample_hash, F.least(2 * F.col("blocks"), F.lit(_MAX_CHILD_CELLS))
            ),
            "block": F.pmod(F.xxhash64("node"), F.col("blocks")),
        }
    )
    sampled = points.groupBy("cell", "blocks", "slot").agg(
        F.min_by("vector", sample_hash).alias("centre")
    )
    centres = with_kernel_columns(
        sampled, _normalise_vector_batch, "centre array<double>", F.col("centre")
    )
    centres = materialize(centres.withColumn("child", F.concat_ws("/", "cell", "slot")))
    replicated_centres = centres.select(
        F.col("cell").alias("parent"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.col("slot").alias("slot"),
        F.col("centre").alias("vector"),
        "child",
    )
    vector_type = _get_vector_type(points, "vector")
    assigned = materialize(
        points.groupBy("cell", "block")
        .cogroup(replicated_centres.groupBy("parent", "part"))
        .applyInArrow(
            _assign_nearest_centre,
            f"cell string, node long, copies long, vector {vector_type}, distance double",
        )
    )
    radii = assigned.groupBy(F.col("cell").alias("child")).agg(
        F.max("distance").alias("radius")
    )
    balls = centres.join(radii, "child").select("cell", "child", "centre", "radius")
    return assigned.drop("distance"), materialize(
        balls.toDF("parent", "cell", "centre", "radius")
    )


def _refine_cell_pairs(
    pairs: DataFrame, children: DataFrame, balls: DataFrame, reach: float
) -> DataFrame:
    """Expand the cells in ``pairs`` to their ``children`` and prune pairs too far apart to link."""
    for side in ("left", "right"):
        child_lookup = children.select(
            F.col("parent").alias(side), F.col("cell").alias("child")
        )
        bounds = balls.drop("parent").toDF(side, f"{side}_centre", f"{side}_radius")
        pairs = pairs.join(child_lookup, side, "left").withColumn(
            side, F.coalesce("child", side)
        )
        pairs = pairs.drop("child").join(bounds, side)
    squared_diffs = F.zip_with(
        "left_centre", "right_centre", lambda a, b: (a - b) * (a - b)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    may_link = (
        distance - F.col("left_radius") - F.col("right_radius")
        <= reach + DISTANCE_TOLERANCE
    )
    return pairs.filter((F.col("left") <= F.col("right")) & may_link).select(
        "left", "right"
    )


def build_cells_and_pairs(
    points: DataFrame, min_cosine: float
) -> tuple[DataFrame, DataFrame]:
    """Return points partitioned into bounded cells, and candidate cell pairs (``left <= right``)."""
    points = points.select("cell", "node", "copies", "vector")
    block_count = F.ceil(F.count("*") / MAX_CELL_POINTS.of(points)).alias("blocks")
    self_pair_cols = [F.col("cell").alias("left"), F.col("cell").alias("right")]
    sizes = materialize(points.groupBy("cell").agg(block_count))
    unsplit_pairs = sizes.filter(F.col("blocks") == 1).select(*self_pair_cols)
    pairs = sizes.filter(F.col("blocks") > 1).select(*self_pair_cols)
    leaf_points, balls = [], []
    for level in count():
        oversized_cells = sizes.filter(F.col("blocks") > 1)
        if oversized_cells.isEmpty():
            return union_all([*leaf_points, points]), unsplit_pairs.union(pairs)
        with_blocks = skew_aware_lookup(points, oversized_cells, "cell", "blocks")
        leaf_points.append(with_blocks.filter(F.isnull("blocks")).drop("blocks"))
        points, children = _split_cells(
            with_blocks.filter(F.isnotnull("blocks")), level
        )
        balls.append(children)
        pairs = materialize(
            _refine_cell_pairs(
                pairs, children, union_all(balls), cosine_to_distance(min_cosine)
            )
        )
        sizes = materialize(points.groupBy("cell").agg(block_count))


def _build_tree(points: pa.Table) -> pa.Table:
    points = points.sort_by("node")
    tree = CoverTree.build(
        points["node"].to_numpy(), points["copies"].to_numpy(), _to_matrix(points)
    )
    return pa.table({"cell": points["cell"][:1], "tree": [tree.to_bytes()]})


def _build_tiles(pairs: DataFrame, trees: DataFrame) -> DataFrame:
    """Return ``left_band, right_band, cell, partners``: each tile's trees and the pairs to compare.

    Adjacent cells are grouped into bands of bounded size, and all pairs between two bands form one
    tile. Each tree is then shuffled once per candidate band rather than once per candidate cell.
    """
    sizes = trees.select("cell", F.length("tree").alias("bytes"))
    band = F.floor(F.col("bytes_running") / BAND_BYTES.of(trees))
    bands = running_totals(sizes, [], ["cell"], ["bytes"]).select("cell", band)
    for side in ("left", "right"):
        pairs = pairs.join(bands.toDF(side, f"{side}_band"), side)
    partners = F.collect_set(F.when(F.col("cell") == F.col("left"), F.col("right")))
    required_cells = pairs.withColumn("cell", F.explode(F.array("left", "right")))
    tiles = required_cells.groupBy("left_band", "right_band", "cell").agg(
        partners.alias("partners")
    )
    return broadcast_if_small(materialize(tiles))


def _traverse_tree_pairs(
    points: DataFrame, min_cosine: float, visit: Traversal, *output_cols: str
) -> DataFrame:
    """Apply ``visit`` to each candidate tree pair and return the long columns ``output_cols``."""
    if not 0 < min_cosine <= 1:
        raise ValueError(
            f"the least cosine must be above 0 and at most 1, not {min_cosine}"
        )
    ship_package(points.sparkSession)
    cells, pairs = build_cells_and_pairs(points, min_cosine)
    trees = materialize(
        cells.groupBy("cell").applyInArrow(_build_tree, "cell string, tree binary")
    )

    def traverse_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = {
            row["cell"]: (CoverTree.from_bytes(row["tree"]), row["partners"])
            for batch in batches
            for row in batch.to_pylist()
        }
        for cell, (tree, partners) in tile.items():
            for partner in partners:
                for columns in visit(
                    tree, tile[partner][0], cell == partner, min_cosine
                ):
                    yield pa.record_batch(columns, list(output_cols))

    tiles = (
        _build_tiles(pairs, trees)
        .join(trees, "cell")
        .groupBy("left_band", "right_band")
    )
    return tiles.applyInArrow(
        traverse_tile, ", ".join(f"{name} long" for name in output_cols)
    )


def _count_links_and_connect(
    left: CoverTree, right: CoverTree, same: bool, min_cosine: float
) -> Iterator[list[np.ndarray]]:
    """Yield each linked point's id, component root and count of linked rows from other points."""
    trees = (left, right)
    offsets = (0, 0 if same else len(left.names))
    point_ids = left.names if same else np.concatenate([left.names, right.names])
    forest = UnionFind(len(point_ids))
    # Use difference arrays so that updating a tree node's whole range takes only two writes.
    link_deltas, chain_deltas = np.zeros((2, len(point_ids) + 1), np.int64)
    prefix_sums = [lengths_to_offsets(tree.weights) for tree in trees]
    weights = [
        sums[tree.ends] - sums[tree.starts] for tree, sums in zip(trees, prefix_sums)
    ]
    for nodes in find_linked_nodes(left, right, min_cosine):
        starts = [trees[side].starts[nodes[side]] + offsets[side] for side in (0, 1)]
        forest.link(*starts)
        for side in (0,) if same else (0, 1):
            ends = trees[side].ends[nodes[side]] + offsets[side]
            np.add.at(link_deltas, starts[side], weights[1 - side][nodes[1 - side]])
            np.subtract.at(link_deltas, ends, weights[1 - side][nodes[1 - side]])
            np.add.at(chain_deltas, starts[side] + 1, 1)
            np.subtract.at(chain_deltas, ends, 1)
    chained_indices = np.flatnonzero(chain_deltas.cumsum())
    forest.link(chained_indices, chained_indices - 1)
    link_counts = link_deltas.cumsum()[:-1] - (left.weights if same else 0)
    yield [
        column[link_counts > 0]
        for column in (point_ids, point_ids[forest.roots], link_counts)
    ]


def _list_pairs(
    left: CoverTree, right: CoverTree, same: bool, min_cosine: float
) -> Iterator[list[np.ndarray]]:
    for left_nodes, right_nodes in find_linked_nodes(left, right, min_cosine):
        src = concat_ranges(left.starts[left_nodes], left.sizes[left_nodes])
        right_nodes = np.repeat(right_nodes, left.sizes[left_nodes])
        src = left.names[np.repeat(src, right.sizes[right_nodes])]
        dst = right.names[
            concat_ranges(right.starts[right_nodes], right.sizes[right_nodes])
        ]
        yield [src[src < dst], dst[src < dst]] if same else [src, dst]


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row; other columns are ignored.

    Two rows are linked if they have the same non-null ``label`` (unless ``label`` is None), the
    same dimension and a cosine similarity of at least ``min_cosine`` (inclusive, in double
    precision). Null, empty and zero vectors, and those with null or non-finite elements, never link.

    ``n_links`` is the number of other directly linked rows, including exact duplicates.
    ``component_id`` is the smallest id in the connected component, and rows with that id are
    ``kept``. Rows with a null id can link, but never supply a component id and are never kept.
    Empty input returns an empty result.
    """
    hashed = _hash_vectors(vectors, vec_id, embedding, label)
    points = _deduplicate_points(hashed)
    edges = materialize(
        _traverse_tree_pairs(
            points, min_cosine, _count_links_and_connect, "node", "other", "partners"
        )
    )
    components = group_linked_nodes(
        points.drop("cell", "vector"), edges.select("node", "other")
    )
    link_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    lookup = materialize(components.join(link_counts, "node", "left"))
    component_id = F.coalesce("leader", "vec_id")
    return skew_aware_lookup(
        hashed.select("vec_id", "digest"), lookup, "digest", "copies"
    ).select(
        "vec_id",
        (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def similar_pairs(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return ``low_id, high_id`` for each ``near_duplicate_vectors`` link between distinct vectors.

    Identical vectors are deduplicated to their smallest id. Every near-duplicate pair is listed,
    so use this to inspect links; deduplication needs only the connected components.
    """
    points = _deduplicate_points(_hash_vectors(vectors, vec_id, embedding, label))
    pairs = _traverse_tree_pairs(points, min_cosine, _list_pairs, "one", "other")
    for side in ("one", "other"):
        pairs = pairs.join(
            points.select("node", "first").toDF(side, f"{side}_id"), side
        )
    ids = F.array_sort(F.array("one_id", "other_id"))
    return pairs.select(ids[0].alias("low_id"), ids[1].alias("high_id"))
