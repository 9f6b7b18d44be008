"""Test that cover trees find the same pairs as an all-pairs search, with fewer comparisons."""

import random

import numpy as np
import pytest

from cartlens.llm import jobs
from cartlens.llm.embedding_dedup import build_cells_and_pairs, similar_pairs
from cartlens.llm.structures.cover_tree import CoverTree
from cartlens.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def _tree(vectors):
    return CoverTree.build(
        np.arange(len(vectors)), np.ones(len(vectors), int), np.array(vectors)
    )


def test_prunes_distant_cell_pairs(spark, settings):
    settings({"spark.cartlens.coverTreePoints": 200})
    circle_df = spark.range(2_000).selectExpr(
        "'all' as cell",
        "id as node",
        "1L as copies",
        "array(cos(id), sin(id)) as vector",
    )
    points_df, pairs_df = build_cells_and_pairs(circle_df, 0.9999)
    cell_sizes = [size for _, size in points_df.groupBy("cell").count().collect()]
    assert sum(cell_sizes) == 2_000 and max(cell_sizes) <= 200
    assert pairs_df.count() < 4 * len(cell_sizes)


def test_similar_pairs_include_threshold_boundary_and_extreme_norms(spark):
    vectors = [
        [1.0, 0, 0, 0],
        [49.0, 9, 3, 3],
        [49.0, -9, -3, -3.001],
        [0, 1e300, 0, 0],
    ]
    vectors += [[0, 1e-300, 0, 0], [1.0, 0, 0, 0]]
    pairs_df = similar_pairs(
        create_literal_df(spark, enumerate(vectors), VECTORS_SCHEMA), label=None
    )
    assert_rows_equal(pairs_df, [(0, 1), (3, 4)])


def test_tree_serialization_is_lossless_and_smaller_for_float32():
    float64_vectors = np.random.default_rng(1).normal(size=(200, 64))
    float32_vectors = float64_vectors.astype(np.float32)
    extreme_vectors = float64_vectors.astype(np.float32)
    extreme_vectors[0, :2] = 3e38, 1e-44
    serialized_sizes = []
    for vectors in (float64_vectors, float32_vectors, extreme_vectors):
        tree = CoverTree.build(np.arange(200) << 33, np.ones(200, int), vectors)
        restored = CoverTree.from_bytes(tree.to_bytes())
        for name, values in vars(restored).items():
            np.testing.assert_array_equal(values, getattr(tree, name), strict=True)
        serialized_sizes.append(len(tree.to_bytes()))
    assert serialized_sizes[1] < 0.6 * serialized_sizes[0]


def test_float32_vectors_are_compared_in_float64(spark, settings):
    settings({"spark.cartlens.coverTreePoints": 2})
    below_threshold = [
        49.0,
        -9,
        -3,
        float(np.nextafter(np.float32(-3), np.float32(-4))),
    ]
    vectors = enumerate([[1.0, 0, 0, 0], [49.0, 9, 3, 3], below_threshold])
    df = create_literal_df(spark, vectors, "vec_id long, embedding array<float>")
    assert_rows_equal(similar_pairs(df, label=None), [(0, 1)])
