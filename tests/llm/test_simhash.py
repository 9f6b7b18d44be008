"""Test that SimHash groups match an all-pairs search and Golay keys miss no near-duplicates."""

import random
from itertools import combinations

import numpy as np
import pytest

from cartlens.llm import jobs
from cartlens.llm.components import connected_components
from cartlens.llm.simhash import drop_near_duplicates, link_fingerprints
from cartlens.llm.structures import golay
from cartlens.llm.structures.forest import UnionFind
from cartlens.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.decode(np.arange(2**23)), minlength=4_096)) == {2_048}


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    original = random.Random(seed).getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    keys, fingerprints = golay.fuzzy_keys(
        np.array(flip_masks, np.uint64) ^ np.uint64(original)
    )
    assert len(set(fingerprints[np.isin(keys, keys[fingerprints == original])])) == len(
        flip_masks
    )


def test_random_fingerprints_have_low_key_collision_rate():
    count = 100_000
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(1).integers(0, 2**64, count, np.uint64)
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert len(keys) < 33 * count
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / count**2 < 2**-23


def test_links_dense_cluster_without_emitting_all_pairs(spark, settings):
    settings({"spark.cartlens.fingerprintTileSide": 256})
    cluster_df = spark.range(2**11).toDF("node")
    edges = np.array(link_fingerprints(cluster_df).distinct().collect())
    union_find = UnionFind(2**11)
    union_find.link(*edges.T)
    assert not union_find.roots.any()
    assert len(edges) < 2**11 * 231 / 2 / 10


def test_links_fingerprints_only_up_to_hamming_distance_three(spark):
    distant_fingerprint = 1 << 62 | 1 << 40 | 1 << 30 | 1
    nodes_df = create_literal_df(
        spark, [(0,), (-(2**63) | 1 << 25 | 2,), (distant_fingerprint,)], "node long"
    )
    assert_rows_equal(
        link_fingerprints(nodes_df).distinct(), [(0, -(2**63) | 1 << 25 | 2)]
    )
    assert link_fingerprints(nodes_df, max_distance=2).isEmpty()
    with pytest.raises(ValueError, match="0 to 3"):
        link_fingerprints(nodes_df, max_distance=4)


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(2).sample(range(200), 200)
    edges_df = create_literal_df(
        spark, [*zip(path, path[1:]), (500, 400), (7, 7)], "a long, b long"
    )
    assert_rows_equal(
        connected_components(edges_df),
        [*[(n, 0) for n in path], (400, 400), (500, 400)],
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "a b c d", "x"),
        (5, "a b c d", "x"),
        (None, "A b  c d", "y"),
        (7, "a b c d", "z"),
    ]
    rows += [(5, "other words here", "x"), (None, None, "n"), (None, None, "n")]
    docs_df = create_literal_df(spark, rows, "doc_id long, text string, row string")
    assert_rows_equal(drop_near_duplicates(docs_df), [rows[0], rows[4], rows[5]])
