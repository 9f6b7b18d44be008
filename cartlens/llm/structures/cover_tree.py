"""Cover trees over unit vectors, with a dual-tree traversal to find all similar pairs.

Distances are Euclidean, so a cosine similarity of ``c`` corresponds to distance ``sqrt(2 - 2c)``.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import cycle, pairwise

import numpy as np

from cartlens.llm.arrays import lengths_to_offsets

# Rounding margin on distance bounds, so borderline pairs are decided only by their own cosine.
DISTANCE_TOLERANCE = 1e-6

_DIAMETER = 2.0
# Nodes with at most this many points have one leaf child per point.
_SMALL_NODE_POINTS = 32
_ROW_BATCH_SIZE = 128
_COSINE_TOLERANCE = 1e-12


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by an exact power of two to keep its squares in range."""
    vectors = np.asarray(vectors, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise finite, non-zero vectors to unit length."""
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast 64-bit values to 32 bits unless that would change any of them."""
    downcast = values.astype(f"{values.dtype.kind}4")
    return downcast if np.array_equal(downcast, values) else values


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre within ``radius``, with centres more than ``radius`` apart."""
    centres = np.full(len(points), -1)
    while (unassigned := np.flatnonzero(centres < 0)).size:
        coverage = (
            points[unassigned[:_ROW_BATCH_SIZE]] @ points[unassigned].T
            >= 1 - radius**2 / 2
        )
        uncovered = np.ones(len(unassigned), bool)
        for i, covered in enumerate(coverage):
            if uncovered[i]:
                covered[i] = True
                centres[unassigned[covered & uncovered]] = unassigned[i]
                uncovered &= ~covered
    return centres


@dataclass(frozen=True)
class CoverTree:
    """Nested epsilon-nets over weighted, named points, with the radius halving at each level.

    The points are stored in tree order. Node ``i`` covers points ``starts[i]:ends[i]`` within
    ``radii[i]`` of the first one, its centre, which is also the centre of its first child. Its
    children are the nodes ``children[i]:children[i + 1]``, and node 0 is the root.
    """

    names: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, names: np.ndarray, weights: np.ndarray, vectors: np.ndarray
    ) -> "CoverTree":
        """Build a tree from one or more finite, non-zero vectors."""
        points = normalise_vectors(vectors)
        order = np.arange(len(vectors))
        nodes = [(0, len(order), _DIAMETER)]
        radii = []
        children = [1]
        for start, end, scale in nodes:
            radius = 0.0
            if end - start > 1 or not radii:
                members = points[order[start:end]]
                radius = np.linalg.norm(members - members[0], axis=1).max()
                centres = np.arange(len(members))
                if len(members) > _SMALL_NODE_POINTS and radius > DISTANCE_TOLERANCE:
                    # Skip levels at which the node would be its own only child.
                    scale = min(scale, 2 ** math.ceil(math.log2(radius))) / 2
                    centres = _build_epsilon_net(members, scale)
                order[start:end] = order[start:end][np.argsort(centres, kind="stable")]
                bounds = start + lengths_to_offsets(
                    np.unique(centres, return_counts=True)[1]
                )
                nodes.extend(
                    (low, high, scale) for low, high in pairwise(bounds.tolist())
                )
            radii.append(radius)
            children.append(len(nodes))
        starts, ends, _ = zip(*nodes)
        node_arrays = map(np.array, (starts, ends, radii, children))
        return cls(
            names[order], weights[order], _rescale_vectors(vectors)[order], *node_arrays
        )

    def to_bytes(self) -> bytes:
        """Serialise the tree to a compact, lossless format readable by ``from_bytes``."""
        arrays = {
            field.name: _downcast_if_lossless(getattr(self, field.name))
            for field in fields(self)
        }
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        arrays = np.load(io.BytesIO(content)).items()
        return cls(
            **{name: values.astype(f"{values.dtype.kind}8") for name, values in arrays}
        )

    @cached_property
    def centres(self) -> np.ndarray:
        """The unit vector at the centre of each node."""
        return normalise_vectors(self.vectors[self.starts])

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of points under each node."""
        return self.ends - self.starts


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))
    return (left * right).sum(axis=1) / norm_products


def _classify_node_pairs(
    tree: CoverTree,
    nodes: np.ndarray,
    other: CoverTree,
    other_nodes: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fully matched and the undecided pairs of ``nodes`` and ``other_nodes``."""
    max_distance = cosine_to_distance(min_cosine)
    cosines = tree.centres[nodes] @ other.centres[other_nodes].T
    search_radii = (
        max_distance
        + DISTANCE_TOLERANCE
        + tree.radii[nodes]
        + other.radii[other_nodes].max()
    )
    rows, columns = np.nonzero(cosines >= (1 - search_radii**2 / 2)[:, None])
    nodes = nodes[rows]
    other_nodes = other_nodes[columns]
    cosines = cosines[rows, columns]

    # Recompute borderline cosines row-wise: a matrix product's rounding error depends on its shape.
    is_borderline = np.abs(cosines - min_cosine) < _COSINE_TOLERANCE
    cosines[is_borderline] = _cosine_similarities(
        tree.vectors[tree.starts[nodes[is_borderline]]],
        other.vectors[other.starts[other_nodes[is_borderline]]],
    )
    distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
    margin = tree.radii[nodes] + other.radii[other_nodes] + DISTANCE_TOLERANCE
    is_point_pair = (tree.sizes[nodes] == 1) & (other.sizes[other_nodes] == 1)
    is_match = np.where(
        is_point_pair, cosines >= min_cosine, distances + margin <= max_distance
    )
    is_undecided = ~is_point_pair & ~is_match & (distances - margin <= max_distance)
    pairs = np.stack([nodes, other_nodes]).astype(np.int32)
    return pairs[:, is_match], pairs[:, is_undecided]


def find_linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` arrays of node pairs whose points all match, covering each match once.

    The traversal alternates between the trees. A node pair is pruned as soon as its covering radii
    rule out any match, and accepted as soon as they guarantee all point pairs meet ``min_cosine``.
    """
    pairs = np.zeros((2, 1), np.int32)
    for tree, other, direction in cycle([(left, right, 1), (right, left, -1)]):
        if not pairs.size:
            return
        has_children = np.diff(tree.children)[pairs[0]] > 0
        frontier = [pairs[:, ~has_children]]
        pairs = pairs[:, has_children]
        parents, other_nodes = pairs[:, np.argsort(pairs[0])]
        parents, group_starts = np.unique(parents, return_index=True)
        for parent, candidates in zip(parents, np.split(other_nodes, group_starts[1:])):
            children = np.arange(*tree.children[parent : parent + 2])
            for batch_start in range(0, len(children), _ROW_BATCH_SIZE):
                nodes = children[batch_start : batch_start + _ROW_BATCH_SIZE]
                matched, undecided = _classify_node_pairs(
                    tree, nodes, other, candidates, min_cosine
                )
                frontier.append(undecided)
                if matched.size:
                    yield matched[::direction]
        pairs = np.hstack(frontier)[::-1]
