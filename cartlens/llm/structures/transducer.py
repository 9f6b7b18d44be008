"""Minimal acyclic finite-state transducer (FST) from words to token ids, stored as an arc table.

Each arc consumes a byte or the end-of-word marker and emits ids. An id is emitted as soon as the
input prefix determines it. States that map the same suffixes to the same ids are merged, so words
share both prefixes and suffixes. Arcs are sorted by ``key``, which encodes state and label, so each
transition is a binary search directly on the file-backed table.
"""

from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa

from cartlens.llm.arrays import flatten_bytes, list_array, lengths_to_offsets

_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1

ARC_SCHEMA = pa.schema(
    [("key", pa.int64()), ("target", pa.int32()), ("ids", pa.list_(pa.int32()))]
)


def _common_prefix(outputs: list[tuple]) -> tuple:
    if len(outputs) == 1:
        return outputs[0]
    pairs = zip(min(outputs), max(outputs))
    return tuple(
        token_id for token_id, _ in takewhile(lambda pair: pair[0] == pair[1], pairs)
    )


def compile_transducer(words: pa.Array, ids: pa.ListArray) -> pa.Table:
    """Build the arc table mapping short, distinct ``words`` to ``ids``. The start state is last."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            prefix = _common_prefix([output for _, output in group])
            target = build_state(group, depth + 1, len(prefix)) if label else 0
            arcs.append(
                (label[0] if label else _END_LABEL, target, prefix[num_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted(zip(words.to_pylist(), map(tuple, ids.to_pylist()))), 0, 0)
    arcs = [
        (state * _NUM_LABELS + label, target, output)
        for outgoing, state in states.items()
        for label, target, output in outgoing
    ]
    return pa.Table.from_struct_array(pa.array(arcs, pa.struct(ARC_SCHEMA)))


def transduce(arcs: pa.RecordBatch, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return the indices of the ``words`` that the transducer accepts, and their token ids.

    All words advance in lockstep. A word is rejected at its first missing arc.
    """
    if not len(arcs):
        return np.empty(0, int), arcs["ids"]
    keys = arcs["key"].to_numpy()
    targets = arcs["target"].to_numpy()
    data, offsets = flatten_bytes(words)
    labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
    offsets = offsets + np.arange(len(offsets))
    traversed_arcs = np.full(len(labels), -1, np.int32)

    cursors = offsets[:-1]
    states = np.full(len(words), keys[-1] // _NUM_LABELS)
    while cursors.size:
        query_keys = states.astype(np.int64) * _NUM_LABELS + labels[cursors]
        arc_idx = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
        has_arc = keys[arc_idx] == query_keys
        cursors = cursors[has_arc]
        arc_idx = arc_idx[has_arc]
        traversed_arcs[cursors] = arc_idx
        has_next = labels[cursors] != _END_LABEL
        cursors = cursors[has_next] + 1
        states = targets[arc_idx[has_next]]

    is_accepted = traversed_arcs[offsets[1:] - 1] >= 0
    path_lengths = np.diff(offsets)
    outputs = arcs["ids"].take(traversed_arcs[np.repeat(is_accepted, path_lengths)])
    output_offsets = outputs.offsets.to_numpy()[
        lengths_to_offsets(path_lengths[is_accepted])
    ]
    return np.flatnonzero(is_accepted), list_array(outputs.flatten(), output_offsets)
