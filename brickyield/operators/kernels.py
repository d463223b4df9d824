"""Small NumPy steps that tasks apply to their Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this module's code with their work, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def drop_local_repeats(key: str, batches: Batches) -> Batches:
    """Keep one row per key within each batch."""
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def union_find(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For the nodes 0 to ``size - 1``, the lowest node that the edges let each one reach."""
    root = np.arange(size)
    while (root[left] != root[right]).any():
        lower = np.minimum(root[left], root[right])
        higher = np.maximum(root[left], root[right])
        np.minimum.at(root, higher, lower)
        while (root[root] != root).any():
            root = root[root]
    return root


def local_components(batches: Batches) -> Batches:
    """Map the nodes of a task's edges to the lowest node that they reach within the task."""
    if received := list(batches):
        edges = pa.concat_batches(received)
        ends = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
        nodes, seen_at, index = np.unique(ends, return_index=True, return_inverse=True)
        root = union_find(*np.split(index, 2), len(nodes))
        region = edges["region"].take(seen_at % max(len(edges), 1))
        yield pa.record_batch({"node": nodes, "root": nodes[root], "region": region})
