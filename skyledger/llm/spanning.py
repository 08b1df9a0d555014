"""Reduce the edges found within one task to a spanning forest with the same connected components."""

from __future__ import annotations

import numpy as np


def find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node 0, 1, ... to the smallest node in its connected component, given edges from ``src`` to ``dst``.

    One edge from each node to its root can then replace all of the component's edges.
    """
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
