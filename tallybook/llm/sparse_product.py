"""Per-tile kernels for blocked multiplication of sparse binary matrices."""

import numpy as np

from tallybook.llm.arrays import (
    find,
    segment_ids,
    batch_slices,
    concat_ranges,
    run_bounds,
)

_PAIR_BATCH_SIZE = 1 << 20
_PANEL_COLUMNS = 2048
# A dense product computes roughly this many cells in the time it takes to enumerate one pair.
_CELLS_PER_PAIR = 256


class IncidenceMatrix:
    """A sparse binary matrix, built from each row's distinct column keys and stored by column."""

    def __init__(self, keys: np.ndarray, bounds: np.ndarray):
        order = np.argsort(keys)
        column_bounds = run_bounds(keys[order])
        self.height = len(bounds) - 1
        self.rows = segment_ids(bounds)[order]
        self.starts = column_bounds[:-1]
        self.lengths = np.diff(column_bounds)
        self.keys = keys[order[self.starts]]

    def holders(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in `columns`, concatenated by column."""
        return self.rows[concat_ranges(self.starts[columns], self.lengths[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[
            self.holders(columns),
            np.repeat(np.arange(len(columns)), self.lengths[columns]),
        ] = 1
        return dense


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Compute `left @ right.T`, the number of columns shared by each pair of rows.

    Sparse columns are accumulated pair by pair; dense columns are multiplied in dense panels.
    """
    right_cols = find(right.keys, left.keys)
    left_cols = np.flatnonzero(right_cols >= 0)
    right_cols = right_cols[left_cols]
    counts = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.lengths[left_cols] * right.lengths[right_cols]
    is_dense = pair_counts * _CELLS_PER_PAIR >= counts.size

    sparse_idx = np.flatnonzero(~is_dense)
    dense_idx = np.flatnonzero(is_dense)
    for batch in batch_slices(pair_counts[sparse_idx], _PAIR_BATCH_SIZE):
        left_batch_cols = left_cols[sparse_idx[batch]]
        right_batch_cols = np.repeat(
            right_cols[sparse_idx[batch]], left.lengths[left_batch_cols]
        )
        left_rows = np.repeat(
            left.holders(left_batch_cols), right.lengths[right_batch_cols]
        )
        flat_idx = left_rows * right.height + right.holders(right_batch_cols)
        counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)
    for start in range(0, len(dense_idx), _PANEL_COLUMNS):
        batch = dense_idx[start : start + _PANEL_COLUMNS]
        counts += (
            left.panel(left_cols[batch]) @ right.panel(right_cols[batch]).T
        ).astype(np.int64)
    return counts


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its component, given undirected edges."""
    roots = np.arange(n_nodes)
    while len(unmerged_edges := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged_edges]]
        dst = roots[dst[unmerged_edges]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
