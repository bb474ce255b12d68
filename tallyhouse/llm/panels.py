"""Row blocks (panels) of a sparse binary matrix, and their pairwise products."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import group_indices, concat_ranges, run_offsets

_COLUMNS_PER_BATCH = 4096
# Processing one pair of sparse entries costs about as much as 1,000 dense multiply-adds.
_SPARSE_DENSITY_THRESHOLD = 0.001


@dataclass(frozen=True)
class Panel:
    """A block of sets, one per row, in compressed sparse column (CSC) format.

    ``rows[bounds[n]:bounds[n + 1]]`` are the rows that contain ``columns[n]``. ``sizes`` also
    counts elements unique to one set, which do not need a column.
    """

    sizes: np.ndarray
    columns: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, sizes: list[int], rows: list[bytes]) -> "Panel":
        """Build a panel from each row's column ids, packed as 64-bit values."""
        entries = np.frombuffer(b"".join(rows), np.uint64)
        order = np.argsort(entries)
        bounds = run_offsets(entries[order])
        row_indices = group_indices(np.array([len(row) // 8 for row in rows]))[order]
        return cls(np.array(sizes), entries[order[bounds[:-1]]], bounds, row_indices)

    def overlaps(self, other: "Panel") -> np.ndarray:
        """Compute pairwise intersection sizes as ``self @ other.T`` over the shared columns.

        Sparse columns increment each row pair directly. Denser columns are multiplied in batches.
        """
        _, left_cols, right_cols = np.intersect1d(
            self.columns, other.columns, True, return_indices=True
        )
        product = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        is_sparse = (
            self._heights(left_cols) * other._heights(right_cols)
            <= _SPARSE_DENSITY_THRESHOLD * product.size
        )

        left_rows, col_indices = self._entries(left_cols[is_sparse])
        right_rows, entry_indices = other._entries(right_cols[is_sparse][col_indices])
        np.add.at(product, (left_rows[entry_indices], right_rows), 1)

        left_cols = left_cols[~is_sparse]
        right_cols = right_cols[~is_sparse]
        for start in range(0, len(left_cols), _COLUMNS_PER_BATCH):
            batch = slice(start, start + _COLUMNS_PER_BATCH)
            product += (
                self._dense(left_cols[batch]) @ other._dense(right_cols[batch]).T
            ).astype(np.int64)
        return product

    def links(self, other: "Panel", percent: int) -> np.ndarray:
        """Return intersection sizes, zeroing pairs with Jaccard similarity below ``percent``."""
        overlaps = self.overlaps(other)
        thresholds = percent * np.add.outer(self.sizes, other.sizes)
        return np.where((100 + percent) * overlaps >= thresholds, overlaps, 0)

    def _heights(self, columns: np.ndarray) -> np.ndarray:
        return self.bounds[columns + 1] - self.bounds[columns]

    def _entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected columns' nonzeros as row indices and indices into ``columns``."""
        nonzero_counts = self._heights(columns)
        return self.rows[
            concat_ranges(self.bounds[columns], nonzero_counts)
        ], group_indices(nonzero_counts)

    def _dense(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(self.sizes), len(columns)), np.float32, order="F")
        dense[self._entries(columns)] = 1
        return dense


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
