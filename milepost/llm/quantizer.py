"""An inverted-file index with product-quantised residuals (IVF-PQ) for unit vectors.

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split
into subvectors, each encoded as the index of its nearest codeword (Jégou, Douze and
Schmid, "Product Quantization for Nearest Neighbor Search", 2011).

A coarse centroid is the sum of a cell centroid and one of the offsets shared by all cells, so a
bounded sample can train millions of lists (Babenko and Lempitsky, "Efficient Indexing of
Billion-Scale Datasets of Deep Descriptors", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from milepost.llm.batches import concat_ranges

# Each code is one byte.
CODEWORDS = 256

_KMEANS_ITERATIONS = 8
_POINTS_PER_CELL = 16
_POINTS_PER_OFFSET = 256
_POINTS_PER_CODEWORD = 32
_POINTS_PER_CHUNK = 512

# Bounds the memory used by lookup tables and candidates during a search.
_QUERIES_PER_CHUNK = 64

# Lists with at least this many members are worth building dedicated lookup tables for.
_LONG_LIST_THRESHOLD = 48

# Minimum fraction of cells on each side of a split, which bounds the recursion depth.
_MIN_SPLIT_FRACTION = 0.125

# The probe count grows by this factor until the target recall is reached.
_PROBE_GROWTH = 1.25


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantiser with one inverted list per combination of ``cells`` and ``offsets``.

    Lists with nearby ids tend to be spatially close. ``codebooks`` holds each subspace's codewords.
    """

    cells: np.ndarray
    offsets: np.ndarray
    codebooks: np.ndarray

    @property
    def n_lists(self) -> int:
        """The number of inverted lists."""
        return len(self.cells) * len(self.offsets)

    def centroids(self, lists: np.ndarray) -> np.ndarray:
        """Return the coarse centroids for the given list ids."""
        cell, offset = np.divmod(lists, len(self.offsets))
        return self.cells[cell] + self.offsets[offset]

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ``k`` nearest lists in each vector's nearest cells, assigned list first."""
        cross_terms = 2 * self.cells @ self.offsets.T

        def search_chunk(points: np.ndarray) -> np.ndarray:
            cell_dists = _relative_distances(points, self.cells)
            rows = np.arange(len(points))[:, None]
            cells = _smallest_k_indices(cell_dists, k)
            offset_dists = _relative_distances(points, self.offsets)
            list_dists = (
                cell_dists[rows, cells, None]
                + cross_terms[cells]
                + offset_dists[:, None]
            )
            nearest = _smallest_k_indices(list_dists.reshape(len(points), -1), k)
            cell, offset = np.divmod(nearest, len(self.offsets))
            return cells[rows, cell] * len(self.offsets) + offset

        return np.vstack(
            list(map(search_chunk, _split_into_chunks(self.fitted(vectors))))
        ).astype(np.int32)

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes and reconstruction errors of vectors assigned to ``lists``."""
        vectors = self.fitted(vectors)
        residuals = _split_subspaces(
            vectors - self.centroids(lists), len(self.codebooks)
        )
        codes = np.column_stack(
            list(map(_nearest_centroids, residuals, self.codebooks))
        ).astype(np.uint8)
        return codes, np.linalg.norm(vectors - self.decode(codes, lists), axis=1)

    def decode(self, codes: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their PQ codes and list ids."""
        codewords = self.codebooks[np.arange(len(self.codebooks)), codes]
        return self.centroids(lists) + codewords.reshape(-1, self.cells.shape[1])

    def fitted(self, vectors: np.ndarray) -> np.ndarray:
        """Convert vectors to the dimension and precision of the index."""
        return _pad_or_project(vectors, self.cells.shape[1])


class InvertedLists:
    """Encoded vectors, sorted by list for asymmetric distance computation over whole lists."""

    def __init__(
        self, quantizer: Quantizer, list_ids: np.ndarray, codes: np.ndarray
    ) -> None:
        self._quantizer = quantizer
        self._order = np.argsort(list_ids, kind="stable")
        self._homes, codes = list_ids[self._order], codes[self._order]
        self._codes = codes.T.astype(np.int32, order="C")
        self._squares = np.square(quantizer.decode(codes, self._homes)).sum(axis=1)

    def search(
        self, queries: np.ndarray, probes: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, member) index pairs that are within the member's search radius.

        Results are yielded per query chunk. Long lists are scanned one by one, short ones together.
        """
        lists, sizes = np.unique(self._homes, return_counts=True)
        long_lists = lists[sizes >= _LONG_LIST_THRESHOLD]
        short_lists = lists[sizes < _LONG_LIST_THRESHOLD]
        query_ids, probe_ranks = np.nonzero(np.isin(probes, long_lists))
        probed_lists = probes[query_ids, probe_ranks]
        for list_id in np.unique(probed_lists):
            for chunk in _split_into_chunks(
                query_ids[probed_lists == list_id], _QUERIES_PER_CHUNK
            ):
                members, distances = self.scan_list(queries[chunk], list_id)
                matches, rows = np.nonzero(distances <= squared_radii[members, None])
                yield chunk[rows], members[matches]

        short_probes = np.where(np.isin(probes, short_lists), probes, -1)
        if len(query_ids := np.flatnonzero((short_probes >= 0).any(axis=1))):
            for chunk in _split_into_chunks(query_ids, _QUERIES_PER_CHUNK):
                rows, members, distances = self.scan(
                    queries[chunk], short_probes[chunk]
                )
                matches = distances <= squared_radii[members]
                yield chunk[rows[matches]], members[matches]

    def scan_list(
        self, queries: np.ndarray, list_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one list's members and a member-by-query matrix of squared distances.

        The lookup tables have one row per codeword, so a single lookup covers every query.
        """
        queries = self._quantizer.fitted(queries)
        codebooks = self._quantizer.codebooks
        members = slice(*np.searchsorted(self._homes, [list_id, list_id + 1]))
        tables = codebooks @ _split_subspaces(-2 * queries, len(codebooks)).transpose(
            0, 2, 1
        )
        query_terms = np.vecdot(
            queries, queries - 2 * self._quantizer.centroids(list_id)
        )
        distances = self._squares[members, None] + query_terms
        for table, codes in zip(tables, self._codes):
            distances += table.take(codes[members], axis=0)
        return self._order[members], distances

    def scan(self, queries: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return query indices, member indices and squared distances for all probed lists.

        A query's dot products with all codewords form lookup tables shared by every list. Probes
        with a negative list id, or of a list with no members here, produce no results.
        """
        queries = self._quantizer.fitted(queries)
        codebooks = self._quantizer.codebooks
        list_starts = np.searchsorted(self._homes, probes)
        sizes = np.searchsorted(self._homes, probes, side="right") - list_starts
        rows = np.repeat(np.arange(len(queries), dtype=np.int32), sizes.sum(axis=1))
        members = concat_ranges(list_starts.ravel(), sizes.ravel())

        non_empty = np.nonzero(sizes)
        centroid_dots = np.vecdot(
            self._quantizer.centroids(probes[non_empty]), queries[non_empty[0]]
        )
        dots = np.repeat(centroid_dots, sizes[non_empty])
        tables = _split_subspaces(queries, len(codebooks)) @ codebooks.transpose(
            0, 2, 1
        )
        row_offsets = rows * tables.shape[2]
        for table, codes in zip(tables, self._codes):
            dots += table.take(row_offsets + codes.take(members))
        squared_norms = np.square(queries).sum(axis=1)[rows] + self._squares[members]
        return rows, self._order[members], squared_norms - 2 * dots


def fit_quantizer(sample: np.ndarray, lists: int, subspace_width: int) -> Quantizer:
    """Train about ``lists`` lists and the codebooks by k-means, initialised from the first rows."""
    n_subspaces = ceil(sample.shape[1] / subspace_width)
    sample = _pad_or_project(sample, n_subspaces * subspace_width)
    max_centroids = max(1, len(sample) // _POINTS_PER_CELL)
    n_offsets = min(ceil(lists / max_centroids), max_centroids)
    cells = _order_by_locality(
        _kmeans(sample, min(ceil(lists / n_offsets), max_centroids))
    )
    cell_residuals = _residuals(sample, cells)
    offsets = _kmeans(cell_residuals[: n_offsets * _POINTS_PER_OFFSET], n_offsets)
    list_residuals = _residuals(
        cell_residuals[: CODEWORDS * _POINTS_PER_CODEWORD], offsets
    )
    codebooks = [
        _kmeans(subvectors, CODEWORDS)
        for subvectors in _split_subspaces(list_residuals, n_subspaces)
    ]
    return Quantizer(cells, offsets, np.stack(codebooks))


def estimate_probe_count(
    quantizer: Quantizer,
    held_out: np.ndarray,
    cosine: float,
    recall: float,
    at_least: int,
) -> int:
    """Estimate how many lists to probe to reach ``recall`` for pairs at exactly ``cosine``.

    Recall is measured on held-out vectors. Each is rotated towards another to create a synthetic
    neighbour that follows the variation in the data. More similar pairs have higher recall.
    """
    n_probes, neighbours = at_least, _rotate_towards(
        held_out, np.roll(held_out, 1, axis=0), cosine
    )
    while n_probes < quantizer.n_lists:
        left_lists, right_lists = (
            quantizer.nearest_lists(side, n_probes) for side in (held_out, neighbours)
        )
        if (
            (left_lists == right_lists[:, :1]) | (right_lists == left_lists[:, :1])
        ).any(axis=1).mean() >= recall:
            break
        n_probes = ceil(n_probes * _PROBE_GROWTH)
    return min(n_probes, quantizer.n_lists)


def _rotate_towards(
    vectors: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
    norms = np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / norms


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run k-means on deduplicated points, so a frequent vector cannot take up all the centroids."""
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(nearest, coords, len(centroids)) for coords in points.T]
        )
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting them along their approximate principal axis."""
    if len(points) < 3:
        return points
    centred = points - points.mean(axis=0)
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_KMEANS_ITERATIONS):
        projections = centred @ (np.sign(projections) @ centred)
    min_size = ceil(len(points) * _MIN_SPLIT_FRACTION)
    split_index = np.clip(
        np.count_nonzero(projections < 0), min_size, len(points) - min_size
    )
    return np.vstack(
        list(
            map(
                _order_by_locality,
                np.split(points[np.argsort(projections)], [split_index]),
            )
        )
    )


def _residuals(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return points - centroids[_nearest_centroids(points, centroids)]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            _relative_distances(chunk, centroids).argmin(axis=1)
            for chunk in _split_into_chunks(points)
        ]
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest values in each row, smallest first."""
    columns = np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    order = np.lexsort((columns, np.take_along_axis(values, columns, axis=1)))
    return np.take_along_axis(columns, order, axis=1)


def _split_into_chunks(
    points: np.ndarray, size: int = _POINTS_PER_CHUNK
) -> list[np.ndarray]:
    return np.split(points, range(size, len(points), size))


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(centroids).sum(axis=1) - points @ (2 * centroids.T)


def _split_subspaces(vectors: np.ndarray, n_subspaces: int) -> np.ndarray:
    return vectors.reshape(len(vectors), n_subspaces, -1).transpose(1, 0, 2)


def _pad_or_project(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate to ``dim``. Neither increases distances, so no neighbour is lost."""
    truncated = vectors[:, :dim].astype(np.float32)
    return np.pad(truncated, ((0, 0), (0, dim - truncated.shape[1])))
