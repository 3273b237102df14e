"""Per-task routines for the cosine similarity join: vector quantization, grid partitioning and matching within a tile.

A *code* is a unit vector after a fixed random rotation, quantized to 16-bit integers. Distances between codes are
exact, so all tasks agree on each pair, and all bounds allow for quantization error, so no match is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from skyferry.llm.arrays import mix64

NO_CLIQUE = -1

_QUANTIZATION_SCALE = 2**15 - 1
_ROTATION_ROUNDS = 3

# A cell id has one digit per partitioned axis. Collisions are harmless because cells with the same id are far apart.
_DIGITS = 16
_MAX_CUTS = 15
_CELL_RADII = 4

_STRIP_ROWS = 256
_MIN_GROUP_SIZE = 8


@dataclass(frozen=True)
class Block:
    """A slice of the code dimensions and its share of the maximum squared distance between matching vectors."""

    axes: slice
    budget: int

    @property
    def radius(self) -> int:
        return math.isqrt(self.budget) + 1

    def cells(self, subvectors: np.ndarray, cuts: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs for all cells within half the radius, so close subvectors share their midpoint's cell."""
        width = _CELL_RADII * self.radius
        rows = np.arange(len(subvectors))
        cells = np.zeros_like(rows)
        sq_dist = np.zeros_like(rows)
        for coords in subvectors.T[: min(cuts, _MAX_CUTS)].astype(np.int64):
            cell_index, offset = np.divmod(coords[rows], width)
            adjacent_index = cell_index + np.where(2 * offset < width, -1, 1)
            adjacent_sq_dist = sq_dist + np.minimum(offset, width - offset) ** 2
            in_range = 4 * adjacent_sq_dist <= self.budget
            rows = np.append(rows, rows[in_range])
            sq_dist = np.append(sq_dist, adjacent_sq_dist[in_range])
            cells = np.append(
                cells * _DIGITS + cell_index % _DIGITS,
                (cells * _DIGITS + adjacent_index % _DIGITS)[in_range],
            )
        return rows, cells

    def middle_cells(
        self, subvectors: np.ndarray, cuts: int, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        cells = np.zeros_like(a)
        for coords in subvectors.T[: min(cuts, _MAX_CUTS)].astype(np.int64):
            cells = (
                cells * _DIGITS
                + (coords[a] + coords[b]) // (2 * _CELL_RADII * self.radius) % _DIGITS
            )
        return cells


@dataclass(frozen=True)
class Subspaces:
    """Subspace decomposition for vectors of dimension ``length`` that match at cosine similarity ``threshold``."""

    length: int
    threshold: float
    block_size: int

    @cached_property
    def blocks(self) -> list[Block]:
        """Split the distance budget across blocks by size, so a matching pair is within budget in at least one."""
        num_blocks = math.ceil(self.length / self.block_size)
        total_budget = (self._chord + self._rounding) ** 2
        return [
            Block(
                slice(start, stop),
                math.ceil(total_budget * (stop - start) / self.length),
            )
            for start, stop in pairwise(
                self.length * i // num_blocks for i in range(num_blocks + 1)
            )
        ]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize. Random signs and Hartley transforms spread differences evenly over blocks."""
        points = _rescale_vectors(vectors)
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
        sign_bits = (
            mix64(np.arange(1, _ROTATION_ROUNDS * self.length + 1, dtype=np.uint64)) & 1
        )
        for signs in np.where(sign_bits, 1.0, -1.0).reshape(_ROTATION_ROUNDS, -1):
            spectrum = np.fft.fft(points * signs, norm="ortho")
            points = spectrum.real - spectrum.imag
        return np.rint(points * _QUANTIZATION_SCALE).astype(np.int16)

    def find_hubs(self, codes: np.ndarray) -> np.ndarray:
        """Return the centroids of near-duplicate clusters in a small set of codes, largest cluster first."""
        adjacency = _squared_distances(codes, codes) <= self._chord**2
        centroids = []
        while (sizes := adjacency.sum(axis=1)).max() >= _MIN_GROUP_SIZE:
            cluster_mask = adjacency[np.argmax(sizes)].copy()
            centroids.append(np.rint(codes[cluster_mask].mean(axis=0)))
            adjacency[:, cluster_mask] = False
        return np.array(centroids, dtype=np.int16).reshape(-1, self.length)

    def cliques(self, codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Assign each code to the first centroid within half the match distance. Vectors sharing one always match."""
        radius = max(self._chord - self._rounding, 0) / 2
        in_range = _squared_distances(codes, centroids) < radius**2
        return np.where(in_range.any(axis=1), np.argmax(in_range, axis=1), NO_CLIQUE)

    @property
    def _chord(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) * _QUANTIZATION_SCALE

    @property
    def _rounding(self) -> float:
        return math.sqrt(self.length) + 1


@dataclass(frozen=True)
class Tile:
    """The rows in one or two partitions of a cell, sorted by the last coordinate of their subvectors (``pieces``).

    A tile handles the pairs within its single partition, or ``across`` its two, excluding pairs within a clique.
    """

    subspaces: Subspaces
    block: int
    cuts: int
    cell: int
    across: bool
    pieces: np.ndarray
    parts: np.ndarray
    cliques: np.ndarray

    def candidates(self) -> np.ndarray:
        """Return a boolean mask of the rows that appear in any range join pair."""
        mask = np.zeros(len(self.pieces), dtype=bool)
        for a, b in self._range_join():
            mask[a] = mask[b] = True
        return mask

    def verify(
        self, codes: np.ndarray, vectors: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each row, return the total weight of its matches and the lowest index in its connected component.

        A pair is handled only by the first block where it is within budget, so it is counted once across all tiles.
        """
        codes = codes.astype(float)
        vectors = _rescale_vectors(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        weighted_degrees = np.zeros(len(codes))
        roots = np.arange(len(codes))
        for a, b in self._range_join():
            for earlier_block in self.subspaces.blocks[: self.block]:
                subvectors = codes[:, earlier_block.axes]
                sq_norms = (subvectors**2).sum(axis=1)
                over_budget = (
                    sq_norms[a]
                    + sq_norms[b]
                    - 2 * _pairwise_dot_products(subvectors, a, b)
                    > earlier_block.budget
                )
                a, b = a[over_budget], b[over_budget]
            is_match = (
                _pairwise_dot_products(vectors, a, b) / (norms[a] * norms[b])
                >= self.subspaces.threshold
            )
            a, b = a[is_match], b[is_match]
            weighted_degrees += np.bincount(
                a, weights[b], len(weighted_degrees)
            ) + np.bincount(b, weights[a], len(weighted_degrees))
            _union_components(roots, a, b)
        return weighted_degrees.astype(np.int64), roots

    def _range_join(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs within budget whose midpoint is in this cell, using a sweep along the last coordinate."""
        block = self.subspaces.blocks[self.block]
        sweep_coords = self.pieces[:, -1].astype(np.int64)
        for start in range(0, len(sweep_coords), _STRIP_ROWS):
            strip = slice(start, start + _STRIP_ROWS)
            band = slice(
                start,
                np.searchsorted(
                    sweep_coords, sweep_coords[strip][-1] + block.radius, "right"
                ),
            )
            in_range = (
                _squared_distances(self.pieces[strip], self.pieces[band])
                <= block.budget
            )
            a, b = (rows + start for rows in np.nonzero(in_range))
            no_shared_clique = (self.cliques[a] != self.cliques[b]) | (
                self.cliques[a] == NO_CLIQUE
            )
            is_candidate = (
                (a < b)
                & no_shared_clique
                & ((self.parts[a] != self.parts[b]) == self.across)
            )
            a, b = a[is_candidate], b[is_candidate]
            in_cell = block.middle_cells(self.pieces, self.cuts, a, b) == self.cell
            yield a[in_cell], b[in_cell]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact, to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(float)
    right = right.astype(float)
    distances = -2 * left @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _pairwise_dot_products(
    rows: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each row pair: directly if there are few pairs, otherwise via a matrix product."""
    if len(a) <= 4 * len(rows):
        return np.einsum("ij,ij->i", rows[a], rows[b])
    return (rows[a.min() : a.max() + 1] @ rows[b.min() : b.max() + 1].T)[
        a - a.min(), b - b.min()
    ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's components in place. Every entry of ``roots`` remains the lowest index in its component."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
