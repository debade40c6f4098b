"""Task-local geometry for the epsilon grid order join.

Unit vectors with cosine similarity of at least ``c`` are at most ``sqrt(2 - 2c)`` apart. Projecting
onto orthonormal axes never increases distance, so pairs farther apart than that on the leading
principal axes can be safely pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from wardwatch.llm.links import AdjacencyTile

# Maximum vectors per leaf interval. Two leaves are compared with a single matrix product.
LEAF_ROWS = 512
# Tolerance added to every distance bound so rounding errors cannot cause false negatives.
ROUNDING_MARGIN = 1e-6
# Equivalent tolerance for squared distances computed in single precision.
PREFILTER_MARGIN = 1e-3


def epsilon(min_cosine: float) -> float:
    return math.sqrt(max(2 - 2 * min_cosine, 0)) + ROUNDING_MARGIN


def normalize_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        values = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.maximum(values.max(axis=1), -values.min(axis=1)))
        np.ldexp(values, -exponents[:, None], out=values)
        values /= np.sqrt(_squared_norms(values))[:, None]
        yield row_indices, values


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


@dataclass(frozen=True)
class PrincipalAxes:
    """A PCA projection: ``basis`` has one column per axis and ``origin`` is the projected mean."""

    basis: np.ndarray
    origin: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, num_axes: int) -> PrincipalAxes:
        """Fit the top ``num_axes`` axes from the summed outer products of rows ``[1, *vector]``."""
        moments = moments / max(moments[0, 0], 1)
        mean = moments[0, 1:]
        _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        basis = np.ascontiguousarray(eigenvectors[:, ::-1][:, :num_axes])
        return cls(basis, mean @ basis)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        dim = min(unit_vectors.shape[1], len(self.basis))
        return unit_vectors[:, :dim] @ self.basis[:dim] - self.origin


@dataclass
class Interval:
    """A contiguous range of vectors in grid order.

    Holds their row indices (``rows``), unit vectors (``units``) and projections (``places``).
    """

    rows: np.ndarray
    units: np.ndarray
    places: np.ndarray

    def __post_init__(self) -> None:
        self.low, self.high = self.places.min(axis=0), self.places.max(axis=0)
        self.halves: list[Interval] = []
        if len(self.rows) > LEAF_ROWS:
            splits = (
                np.array_split(array, 2)
                for array in (self.rows, self.units, self.places)
            )
            self.halves = list(map(Interval, *splits))
        else:
            # The dot product of ``as_left`` and ``as_right`` rows is the squared projected distance.
            squared_norms = _squared_norms(self.places)
            ones = np.ones(len(self.rows))
            self.as_left = np.column_stack([self.places, squared_norms, ones]).astype(
                np.float32
            )
            self.as_right = np.column_stack(
                [-2 * self.places, ones, squared_norms]
            ).astype(np.float32)

    def near_box(self, other: Interval, max_distance: float) -> np.ndarray:
        """Return the indices of vectors within ``max_distance`` of ``other``'s bounding box."""
        deltas = self.places - np.minimum(
            np.maximum(self.places, other.low), other.high
        )
        return np.flatnonzero(_squared_norms(deltas) <= max_distance**2)


@dataclass(frozen=True)
class IntervalJoin:
    """Joins intervals recursively, pruning pairs whose bounding boxes are over epsilon apart."""

    min_cosine: float

    def within(self, interval: Interval) -> Iterator[AdjacencyTile]:
        if interval.halves:
            for half in interval.halves:
                yield from self.within(half)
            yield from self.between(*interval.halves)
        else:
            indices = np.arange(len(interval.rows))
            for build_rows, probe_rows, adjacency in self._compare(
                indices, indices, interval, interval
            ):
                yield AdjacencyTile(
                    build_rows,
                    probe_rows,
                    adjacency & (build_rows[:, None] < probe_rows),
                )

    def between(self, build: Interval, probe: Interval) -> Iterator[AdjacencyTile]:
        max_distance = epsilon(self.min_cosine)
        gaps = np.maximum(np.maximum(build.low - probe.high, probe.low - build.high), 0)
        if gaps @ gaps > max_distance**2:
            return
        if build.halves or probe.halves:
            for pair in product(build.halves or [build], probe.halves or [probe]):
                yield from self.between(*pair)
        elif len(left := build.near_box(probe, max_distance)):
            yield from self._compare(
                left, probe.near_box(build, max_distance), build, probe
            )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, build: Interval, probe: Interval
    ) -> Iterator[AdjacencyTile]:
        """Prefilter by projected distance, then compare the candidates by cosine similarity."""
        squared_distances = build.as_left[left] @ probe.as_right[right].T
        candidate_mask = (
            squared_distances <= epsilon(self.min_cosine) ** 2 + PREFILTER_MARGIN
        )
        if candidate_mask.any():
            left = left[candidate_mask.any(axis=1)]
            right = right[candidate_mask.any(axis=0)]
            adjacency = build.units[left] @ probe.units[right].T >= self.min_cosine
            yield AdjacencyTile(build.rows[left], probe.rows[right], adjacency)
