"""Distributed k-means. Each iteration is one aggregation, and only centres are collected.

Multiple runs share each scan, so restarts need no extra passes over the data.
"""

from collections.abc import Callable, Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from fxspark.operators.packed import slice_batches, matrix_to_list_array
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Converts a record batch to a matrix with one point per row.
PointExtractor = Callable[[pa.RecordBatch], np.ndarray]

_CONVERGENCE_TOLERANCE = 1e-3
_QUANTIZER_PASSES = 4
# Beam search batch size, measured in (vector, candidate cell) pairs.
_ROUTING_BATCH = 4096


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances from each point (along the last axis) to each centre."""
    squared_norms = (points**2).sum(axis=-1, keepdims=True) + (centres**2).sum(axis=1)
    return (squared_norms - 2 * np.tensordot(points, centres.T, axes=1)).clip(0)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, highest first."""
    k = min(k, scores.shape[1])
    top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
    order = np.argsort(
        -np.take_along_axis(scores, top_idx, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(top_idx, order, axis=1)


def seed_centres(
    df: DataFrame, extract_points: PointExtractor, num_clusters: int, num_runs: int
) -> list[np.ndarray]:
    """Choose k-means++ initial centres for each run.

    `df` must be non-empty and have a random long in its `lot` column. Each seed is drawn by
    weighted sampling: a point's priority is its squared distance to the nearest existing seed
    (1 for the first draw) divided by an exponential variate. The highest-priority point becomes
    the next seed, so the result is independent of partitioning.
    """
    seeds = [[] for _ in range(num_runs)]
    for salts in np.random.default_rng(0).integers(
        2**64, size=(num_clusters, num_runs), dtype=np.uint64
    ):

        def sample_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                points, random_keys = extract_points(batch), batch[
                    "lot"
                ].to_numpy().view(np.uint64)
                priorities = -1 / np.log(
                    ((salts[:, None] | 1) * random_keys >> 12 | 1) / 2**52
                )
                if seeds[0]:
                    priorities *= [
                        squared_distances(points, np.array(s)).min(axis=1)
                        for s in seeds
                    ]
                max_priorities = priorities.max(axis=1)
                best_points = matrix_to_list_array(points[priorities.argmax(axis=1)])
                yield pa.record_batch(
                    {"run": range(num_runs), "speed": max_priorities, "at": best_points}
                )

        candidates = df.mapInArrow(
            sample_candidates, "run LONG, speed DOUBLE, at ARRAY<DOUBLE>"
        )
        for run, point in (
            candidates.groupBy("run").agg(max_by("at", "speed")).collect()
        ):
            seeds[run].append(point)
    return [np.array(centres) for centres in seeds]


def k_means(
    df: DataFrame,
    extract_points: PointExtractor,
    run_centres: list[np.ndarray],
    max_iter: int,
) -> np.ndarray:
    """Run k-means and return the centres of the lowest-cost run, dropping empty clusters.

    Stops when all runs have converged or after `max_iter` iterations.
    """
    costs = np.full(len(run_centres), np.inf)
    for _ in range(max_iter):
        previous_costs, (costs, run_centres) = costs, _update_centres(
            df, extract_points, run_centres
        )
        if (costs >= (1 - _CONVERGENCE_TOLERANCE) * previous_costs).all():
            break
    return run_centres[costs.argmin()]


def _update_centres(
    df: DataFrame, extract_points: PointExtractor, run_centres: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Perform one Lloyd iteration and return each run's pre-update cost and new centres."""
    # Per run and centre: point count, total cost and coordinate sums.
    shape = len(run_centres), max(map(len, run_centres)), 2 + run_centres[0].shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for points in map(extract_points, slice_batches(batches)):
            for run, centres in enumerate(run_centres):
                distances = squared_distances(points, centres)
                membership = distances.argmin(axis=1) == np.arange(shape[1])[:, None]
                point_stats = np.ones(len(points)), distances.min(axis=1), points
                sums[run] += membership @ np.column_stack(point_stats)
        yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = df.mapInArrow(aggregate_partition, "place LONG, part DOUBLE")
    totals = (
        partial_sums.groupBy("place")
        .sum("part")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    non_empty = [stats[stats[:, 0] > 0] for stats in totals.reshape(shape)]
    return np.array([stats[:, 1].sum() for stats in non_empty]), [
        stats[:, 2:] / stats[:, :1] for stats in non_empty
    ]


class Quantizer(NamedTuple):
    """Divides a vector space into cells, each level clustering the previous level's residuals.

    The cell count grows exponentially while each level adds only one small codebook, so a
    few hundred centres can address a billion cells (Chen, Guan and Wang, "Approximate nearest
    neighbor search by residual vector quantization", 2010).
    """

    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        extract_vectors: PointExtractor,
        dimensions: int,
        num_cells: int,
        branching_factor: int,
    ) -> "Quantizer":
        """Fit a quantizer with about `num_cells` cells, using as few levels as possible.

        Each level has at most `branching_factor` centres.
        """
        num_levels = max(1, ceil(log(num_cells, branching_factor)))
        rng, quantizer = np.random.default_rng(0), cls([])
        for _ in range(num_levels):

            def compute_residuals(batch: pa.RecordBatch) -> np.ndarray:
                return quantizer._descend(extract_vectors(batch), 1)[1][:, 0]

            initial_centres = rng.normal(
                size=(ceil(num_cells ** (1 / num_levels)), dimensions)
            )
            initial_centres /= np.linalg.norm(initial_centres, axis=1, keepdims=True)
            centres = k_means(
                df, compute_residuals, [initial_centres], _QUANTIZER_PASSES
            )
            quantizer = cls([*quantizer.codebooks, centres])
        return quantizer

    @property
    def cells(self) -> int:
        """The total number of cells."""
        return int(np.prod([len(centres) for centres in self.codebooks]))

    def nearest_cells(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return up to `k` approximate nearest cells for each vector, using beam search."""
        batch_size = max(1, _ROUTING_BATCH // k)
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.vstack([self._descend(batch, k)[0] for batch in batches])

    def _descend(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.arange(len(vectors))[:, None]
        cell_ids = np.zeros_like(row_idx)
        residuals = vectors[:, None]
        for centres in self.codebooks:
            distances = squared_distances(residuals, centres).reshape(len(vectors), -1)
            parent, child = np.divmod(
                top_k_indices(-distances, beam_width), len(centres)
            )
            cell_ids = cell_ids[row_idx, parent] * len(centres) + child
            residuals = residuals[row_idx, parent] - centres[child]
        return cell_ids, residuals
