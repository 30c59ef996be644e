"""Euclidean locality-sensitive hashing by 2-stable projections (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004)."""

from dataclasses import dataclass, field
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np

from wordtide.llm.arrays import mix64

# Cell width as a multiple of the distance between two vectors at the similarity threshold.
CELL_WIDTH_FACTOR = 4
MIN_CELL_WIDTH = 0.01
MIN_PROJECTIONS = 4
# Quantization makes every product and sum in a projection exact, so all tasks map a vector to the same cell.
VECTOR_QUANTIZATION_SCALE = 2.0**24
DIRECTION_QUANTIZATION_SCALE = 2.0**12


def collision_probability(distance: float, cell_width: float) -> float:
    """Return the probability that one quantized projection maps two points ``distance`` apart to the same cell."""
    if distance == 0:
        return 1.0
    ratio = cell_width / distance
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


@dataclass(frozen=True)
class ProjectionTables:
    """LSH tables for unit vectors. Each key combines ``n_projections`` cells ``floor((a . v + b) / cell_width)``."""

    cell_width: float
    n_projections: int
    n_tables: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def sized_for(
        cls,
        min_cosine: float,
        false_negative_rate: float,
        n_vectors: int,
        max_false_positives: float,
    ) -> "ProjectionTables":
        """Size the tables to miss a pair at ``min_cosine`` with probability at most ``false_negative_rate``.

        In each table, a vector collides with at most about ``max_false_positives`` of ``n_vectors`` unrelated vectors.
        """
        if not (0 < min_cosine <= 1 and 0 < false_negative_rate < 1):
            raise ValueError(
                "the cosine must be above 0 and at most 1, and the chance of a miss between 0 and 1"
            )
        cell_width = max(CELL_WIDTH_FACTOR * sqrt(2 - 2 * min_cosine), MIN_CELL_WIDTH)
        p_near = collision_probability(1, CELL_WIDTH_FACTOR)
        p_far = collision_probability(sqrt(2), cell_width)
        n_projections = max(
            ceil(log(max_false_positives / max(n_vectors, 1)) / log(min(p_far, 0.5))),
            MIN_PROJECTIONS,
        )
        return cls(
            cell_width,
            n_projections,
            ceil(log(false_negative_rate) / log(1 - p_near**n_projections)),
        )

    def keys(
        self, unit_vectors: np.ndarray, table_indices: range | None = None
    ) -> np.ndarray:
        """Return each unit vector's bucket key in every table, or only in the consecutive ``table_indices``."""
        table_indices = range(self.n_tables) if table_indices is None else table_indices
        projection_slice = slice(
            table_indices.start * self.n_projections,
            table_indices.stop * self.n_projections,
        )
        directions, shifts, multipliers = (
            params[..., projection_slice]
            for params in self._functions(unit_vectors.shape[1])
        )
        projected = (
            np.round(unit_vectors * VECTOR_QUANTIZATION_SCALE)
            @ directions
            / (
                VECTOR_QUANTIZATION_SCALE
                * DIRECTION_QUANTIZATION_SCALE
                * self.cell_width
            )
        )
        cells = np.floor(projected + shifts).astype(np.int64).view(np.uint64)
        combined_hashes = (
            ((cells + multipliers) * multipliers)
            .reshape(len(unit_vectors), len(table_indices), self.n_projections)
            .sum(axis=2)
        )
        return mix64(combined_hashes).view(np.int64)

    def _functions(
        self, n_dimensions: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if n_dimensions not in self._drawn:
            rng = np.random.default_rng(n_dimensions)
            n_functions = self.n_projections * self.n_tables
            self._drawn[n_dimensions] = (
                np.round(
                    rng.standard_normal((n_dimensions, n_functions))
                    * DIRECTION_QUANTIZATION_SCALE
                ),
                rng.random(n_functions),
                rng.integers(0, 2**64, n_functions, np.uint64) | 1,
            )
        return self._drawn[n_dimensions]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize finite, non-zero rows to unit length in float64. Prescaling by a power of two prevents overflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
