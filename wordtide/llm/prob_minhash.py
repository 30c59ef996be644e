"""ProbMinHash (Ertl, IEEE TKDE 2020) and the probability Jaccard similarity that it estimates."""

import numpy as np

from wordtide.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_row_indices
from wordtide.llm.words import ShingleCounts


def compute_signatures(shingles: ShingleCounts, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature per text. Each register holds the shingle with the earliest arrival time.

    Every shingle seeds a Poisson process whose rate is its count, and each arrival is assigned to a random register.
    Two texts then match in a register with probability equal to their probability Jaccard similarity. A shingle's
    process stops once it passes the largest per-register minimum of its text, since later arrivals cannot update any
    register. A text with n shingles therefore needs O(n + m log m) arrivals for m registers rather than n * m. Each
    iteration advances all active processes in one vectorized step.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    keys = shingles.keys
    rates = shingles.counts
    text_idx = lengths_to_row_indices(np.diff(shingles.offsets))
    last_times, n_drawn = np.zeros(len(keys)), 0
    while len(keys):
        # Short texts need many arrivals per shingle, so grow the batch size geometrically.
        batch_size = n_drawn // 2 + 1
        random_bits = mix64(
            keys
            + GOLDEN_RATIO_64
            * np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
        )
        intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
        arrival_times = (
            last_times
            + (intervals.cumsum(axis=0) if batch_size > 1 else intervals) / rates
        )
        registers = text_idx * n_registers + (
            (random_bits & 0xFFFFFFFF) * np.uint64(n_registers) >> 32
        ).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        min_idx = np.flatnonzero(min_times[registers] == arrival_times)
        signatures[registers.ravel()[min_idx]] = keys[min_idx % len(keys)]
        active_idx = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(n_texts, n_registers).max(axis=1)[text_idx]
        )
        keys = keys[active_idx]
        rates = rates[active_idx]
        text_idx = text_idx[active_idx]
        last_times = arrival_times[-1][active_idx]
        n_drawn += batch_size
    return signatures.reshape(n_texts, n_registers)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-width LSH bands and hash each band together with its index."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for register in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = mix64(keys * GOLDEN_RATIO_64 + register)
    return keys.view(np.int64)


def probability_jaccard(
    shingles: ShingleCounts, left_idx: int, right_idx: int
) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    This is the sum over shared shingles i of ``1 / sum over all j of max(x_j / x_i, y_j / y_i)``, which reduces to
    set Jaccard similarity when no shingle repeats. After sorting by x / y, the maximum is the second term up to i
    and the first term after it, so cumulative sums give all denominators.
    """
    (left_keys, left_counts), (right_keys, right_counts) = shingles.of(
        left_idx
    ), shingles.of(right_idx)
    positions = right_keys.searchsorted(left_keys)
    is_shared = right_keys.take(positions, mode="clip") == left_keys
    x = left_counts[is_shared]
    y = right_counts[positions[is_shared]]
    order = (x / y).argsort()
    x, y = x[order], y[order]
    x_suffix_sum = left_counts.sum() - x.cumsum()
    y_prefix_sum = right_counts.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
