"""Plan sequence packing from a histogram of chunk lengths, so planning cost is independent of corpus size.

A *pattern* is a combination of lengths that fills a sequence exactly. Non-negative least squares finds the repeat
count for each pattern that best matches the histogram. See Krell et al., "Efficient sequence packing without
cross-contamination", 2021.
"""

import bisect
import math
from collections import Counter

import numpy as np

from shelfmargin.llm import ragged

PackingPlan = list[tuple[Counter, int]]

_ROUNDS = 30
_STEPS_PER_ROUND = 100


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return a packing plan as (chunk lengths, number of sequences) pairs.

    ``histogram[n]`` is the number of chunks of length n, up to the sequence length. Each chunk gets exactly one slot.
    """
    patterns = enumerate_patterns(histogram)
    plan, residual = _round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    return plan + _best_fit_decreasing(residual)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths, one per column, sorted descending and zero-padded."""
    capacity = len(histogram) - 1
    longest = np.arange(math.ceil(capacity / 3), capacity + 1)
    min_second = (capacity - longest + 1) // 2
    num_choices = np.minimum(longest, capacity - longest) - min_second + 1
    first = np.repeat(longest, num_choices)
    second = ragged.concat_ranges(min_second, num_choices)
    patterns = np.stack((first, second, capacity - first - second))
    return patterns[:, ((histogram[patterns] > 0) | (patterns == 0)).all(axis=0)]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the squared error between the planned slots and the histogram.

    This is an active-set method. For each length, every round activates the pattern that would reduce the error most
    steeply, then takes accelerated projected gradient steps on the active set. The solution is sparse, so rounding
    adds little error.
    """
    repeats = np.zeros(patterns.shape[1])
    # Deterministic jitter breaks ties between equally good patterns.
    jitter = 1 + 1e-6 * ragged.mix64(np.arange(len(repeats))) / 2.0**64
    for _ in range(_ROUNDS):
        active = repeats > 0
        gain = (
            _shortfall(patterns[:, active], repeats[active], histogram)[patterns].sum(
                axis=0
            )
            * jitter
        )
        best_gain = np.full(len(histogram), 1e-6)
        for lengths in patterns:
            np.maximum.at(best_gain, lengths, gain)
        active |= (gain >= best_gain[patterns]).any(axis=0) | (patterns[2] == 0)
        repeats[active] = _optimize_repeat_counts(
            patterns[:, active], repeats[active], histogram
        )
    return repeats


def _shortfall(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - sum(
        np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
    )
    residual[0] = 0
    return residual


def _optimize_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    length_counts = -_shortfall(
        patterns, np.ones(len(repeats)), np.zeros_like(histogram)
    )
    # The Hessian's row sums bound it from above, so using their inverses as step sizes cannot overshoot.
    step_size = 1 / length_counts[patterns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_STEPS_PER_ROUND):
        updated = np.maximum(
            lookahead
            + step_size
            * _shortfall(patterns, lookahead, histogram)[patterns].sum(axis=0),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, list[int]]:
    """Round the repeat counts, capped by the available chunks. Return the plan and the residual histogram."""
    plan, residual = [], histogram.tolist()
    selected = np.flatnonzero(repeats >= 0.5)
    for idx in selected[np.argsort(-patterns[0, selected], kind="stable")]:
        lengths = Counter(length for length in patterns[:, idx].tolist() if length)
        if count := min(
            int(repeats[idx] + 0.5),
            *(residual[length] // copies for length, copies in lengths.items()),
        ):
            plan.append((lengths, count))
            for length, copies in lengths.items():
                residual[length] -= count * copies
    return plan, residual


def _best_fit_decreasing(histogram: list[int]) -> PackingPlan:
    """Pack chunks longest first into the tightest-fitting sequence. Identical sequences are filled as a group."""
    capacity = len(histogram) - 1
    bins = [(capacity, Counter(), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free, lengths, count = bins.pop(
                bisect.bisect_left(bins, length, key=_remaining_capacity)
            )
            per_bin = min(free // length, remaining)
            filled = min(count, remaining // per_bin)
            remaining -= filled * per_bin
            bisect.insort(
                bins,
                (free - per_bin * length, lengths + Counter({length: per_bin}), filled),
                key=_remaining_capacity,
            )
            if count > filled:
                bisect.insort(
                    bins, (free, lengths, count - filled), key=_remaining_capacity
                )
    return [(lengths, count) for _, lengths, count in bins if lengths]


def _remaining_capacity(sequences: tuple[int, Counter, int]) -> int:
    return sequences[0]
