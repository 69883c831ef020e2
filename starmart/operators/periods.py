"""Steady periods of a series: the best division into stretches of one level."""

from __future__ import annotations

import numpy as np


def steady_periods(values: np.ndarray, least: int, penalty: float, tie: float = 1e-6) -> list[int]:
    """Where the periods of ``values`` start, the first at 0.

    A division costs the squared differences from each period's mean plus
    ``penalty`` per period, and no period is shorter than ``least``; a shorter
    series is one period. Of divisions at most ``tie`` dearer than the cheapest,
    the one with fewest periods counts, then the one whose periods start earliest.
    """
    size = len(values)
    if size < 2 * least:
        return [0]
    sums, squares = np.append(0.0, np.cumsum(values)), np.append(0.0, np.cumsum(np.square(values, dtype=float)))
    ends = np.arange(size + 1)

    def costs(start: int) -> np.ndarray:
        """Of one period from ``start`` to each possible end."""
        length = np.maximum(ends - start, 1)
        cost = squares - squares[start] - (sums - sums[start]) ** 2 / length + penalty
        return np.where(ends - start >= least, cost, np.inf)

    one = np.array([costs(i) for i in range(size + 1)])
    best = [one[:, size]]  # best[k][i]: cheapest division of the series from i on into k + 1 periods
    while (len(best) + 1) * least <= size:
        best.append((one + best[-1]).min(axis=1))
    limit = min(b[0] for b in best) + tie
    count = next(k for k, b in enumerate(best) if b[0] <= limit)
    starts, spent = [0], 0.0
    for rest in reversed(best[:count]):
        total = spent + one[starts[-1]] + rest
        start = int(np.argmax(total <= limit))
        spent += one[starts[-1], start]
        starts.append(start)
    return starts
