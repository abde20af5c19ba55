"""How to fill sequences of a fixed size from a histogram of piece lengths, with little left over.

The classic cutting-stock method: a linear program decides how often to use each filling pattern, and
a knapsack over the program's prices finds the next pattern worth adding. Work depends on the number
of different lengths, not on the number of pieces, so callers count lengths in a coarse unit.
"""

from __future__ import annotations

import numpy as np

Pattern = dict[int, int]


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The pattern of at most ``size`` units with the highest total price, by dynamic programming."""
    best = np.zeros(size + 1)
    taken = np.full(size + 1, -1)
    fits = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        best[room] = best[room - 1]
        if k := fits[room]:
            value = best[room - lengths[:k]] + prices[:k]
            i = int(value.argmax())
            if value[i] > best[room] + 1e-12:
                best[room], taken[room] = value[i], i
    counts, room = np.zeros(len(lengths)), size
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= lengths[taken[room]]
    return best[size], counts


def relaxed_patterns(
    lengths: np.ndarray, demand: np.ndarray, size: int, gap: float = 0.002
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program by column generation.

    Returns the patterns (one row each, counts per length) and how often to use each, a fraction. Stops
    when the number of sequences is within ``gap`` of the bound that the prices prove.
    """
    repeats = size // lengths
    patterns = np.diag(repeats.astype(float))
    inverse = np.diag(1.0 / repeats)
    used = demand / repeats
    while True:
        prices = inverse.sum(axis=0)
        value, entering = _best_pattern(lengths, prices, size)
        if value <= 1 + gap:
            return patterns, used
        direction = inverse @ entering
        ratio = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(ratio.argmin())
        step = ratio[leaving]
        used = np.maximum(used - step * direction, 0)
        used[leaving] = step
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving] = pivot
        patterns[leaving] = entering


def _fullest(left: dict[int, int], size: int) -> Pattern:
    """The longest piece left, and with it the available pieces that fill the sequence best."""
    longest = max(left)
    chosen, room = {longest: 1}, size - longest
    reachable, steps = 1, []
    for length in sorted((n for n in left if n <= room), reverse=True):
        for _ in range(min(left[length] - (length == longest), room // length)):
            grown = (reachable | reachable << length) & ((1 << room + 1) - 1)
            if grown == reachable:
                break
            steps.append((length, reachable))
            reachable = grown
        if reachable >> room & 1:
            break
    total = reachable.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def fill_sequences(histogram: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Patterns and how often each is used, so that every piece of ``histogram`` is placed once.

    The program's fractions are rounded down; what they leave, at most a few pieces for each pattern,
    fills further sequences one by one.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    if not left:
        return []
    lengths = np.array(sorted(left))
    patterns, used = relaxed_patterns(lengths, np.array([left[n] for n in lengths], float), size)
    plan: list[tuple[Pattern, int]] = []
    for counts, times in zip(patterns, np.floor(used + 1e-6).astype(int), strict=True):
        pattern = {int(lengths[i]): int(counts[i]) for i in np.flatnonzero(counts)}
        times = min([int(times), *(left.get(n, 0) // c for n, c in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for n, c in pattern.items():
                left[n] -= c * times
    left = {n: c for n, c in left.items() if c}
    while left:
        pattern = _fullest(left, size)
        times = min(left[n] // c for n, c in pattern.items())
        plan.append((pattern, times))
        for n, c in pattern.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return plan
