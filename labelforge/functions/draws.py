"""Draws with replacement that every task can work out for its own rows."""

from __future__ import annotations

import math

import numpy as np

#: Places whose draws are counted together.
BLOCK = 1024


def class_draws(seed: tuple[int, ...], draws: int, classes: int) -> np.ndarray:
    """How many of ``draws`` fall on each of equally likely classes.

    Outcomes where a class is four standard deviations off its share are drawn again.
    """
    allowed = 4 * math.sqrt(draws / classes * (1 - 1 / classes))
    source = np.random.default_rng(seed)
    while True:
        found = source.multinomial(draws, np.full(classes, 1 / classes))
        if np.abs(found - draws / classes).max() <= allowed:
            return found


def times_drawn(seed: tuple[int, ...], draws: int, size: int, places: np.ndarray) -> np.ndarray:
    """How often each of ``places`` comes up in ``draws`` draws with replacement from ``size`` places.

    The draws are divided between halves of the places, then halves of these, each time by a
    binomial draw that depends on the seed and the half alone.  So tasks that hold different
    places agree with each other without exchanging anything, and all counts add up to ``draws``.
    """
    order = np.argsort(places, kind="stable")
    wanted, found = places[order], np.zeros(len(places), np.int64)
    open_parts = [(0, size, draws, 0, len(wanted))]
    while open_parts:
        low, high, n, first, last = open_parts.pop()
        if first == last or not n:
            continue
        source = np.random.default_rng((*seed, low, high))
        if high - low <= BLOCK:
            counts = source.multinomial(n, np.full(high - low, 1 / (high - low)))
            found[order[first:last]] = counts[wanted[first:last] - low]
            continue
        middle = (low + high) // 2
        left, cut = int(source.binomial(n, (middle - low) / (high - low))), first + int(np.searchsorted(wanted[first:last], middle))
        open_parts += [(low, middle, left, first, cut), (middle, high, n - left, cut, last)]
    return found
