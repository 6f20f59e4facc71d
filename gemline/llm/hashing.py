"""Karp-Rabin hashes of word runs in numpy, modulo 2**64."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def spread(ids: np.ndarray) -> np.ndarray:
    """Word numbers spread over 64 bits, so that sums of them collide only by chance."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0x94D049BB133111EB)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` along the first axis, by doubling: two neighbouring runs make a longer one."""
    if len(words) < size:
        return words[:0]
    done, length = np.zeros((len(words) + 1, *words.shape[1:]), np.uint64), 0
    run, width, power = words, 1, _BASE
    while True:
        if size & width:
            m = len(words) - length - width + 1
            done = done[:m] * np.uint64(power) + run[length:length + m]
            length += width
        if length == size:
            return done
        run = run[:-width] * np.uint64(power) + run[width:]
        width *= 2
        power = power * power % (1 << 64)
