"""Binary fuse filters: a static set of 64-bit keys in about nine bits each.

After Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). A key that was
put in is always found; another one is found with a probability of 1/256.
"""

from __future__ import annotations

import math

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.view(np.uint64) + np.uint64(int(seed) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _places(h: np.ndarray, slots: int, segment: int) -> np.ndarray:
    """Each key's three slots, in neighbouring segments (rows of the result)."""
    first = ((h >> np.uint64(32)) * np.uint64(slots - 2 * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """Return seed, segment length and fingerprints of a filter for distinct int64 ``keys``."""
    n = max(2, len(keys))
    segment = 1 << min(18, int(math.log(n) / math.log(3.33) + 2.25))
    capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    slots = (max(1, math.ceil(capacity / segment) - 2) + 2) * segment
    for seed in range(1, 1000):
        h = _mixed(keys, seed)
        places = _places(h, slots, segment)
        uses = np.bincount(places.ravel(), minlength=slots)
        who = np.zeros(slots, np.int64)  # xor of the keys in a slot: the key itself where one is left
        for row in places:
            np.bitwise_xor.at(who, row, np.arange(len(keys)))
        order, left = [], len(keys)
        while len(alone := np.flatnonzero(uses == 1)):
            chosen, at = np.unique(who[alone], return_index=True)
            order.append((chosen, alone[at]))
            left -= len(chosen)
            for row in places[:, chosen]:
                np.subtract.at(uses, row, 1)
                np.bitwise_xor.at(who, row, chosen)
        if left:
            continue
        prints, table = _prints(h), np.zeros(slots, np.uint8)
        for chosen, slot in reversed(order):
            others = np.bitwise_xor.reduce(table[places[:, chosen]], axis=0) ^ table[slot]
            table[slot] = prints[chosen] ^ others
        return seed, segment, table.tobytes()
    raise ValueError("no filter found: the keys must be distinct")


def contains(keys: np.ndarray, seed: int, segment: int, fingerprints: bytes) -> np.ndarray:
    """Whether each key may be in the filter."""
    table = np.frombuffer(fingerprints, np.uint8)
    h = _mixed(keys, seed)
    return np.bitwise_xor.reduce(table[_places(h, len(table), segment)], axis=0) == _prints(h)
