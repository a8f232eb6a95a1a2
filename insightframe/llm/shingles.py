"""Sets of word shingles as 64-bit digests, and their SuperMinHash signatures, in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from insightframe.llm.pieces import text_batches

WORDS = 5  # in a shingle
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3  # odd, so that its powers can be divided by, modulo 2**64
CHUNK = 100_000  # shingles whose permutations are held at once


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all others (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte a random digest, equal for both cases of A to Z, and whether it is white space."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return values, space


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def word_digests(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words of all texts in a row, and the number of words of each text."""
    values, space = _byte_tables()
    size = 1 << 18
    up, down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
    texts = list(texts)
    counts = np.zeros(len(texts), np.int64)
    digests = [np.empty(0, np.uint64)]
    for parts in text_batches(texts, size // 2):
        data = np.frombuffer(b" ".join([b"", *(text for _, text in parts), b""]), np.uint8)
        if len(data) > len(up):
            up, down = _powers(BASE, len(data)), _powers(pow(BASE, -1, 2**64), len(data))
        edges = np.flatnonzero(np.diff(space[data]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        before = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=before[1:])
        digests.append(mix((before[ends] - before[starts]) * down[starts]))
        borders = np.cumsum([1 + len(text) for _, text in parts])
        np.add.at(counts, [row for row, _ in parts], np.diff(np.searchsorted(starts, borders), prepend=0))
    return np.concatenate(digests), counts


def shingle_sets(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; shorter texts are one shingle, empty ones none."""
    words, counts = word_digests(texts)
    factors = mix(np.arange(1, WORDS + 1, dtype=np.uint64))
    n = max(0, len(words) - WORDS + 1)
    shingles = mix(sum((words[k : k + n] * factors[k] for k in range(WORDS)), np.zeros(n, np.uint64)))
    start = 0
    for count in counts.tolist():
        if count >= WORDS:
            yield np.unique(shingles[start : start + count - WORDS + 1])
        elif count:
            whole = (words[start : start + count] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.empty(0, np.uint64)
        start += count


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row a set; rows of empty sets are 0.

    Each element draws a random permutation of the slots and offers the slot in place ``j`` the
    value ``j`` plus a random fraction. As places later in the permutation only offer larger
    values, a set is done once every slot holds one.
    """
    result = np.zeros((len(sets), slots), np.uint64)
    sizes = np.array([len(s) for s in sets], np.int64)
    part = np.cumsum(sizes) // CHUNK
    for chunk in np.unique(part):
        rows = np.flatnonzero((part == chunk) & (sizes > 0))
        if len(rows):
            result[rows] = _signatures(np.concatenate([sets[i] for i in rows]), sizes[rows], slots)
    return result


def _signatures(elements: np.ndarray, sizes: np.ndarray, slots: int) -> np.ndarray:
    empty = np.uint64(2**64 - 1)
    least = np.full((len(sizes), slots), empty)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
    for j in range(slots):
        draw = mix(elements + np.uint64((j + 1) * int(GOLDEN) % 2**64))
        other = j + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots - j)).astype(np.int64)
        row = np.arange(len(elements))
        slot = places[row, other]
        places[row, other] = places[:, j]
        np.minimum.at(flat, owner * slots + slot, (np.uint64(j) << np.uint64(32)) | (draw >> np.uint64(32)))
        open_sets = (least == empty).any(axis=1)
        if not open_sets.any():
            break
        stay = open_sets[owner]
        if not stay.all():
            elements, owner, places = elements[stay], owner[stay], places[stay]
    return least
