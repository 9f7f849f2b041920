"""Polynomial hashes of byte spans, computed for whole blocks of texts at once.

A prefix hash gives the hash of any span from two array reads. Arithmetic is
modulo 2^64 over random byte values; every span hash passes a bit mixer. Equal
spans always hash alike. Callers that act on equality alone combine two
independent hashes (``second=True``) or compare the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_VALUES = tuple(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)) for base in _BASES)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    have = _POWERS.get(which)
    if have is None or len(have[0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        pair = []
        for factor in (_BASES[which], pow(_BASES[which], -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        have = (pair[0], pair[1])
        if size <= 1 << 22:
            _POWERS[which] = have
    return have


class PrefixHash:
    """Hashes of any span of one byte array."""

    def __init__(self, data: np.ndarray, second: bool = False):
        which = int(second)
        power, self._inverse = _powers(which, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[which][data] * power[: len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every span of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def text_blocks(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group texts into byte blocks of about a MiB; a longer text is a block of its own.

    Yields the index of the first text, the texts' bytes with one newline after
    each, and the start of every text plus the block's end. Null counts as empty.
    """
    first, size, held = 0, 0, []
    for i, text in enumerate([*texts, None]):
        text = text or b""
        if held and (i == len(texts) or size + len(text) > BLOCK_BYTES):
            data = np.frombuffer(b"\n".join([*held, b""]), dtype=np.uint8)
            starts = np.cumsum([0, *(len(t) + 1 for t in held)])
            yield first, data, starts
            first, size, held = i, 0, []
        held.append(text)
        size += len(text) + 1
