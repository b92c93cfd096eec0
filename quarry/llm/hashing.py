"""Hashes of the words of many texts at once, for sketches and fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_values(between: bytes) -> np.ndarray:
    """A random number per byte; 0 for those that stand ``between`` words."""
    values = np.random.default_rng(9).integers(1, 2**63, 256).astype(np.uint64)
    values[list(between)] = 0
    return values


def _byte_values() -> np.ndarray:
    """A random number per byte of a word, the same for A-Z and a-z; 0 for bytes between words."""
    values = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
    between = [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
    upper = values[ord("a") : ord("z") + 1].copy()
    values[between] = 0
    values[ord("A") : ord("Z") + 1] = upper
    return values


BYTE_VALUES = _byte_values()
# The same for texts that are compared byte by byte.
ALL_BYTE_VALUES = np.random.default_rng(8).integers(1, 2**63, 256).astype(np.uint64)


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    """``factor`` to the powers 0 to n - 1, kept for the next call unless there are very many."""
    if factor not in _KEPT or len(_KEPT[factor]) < n:
        made = np.full(max(n, 1 << 19), factor)
        made[0] = 1
        made = np.cumprod(made, dtype=np.uint64)
        if n > 1 << 19:
            return made
        _KEPT[factor] = made
    return _KEPT[factor][:n]


_KEPT: dict[np.uint64, np.ndarray] = {}


def word_hashes(texts: Sequence[str], byte_values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words in each text.

    Words are runs of bytes with a value other than 0; a line feed must have 0. By default these are
    digits, letters and characters outside ASCII, with A-Z like a-z. A word's hash is the polynomial
    of its bytes, taken from running sums over all bytes.
    """
    data = "\n".join([*texts, ""]).encode("utf-8", "surrogatepass")
    values = byte_values[np.frombuffer(data, np.uint8)]
    in_word = values != 0
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(_FACTOR, len(values)), _powers(_INVERSE, len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers, dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    sizes = np.fromiter((len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts), np.int64, len(texts))
    return hashes, np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0)


def run_hashes(hashes: np.ndarray, n_words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``length`` words within a text, and the number of runs in each.

    A text with fewer words, but not none, is one run.
    """
    end = np.repeat(np.cumsum(n_words), n_words)
    at = np.arange(len(hashes))
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(length):
        following = np.zeros(len(hashes), np.uint64)
        following[: len(hashes) - k] = hashes[k:]
        runs = runs * _FACTOR + np.where(at + k < end, following, np.uint64(0))
    kept = (at + length <= end) | (at == end - np.repeat(n_words, n_words))
    return mixed(runs[kept]), np.where(n_words > 0, np.maximum(n_words - length + 1, 1), 0)


def polynomial_sums(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any piece of ``data`` follows.

    The polynomial of the bytes from a to b is ``(sums[b] - sums[a]) * inverses[a]``.
    """
    values = ALL_BYTE_VALUES[np.frombuffer(data, np.uint8)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_FACTOR, len(values)), dtype=np.uint64)])
    return sums, _powers(_INVERSE, len(values) + 1)


def batches_of(texts: Sequence[str], characters: int = 250_000) -> list[slice]:
    """Slices of consecutive texts of about so many characters, a longer text alone."""
    slices, begin, held = [], 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > characters:
            slices.append(slice(begin, i))
            begin, held = i, 0
        held += len(text)
    return [*slices, slice(begin, len(texts))] if len(texts) else []
