"""Words of a text and their hashes, shared by the operators that compare texts by words."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(text: bytes | None, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text: runs of bytes other than space, tab, LF, VT, FF and CR.

    ``lower`` folds A-Z first. A null or empty text has no words.
    """
    if not text:
        return np.empty(0, np.uint64)
    words = (text.lower() if lower else text).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sorting them gives a random order."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none if there are fewer words.

    A run's hash is the difference of two prefix sums of a polynomial in an odd
    number, scaled back to the run's start, so its cost doesn't depend on ``size``.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_ODD, len(hashes)), dtype=np.uint64)])
    return mixed((sums[size:] - sums[:-size]) * _powers(_INVERSE, count))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Owner of every hash: equal ranges of hashes, so that sorted ones fall into runs."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with a number appended if the table already has such a column."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in itertools.chain([name], (f"{name}_{i}" for i in itertools.count(1))) if n.lower() not in taken)
