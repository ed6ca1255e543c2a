"""Hashed character n-grams of whole Arrow string columns, and linear models over them.

Texts are read as UTF-8 bytes with A-Z lower-cased.  Every run of ``size`` bytes is
one n-gram and falls into one of ``2 ** bits`` buckets.  A text's features are the
shares of its n-grams that each bucket holds, so a linear score is the mean of the
buckets' weights and needs no feature vector: columns are scored in slices of
bounded size, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 1 << 17


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes, and the start of each value with the end of the last.

    A null counts as an empty text.
    """
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


@dataclass(frozen=True)
class NgramSpace:
    """Which n-grams are read and into how many buckets they fall."""

    sizes: tuple[int, ...] = (4, 5)
    bits: int = 18

    def slices(self, data: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Every n-gram of the bytes, as (size, first position, position after the last, buckets)."""
        for size in self.sizes:
            last = len(data) - size + 1
            for low in range(0, last, _STEP):
                high = min(low + _STEP, last)
                piece = _LOWER[data[low : high + size - 1]].astype(np.uint64)
                mixed = np.full(high - low, size, np.uint64)
                for i in range(size):
                    mixed = (mixed + piece[i : i + high - low]) * np.uint64(0x9E3779B97F4A7C15)
                yield size, low, high, (mixed >> np.uint64(64 - self.bits)).astype(np.int32)

    def means(self, column: pa.Array, weights: np.ndarray) -> np.ndarray:
        """For each text and each column of ``weights`` (buckets x models), the mean weight of its n-grams.

        A text too short for any n-gram has mean zero.
        """
        data, starts = utf8(column)
        total = np.zeros((len(column), weights.shape[1]))
        count = np.zeros(len(column))
        for size, low, high, buckets in self.slices(data):
            ends = np.maximum(starts[:-1], starts[1:] - size + 1)
            first, after = np.clip(starts[:-1], low, high) - low, np.clip(ends, low, high) - low
            run = np.zeros((high - low + 1, weights.shape[1]))
            np.cumsum(weights[buckets], axis=0, out=run[1:])
            total += run[after] - run[first]
            count += after - first
        return total / np.maximum(count, 1)[:, None]

    def counts(self, text: str | None) -> np.ndarray:
        """How many n-grams of one text fall into each bucket."""
        data, _ = utf8(pa.array([text], pa.large_string()))
        found = np.zeros(1 << self.bits, np.int64)
        for *_, buckets in self.slices(data):
            found += np.bincount(buckets, minlength=len(found))
        return found


@dataclass(frozen=True)
class SparseRows:
    """Shares of n-grams by bucket, one row for each text: row i holds entries starts[i] to starts[i + 1]."""

    buckets: np.ndarray
    shares: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], space: NgramSpace) -> SparseRows:
        buckets, shares = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for text in texts:
            data, _ = utf8(pa.array([text], pa.large_string()))
            found = [np.unique(b, return_counts=True) for *_, b in space.slices(data)]
            held = np.concatenate([buckets[0], *(b for b, _ in found)])
            times = np.concatenate([shares[0], *(c for _, c in found)])
            buckets.append(held)
            shares.append((times / max(times.sum(), 1)).astype(np.float32))
        starts = np.cumsum([len(b) for b in buckets])
        joined = np.concatenate(buckets)
        buckets.clear()  # else both forms of both columns are held at once
        return cls(joined, np.concatenate(shares), starts)

    def totals(self, chosen: np.ndarray, buckets: int) -> np.ndarray:
        """The sum of the chosen rows' shares in each bucket."""
        total = np.zeros(buckets)
        for low in range(0, len(chosen), 400):
            part = chosen[low : low + 400]
            own = slice(self.starts[low], self.starts[low + len(part)])
            used = np.repeat(part, np.diff(self.starts[low : low + len(part) + 1]))
            total += np.bincount(self.buckets[own], self.shares[own] * used, buckets)
        return total


def fit_linear(
    rows: SparseRows,
    positive: np.ndarray,
    scale: np.ndarray,
    hinge: bool,
    passes: int = 20,
    batch: int = 400,
    decay: float = 1e-6,
    most_bias: float = np.inf,
) -> tuple[np.ndarray, float]:
    """Weights by bucket and a bias that separate the positive rows from the rest.

    Minimises squared hinge loss (a linear support vector machine) or logistic
    loss, both classes weighing the same, by steps over small batches with
    per-feature step sizes.  ``scale`` multiplies each bucket's share.  Rows of one
    class only give zero weights and a bias of that class's sign.  The bias never exceeds
    ``most_bias``: below zero, a row without known features isn't positive.
    """
    if positive.all() or not positive.any():
        return np.zeros(len(scale)), min(most_bias, 1.0 if len(positive) and positive.all() else -1.0)
    target = np.where(positive, 1.0, -1.0)
    balance = np.where(positive, 0.5 / positive.mean(), 0.5 / (~positive).mean())
    parts = (slice(low, low + _STEP) for low in range(0, len(rows.shares), _STEP))
    square = sum(float(((rows.shares[part] * scale[rows.buckets[part]]) ** 2).sum()) for part in parts)
    scale = scale / (np.sqrt(square / len(target)) + 1e-12)
    weights = np.zeros(len(scale) + 1)  # the bias is the last
    first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for done in range(passes):
        for low in range(0, len(target), batch):
            step, high = step + 1, min(low + batch, len(target))
            own = slice(rows.starts[low], rows.starts[high])
            buckets, owner = rows.buckets[own], np.repeat(np.arange(high - low), np.diff(rows.starts[low : high + 1]))
            values = rows.shares[own] * scale[buckets]
            margin = target[low:high] * (np.bincount(owner, values * weights[buckets], high - low) + weights[-1])
            slope = -2 * np.maximum(0, 1 - margin) if hinge else -1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope = slope * target[low:high] * balance[low:high] / (high - low)
            gradient = np.append(np.bincount(buckets, values * slope[owner], len(scale)), slope.sum()) + decay * weights
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            weights -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            if 2 * done >= passes:  # held back from the start, the weights settle on fewer features
                weights[-1] = min(weights[-1], most_bias)
    return weights[:-1] * scale, float(weights[-1])
