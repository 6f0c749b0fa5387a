"""Seeded random draws that do not depend on partitioning or row order.

``rand(seed)`` depends on how rows are split into partitions, so a re-run on a
different cluster would draw differently.  Here every draw is a hash of the
seed, a purpose label and the row's key, mapped to [0, 1).  The same inputs
always give the same draws, on any number of executors.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _as_col(c):
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A uniform draw in [0, 1) determined by (seed, purpose, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_as_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def poisson(seed: int, purpose: str, *keys) -> Column:
    """A Poisson draw with mean 1: how many cumulative probabilities a uniform draw reaches."""
    u = uniform(seed, purpose, *keys)
    reached = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(n + 1)) for n in range(18)]
    return sum(((u >= p).cast("int") for p in reached[1:]), (u >= reached[0]).cast("int"))


def choose(values, seed: int, purpose: str, *keys) -> Column:
    """One element of ``values`` (a Python list or an array column), uniformly."""
    arr = F.array(*[F.lit(v) for v in values]) if isinstance(values, (list, tuple)) else values
    idx = F.floor(uniform(seed, purpose, *keys) * F.size(arr)).cast("int")
    return F.element_at(arr, idx + 1)


def sample_indices(n: Column, k: Column, seed: int, purpose: str, *keys) -> Column:
    """``k`` distinct indices drawn uniformly from 0..n-1, as an array<int>.

    Robert Floyd's algorithm: one pass over j = n-k .. n-1 that adds either a
    fresh draw t in 0..j or, when t was already taken, j itself.  Each k-subset
    is equally likely and the work is O(k^2) per row, independent of n, so no
    row ever needs all n candidates.  Returns an empty array when k <= 0.
    """
    n = n.cast("int")
    k = F.least(k.cast("int"), n)

    def step(acc, j):
        t = F.floor(uniform(seed, purpose, *keys, j) * (j + 1)).cast("int")
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(F.concat(acc, F.array(t)))

    empty = F.array().cast("array<int>")
    return F.when(
        k > 0,
        F.aggregate(F.sequence(n - k, n - 1), empty, step),
    ).otherwise(empty)
