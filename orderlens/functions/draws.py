"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` can change with partitioning and task retries. A hash of the key does not,
so sampled data is reproducible on any cluster and safe to recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


class RowRandomGenerator:
    """Hash-based random values for each row. Each ``stream_name`` selects an independent random stream."""

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def bits(self, stream_name: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return F.xxhash64(F.xxhash64(F.lit(f"{self._seed}:{stream_name}")), *self._key)

    def uniform(
        self, stream_name: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        return (
            F.shiftrightunsigned(self.bits(stream_name), 11)
            / float(2**53)
            * (high - low)
            + low
        )

    def integer(
        self, stream_name: str, low: Column | int, high: Column | int
    ) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(stream_name), F.lit(high - low + 1)) + low

    def one_of(self, stream_name: str, options: Sequence[str]) -> Column:
        """Choose one of the options uniformly at random."""
        return F.get(
            F.lit(list(options)),
            self.integer(stream_name, 0, len(options) - 1).cast("int"),
        )

    def weighted(self, stream_name: str, weights: Mapping[str, float]) -> Column:
        """Choose a label with probability proportional to its weight."""
        if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
            raise ValueError(
                f"weights must not be negative and must add up to more than zero: {dict(weights)}"
            )
        *upper_bounds, total_weight = accumulate(weights.values())
        *labels, last_label = weights
        sample = self.uniform(stream_name, 0.0, float(total_weight))
        return F.coalesce(
            *(
                F.when(sample < bound, label)
                for label, bound in zip(labels, upper_bounds)
            ),
            F.lit(last_label),
        )
