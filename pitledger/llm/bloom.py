"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is broadcast and capped at 32 MiB. Exceeding its capacity raises the false positive
# rate, so more rows reach the join, but there are never false negatives.
_MIN_BITS, _MAX_BITS = 2**20, 2**28
_NUM_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of well-mixed 64-bit hashes. Only false positives are possible."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, column: str, bits_per_key: int = 64) -> BloomFilter:
        """Build a filter from a hash column on the executors. Scans `df` twice.

        The false positive rate is about 1 in 70,000 at 64 bits per key, and 1 in 6 at 4 bits.
        """
        target_bits = 1 << (df.count() * bits_per_key).bit_length()
        num_bits = min(max(target_bits, _MIN_BITS), _MAX_BITS)
        probe_exprs = ", ".join(
            f"(({column} & {num_bits - 1}) + {probe} * shiftrightunsigned({column}, 32)) & {num_bits - 1}"
            for probe in range(_NUM_PROBES)
        )
        nonzero_words = (
            df.selectExpr(f"explode(array({probe_exprs})) AS bit")
            .groupBy(F.expr("int(bit div 64)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.uint64)
        words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        words = self.words.value
        hashes = hashes.view(np.uint64)
        indices = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            bit_indices = (hashes + probe * (hashes >> 32)) & (64 * len(words) - 1)
            hits = np.flatnonzero((words[bit_indices >> 6] >> (bit_indices & 63)) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices
