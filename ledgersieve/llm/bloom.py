"""A size-bounded, array-backed Bloom filter for hashes that only exist inside a task."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.sieve import HASH_BIT_OFFSETS, build_bloom_words

# 32 MiB. Overfilling the filter only sends more false positives to the join.
_MAX_WORDS = 1 << 22
_WORDS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build the filter in Spark from a column of well-mixed 64-bit hashes."""
        num_words = min(1 << (df.count() * _WORDS_PER_KEY).bit_length(), _MAX_WORDS)
        nonzero_words = build_bloom_words(df, F.col(column), num_words).toArrow()
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of hashes that may be in the filter, with no false negatives."""
        words = self.words[hashes & (len(self.words) - 1)]
        positions = np.flatnonzero(words)
        for offset in HASH_BIT_OFFSETS:
            positions = positions[
                words[positions] >> (hashes[positions] >> offset & 63) & 1 == 1
            ]
        return positions
