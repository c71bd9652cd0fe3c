"""A Bloom filter built with Spark and probed in tasks with NumPy arrays."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bitmap_construct_agg, col, explode, expr

N_PROBES = 4
BITS_PER_KEY = 64
# Between 128 KB and 32 MB. Exceeding the capacity only raises the false positive rate.
MIN_BITS, MAX_BITS = 1 << 20, 1 << 28
# The size of Spark's built-in bitmaps.
_BITMAP_BITS = 1 << 15


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter over well-mixed 64-bit hashes, with no false negatives and few false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, n_keys: int) -> "KeyFilter":
        """Build a filter from the `key` column, sized for about `n_keys` rows."""
        return cls.with_bits(
            keys_df,
            min(max(1 << (n_keys * BITS_PER_KEY).bit_length(), MIN_BITS), MAX_BITS),
        )

    @classmethod
    def with_bits(cls, keys_df: DataFrame, n_bits: int) -> "KeyFilter":
        """Build a filter of `n_bits` bits (a power of two) from the `key` column.

        The driver collects at most `n_bits` bits regardless of the row count.
        """
        if n_bits < _BITMAP_BITS or n_bits.bit_count() != 1:
            raise ValueError(
                f"a filter's size must be a power of two from {_BITMAP_BITS} up"
            )
        positions = (
            expr(f"(shiftrightunsigned(key, 32) + {probe} * (key & 4294967295))")
            for probe in range(N_PROBES)
        )
        positions_df = keys_df.select(
            explode(array(*(position % n_bits for position in positions))).alias(
                "place"
            )
        )
        bitmap = bitmap_construct_agg(col("place") % _BITMAP_BITS)
        bits = np.zeros((n_bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
        for bucket, bitmap_bytes in (
            positions_df.groupBy(expr(f"place div {_BITMAP_BITS}"))
            .agg(bitmap)
            .collect()
        ):
            bits[bucket] = np.frombuffer(bitmap_bytes, np.uint8)
        return cls(bits.ravel())

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned keys that may be in the filter."""
        mask = np.zeros(len(keys), bool)
        mask[self.passing(keys)] = True
        return mask

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned keys that may be in the filter."""
        indices = np.flatnonzero(self._is_set(keys >> 32))
        for probe in range(1, N_PROBES):
            candidates = keys[indices]
            indices = indices[
                self._is_set((candidates >> 32) + probe * (candidates & 0xFFFFFFFF))
            ]
        return indices

    def _is_set(self, positions: np.ndarray) -> np.ndarray:
        byte_values = self.bits[(positions >> 3 & len(self.bits) - 1).view(np.int64)]
        return (byte_values >> (positions.astype(np.uint8) & 7) & 1).view(bool)
