"""A size-limited Bloom filter for dropping rows with no join match before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BYTES = 32 * 2**20

# Offsets of the 6-bit hash fields that select which bits to set. The upper 32 bits select the block.
_BIT_FIELDS = (8, 14, 20, 26)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. Each hash sets bits in a single 64-bit block of `cells`."""

    cells: np.ndarray

    @staticmethod
    def of(hashes_df: DataFrame, most_bytes: int) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of hashes. Only the blocks are collected to the driver."""
        num_blocks = max(1, min(hashes_df.count() // 2, most_bytes // 8))
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        blocks_df = (
            hashes_df.toDF("hash")
            .groupBy(F.pmod(F.shiftright("hash", 32), F.lit(num_blocks)))
            .agg(F.bit_or(F.expr(mask_expr)))
        )
        indices, values = (column.to_numpy() for column in blocks_df.toArrow().columns)
        blocks = np.zeros(num_blocks, np.int64)
        blocks[indices] = values
        return BloomFilter(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in _BIT_FIELDS]
        )
        return self.cells[(hashes >> 32) % len(self.cells)] & masks == masks
