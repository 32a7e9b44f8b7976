"""Surrogate key generation without a global counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 53 bits in total, so IDs stay exact in tools that store numbers as doubles.
_HASH_BITS = 45
_COUNTER_BITS = 8


def with_surrogate_key(
    df: DataFrame,
    key_column: str,
    natural_key: Sequence[str],
    hash_bits: int = _HASH_BITS,
) -> DataFrame:
    """Assign each row a unique, deterministic surrogate key in `key_column`. `natural_key` must be unique.

    The surrogate key is a hash of the natural key followed by a counter, because hash collisions are expected among
    billions of keys. Keys previously assigned by this function are preserved.
    """
    if key_column not in df.columns:
        df = df.withColumn(key_column, F.lit(None).cast("bigint"))
    key_hash = F.shiftrightunsigned(F.xxhash64(*natural_key), 64 - hash_bits)
    counter = (
        F.row_number().over(
            Window.partitionBy(key_hash).orderBy(
                F.asc_nulls_last(key_column), *natural_key
            )
        )
        - 1
    )
    return df.withColumn(
        key_column,
        F.coalesce(key_column, F.shiftleft(key_hash, _COUNTER_BITS) + counter),
    )
