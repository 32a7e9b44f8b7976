"""Row numbering and top-k without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.shape import create_local_df
from ludolake.operators.skew import join_to_many
from ludolake.runtime import checkpointed


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a consecutive 1-based row number, `place`, and also return the row count. `order_by` must have no ties.

    Rows are range-partitioned and numbered within each partition; only per-partition statistics are collected. The
    checkpoint fixes the sampled range boundaries, so a retried task produces the same numbers.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_position")).collect()
    )
    cumulative_counts = list(
        accumulate((size for _, size, _ in partition_stats), initial=0)
    )
    offsets = create_local_df(
        df.sparkSession,
        [
            (partition_id, prior_rows + 1 - min_id)
            for (partition_id, _, min_id), prior_rows in zip(
                partition_stats, cumulative_counts
            )
        ],
        "_range int, _shift bigint",
    )
    row_number = (F.col("_position") + F.col("_shift")).alias("place")
    return (
        sorted_df.join(F.broadcast(offsets), "_range").select(row_number, *df.columns),
        cumulative_counts[-1],
    )


def number_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number rows like `number_rows`, restarting `place` for each non-null key. Handles arbitrarily skewed keys."""
    numbered, _ = number_rows(df, [key, *order_by])
    key_offsets = numbered.groupBy(key).agg(
        F.min("place").alias("_start"), F.count("*").alias("_rows")
    )
    joined = join_to_many(key_offsets, numbered, key, ["place"], counted_in="_rows")
    return joined.select(
        (F.col("place") - F.col("_start") + 1).alias("place"), *df.columns
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None,
) -> DataFrame:
    """Return the top `limit` rows per group, ranked in `place`. None keeps all rows and suits only small groups.

    Each input partition sends at most `limit` rows per group into the shuffle.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked if limit is None else ranked.filter(F.col("place") <= limit)


def trim_top(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the rows strictly below the `k`-th largest value of a column, adding that threshold as `cut`.

    Duplicates count separately. With fewer than `k` values, the minimum is the threshold. Scans `df` twice.
    """
    top_values = df.select(column).dropna().orderBy(F.desc(column)).limit(k)
    return df.withColumn("cut", top_values.agg(F.min(column)).scalar()).filter(
        F.col(column) < F.col("cut")
    )
