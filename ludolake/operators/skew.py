"""Skew-aware joins and helpers that balance work across tasks, even when one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ludolake.operators.shape import columns_of_type, union_all
from ludolake.runtime import checkpointed, concurrently, get_shuffle_partitions

# Any key outside the 10,000 most frequent holds less than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
ROWS_PER_SLICE = 5_000
# In a many-to-many join, two salt buckets of this size produce 10,000 rows.
ROWS_PER_CELL = 100

MAX_BROADCAST_BYTES = 64 * 2**20


def lookup_join(
    many: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join to a lookup table with one row per key, letting adaptive query execution (AQE) split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and a table just deduplicated
    on the join key would skip its shuffle. Adding the key's hash to the join keys forces one. Null keys never
    match, so those rows are distributed by their `spread_by` columns instead of landing in one partition.
    """
    null_salt_sql = "".join(
        f", if(isnull(`{key}`), `{name}`, NULL)" for name in spread_by
    )
    many = many.selectExpr("*", f"xxhash64(`{key}`{null_salt_sql}) AS _hash")
    lookup_df = lookup_df.withColumn("_hash", F.xxhash64(key))
    return many.join(lookup_df, ["_hash", key], how).drop("_hash")


def join_sliced(
    few: DataFrame,
    many: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    counted_in: str | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Join `few` (a handful of rows per key) to `many`, salting the hot keys.

    AQE cannot split the right side of a left join, so this salts manually, and only the keys that need it.
    `spread_by` names columns of `many` that vary within a key. If `few` was aggregated from `many`,
    `counted_in` names its row count column, which avoids recounting.
    """
    many = many.filter(F.col(key).isNotNull())
    salts_per_key = F.least(
        F.ceil(F.col("count") / rows_per_slice),
        F.lit(4 * get_shuffle_partitions(many.sparkSession)),
    )
    key_counts = (
        few.groupBy(key).agg(F.sum(counted_in).alias("count"))
        if counted_in
        else many.groupBy(key).count()
    )
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, salts_per_key.alias("_slices"))
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    # Hashing the partition ID also spreads out identical rows. Unlike a random number or a row's position, it is
    # stable across task retries.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *spread_by), num_salts)
    replicated = few.join(hot_keys, key, "left").withColumn("_slice", all_salts)
    salted = (
        many.join(hot_keys, key, "left")
        .withColumns({"_slice": row_salt, "_matched": F.lit(True)})
        .drop("_slices")
    )
    joined = replicated.join(salted, [key, "_slice"], how)
    # A hot key always has matches, so an empty salt bucket must not produce an unmatched row.
    return joined.filter(F.col("_matched") | F.isnull("_slices")).drop(
        "_slice", "_slices", "_matched"
    )


def _can_broadcast(df: DataFrame, most_bytes: int) -> bool:
    """Check that broadcasts are enabled and `df` fits. Measures it, as planner estimates are unreliable after joins."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    variable_width_cols = columns_of_type(
        df, StringType | BinaryType | ArrayType | MapType | StructType
    )
    lengths = (
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    )
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 4)}L", *lengths])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= most_bytes


def join_to_many(
    few: DataFrame,
    many: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    counted_in: str | None = None,
    most_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join like `join_sliced`, but broadcast `few` if it is small enough, to avoid shuffling `many`.

    All columns of `few` are computed to measure its size, so select only the needed ones first.
    """
    few = checkpointed(few)
    if not _can_broadcast(few, most_bytes):
        return join_sliced(few, many, key, spread_by, how, counted_in)
    matched = F.broadcast(few).join(many, key)
    # Spark cannot broadcast the preserved side of an outer join, so the unmatched rows are found separately.
    return (
        matched
        if how == "inner"
        else union_all(matched, few.join(many.select(key).distinct(), key, "anti"))
    )


def broadcast_if_small(
    df: DataFrame, most_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if its measured size is at most `most_bytes`."""
    return F.broadcast(df) if _can_broadcast(df, most_bytes) else df


def salted_full_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Full outer join on a non-null key that may be skewed on both sides. AQE cannot split this kind of join.

    Each hot key gets a 2D salt grid proportional to its two row counts. Left rows are replicated across one grid row
    and right rows across one grid column, so every pair joins exactly once and the work is spread over the cells.
    """
    spark = left.sparkSession
    side_cols = ("_left", "_right")
    num_partitions = get_shuffle_partitions(spark)
    # Checkpoint so that row IDs, and therefore salts, are stable across task retries.
    left, right = concurrently(
        spark,
        *(
            partial(
                checkpointed, df.withColumn(side_col, F.monotonically_increasing_id())
            )
            for df, side_col in zip((left, right), side_cols)
        ),
    )

    def get_num_salts(count_col: str, other_count_col: str) -> Column:
        proportional = F.sqrt(
            4
            * num_partitions
            * F.col(count_col)
            / F.greatest(other_count_col, F.lit(1))
        )
        return F.greatest(
            F.ceil(
                F.least(
                    proportional,
                    F.col(count_col) / rows_per_cell,
                    F.lit(4 * num_partitions),
                )
            ),
            F.lit(1),
        )

    key_counts = (
        union_all(left.select(key, "_left"), right.select(key, "_right"))
        .groupBy(key)
        .agg(*(F.count(side_col).alias(side_col) for side_col in side_cols))
    )
    join_cost = (F.col("_left") + 1.0) * (F.col("_right") + 1.0)
    hot_keys = (
        key_counts.filter(F.greatest(*side_cols) > rows_per_cell)
        .orderBy(join_cost.desc(), key)
        .limit(MAX_HOT_KEYS)
    )
    grid = F.struct(
        get_num_salts(*side_cols).alias("rows"),
        get_num_salts(*reversed(side_cols)).alias("columns"),
    ).alias("_grid")
    grids = broadcast_if_small(
        checkpointed(
            hot_keys.select(key, grid, (F.least(*side_cols) > 0).alias("_is_paired"))
        )
    )
    grid_rows, grid_cols = (
        F.coalesce(f"_grid.{name}", F.lit(1)) for name in ("rows", "columns")
    )

    def replicate_to_cells(
        df: DataFrame,
        side_col: str,
        first_cell: Column,
        step: Column,
        num_cells: Column,
    ) -> DataFrame:
        cell = F.explode(
            F.sequence(first_cell, first_cell + (num_cells - 1) * step, step)
        )
        replicated = (
            df.join(grids, key, "left")
            .withColumn("_cell", cell)
            .withColumn(side_col, F.col("_is_paired"))
        )
        # An explicit partition count stops AQE from coalescing these small partitions, which fan out in the join.
        return replicated.drop("_grid", "_is_paired").repartition(
            num_partitions, key, "_cell"
        )

    joined = replicate_to_cells(
        left,
        "_left",
        F.pmod(F.xxhash64("_left"), grid_rows) * grid_cols,
        F.lit(1),
        grid_cols,
    ).join(
        replicate_to_cells(
            right,
            "_right",
            F.pmod(F.xxhash64("_right"), grid_cols),
            grid_cols,
            grid_rows,
        ),
        [key, "_cell"],
        "full",
    )
    # If a hot key exists on both sides, each of its rows matches in some cell, so drop the unmatched replicas.
    is_paired = [F.coalesce(side_col, F.lit(False)) for side_col in side_cols]
    return joined.filter(is_paired[0] == is_paired[1]).drop("_cell", *side_cols)


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is in the single-column `keys_df`, which is usually small enough to avoid a shuffle.

    An anti-join is not used because Catalyst would push it below the steps that built `df` and shuffle wider rows.
    """
    flagged_keys = broadcast_if_small(
        checkpointed(keys_df.withColumn("_unwanted", F.lit(True)))
    )
    return (
        df.join(flagged_keys, keys_df.columns, "left")
        .filter(F.isnull("_unwanted"))
        .select(df.columns)
    )


def split_repeat_counts(
    df: DataFrame, count_col: str, chunk_size: int = ROWS_PER_SLICE
) -> DataFrame:
    """Split each row's repeat count into rows with a `portion` of at most `chunk_size`, and repartition evenly."""
    exploded = df.withColumn(
        "_before",
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk_size))),
    )
    chunks = exploded.withColumn(
        "portion",
        F.least(F.col(count_col) - F.col("_before"), F.lit(chunk_size)).cast("int"),
    )
    # An explicit partition count stops AQE from coalescing these small partitions, which fan out when exploded.
    return chunks.drop("_before", count_col).repartition(
        get_shuffle_partitions(df.sparkSession)
    )


def explode_repeat_counts(df: DataFrame) -> DataFrame:
    """Repeat each row `portion` times, or once if `portion` is null."""
    return df.withColumn(
        "portion", F.explode_outer(F.array_repeat(F.lit(True), "portion"))
    ).drop("portion")
