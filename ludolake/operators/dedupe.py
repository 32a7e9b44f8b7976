"""Deduplication and duplicate reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.skew import explode_repeat_counts, split_repeat_counts


def keep_best(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key according to `order_by`, a SQL ordering with no ties, such as 'score DESC, id'.

    Null keys are grouped together. Spark applies the limit within each input partition before the shuffle, so hot
    keys add no extra cost.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def keep_first(
    df: DataFrame, dedupe_keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Deduplicate on each key in sequence, keeping the earliest row per key value at each step."""
    for key in dedupe_keys:
        df = keep_best(df, [key], order_by)
    return df


def count_dropped_duplicates(
    df: DataFrame, dedupe_keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return a single row_count of the rows `keep_first` would drop, reading only the key and ordering columns."""
    deduped_df = df.select(
        order_by, *dedupe_keys, F.lit(0).cast("bigint").alias("beaten")
    )
    for key in dedupe_keys:
        first_row = F.min(F.struct(order_by, *dedupe_keys))
        dropped_count = F.sum(F.col("beaten") + 1) - 1
        deduped_df = (
            deduped_df.groupBy(key)
            .agg(first_row.alias("first"), dropped_count.alias("beaten"))
            .select("first.*", "beaten")
        )
    return deduped_df.selectExpr("coalesce(sum(beaten), 0) AS row_count")


def drop_exact_duplicates(df: DataFrame, order_by: str = "seq") -> DataFrame:
    """Deduplicate on all columns except `order_by`, keeping the earliest row and adding the group size as `copies`."""
    groups_df = df.groupBy(df.drop(order_by).columns).agg(
        F.min(order_by).alias(order_by), F.count("*").alias("copies")
    )
    return groups_df.select(*df.columns, "copies")


def find_duplicate_groups(
    df: DataFrame, ignore_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group of rows that are identical apart from `ignore_columns`, with its size as `copies`."""
    return (
        df.groupBy(df.drop(*ignore_columns).columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def find_duplicate_rows(df: DataFrame, ignore_columns: Sequence[str] = ()) -> DataFrame:
    """Return every row in the groups reported by `find_duplicate_groups`, with `copies`, in a single scan.

    Identical rows are pre-aggregated before the shuffle, so the task handling a group receives only one row per value
    of the ignored columns (for example, one per poll). The counts are then expanded back into rows across many tasks.
    """
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_times"))
    totals_df = counts_df.withColumn(
        "copies",
        F.sum("_times").over(Window.partitionBy(df.drop(*ignore_columns).columns)),
    )
    return explode_repeat_counts(
        split_repeat_counts(totals_df.filter("copies > 1"), "_times")
    )
