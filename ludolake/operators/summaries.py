"""Exact summary statistics per group, for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in the memory of one task. Here values are
counted and then range-partitioned, so a large group spans many tasks, and only per-partition aggregates have
to be combined across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.flags import COMPARISON_DECIMALS
from ludolake.runtime import checkpointed

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY = ("n", "mean", "stddev", "min_value", "q1", "median", "q3", "max_value")

# A box plot's fences lie this many interquartile ranges outside the box.
IQR_MULTIPLIER = 1.5

_MAX_EXACT_DOUBLE_INT = 2**53


def _count_values_by_range(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None
) -> DataFrame:
    """Return each group's distinct values with their row count (`rows`) and range partition id (`range`)."""
    row_count = F.sum(weight) if weight else F.count("*")
    value_counts = (
        df.dropna(subset=keys)
        .groupBy(*keys, F.col(column).alias("exact"))
        .agg(row_count.alias("rows"))
    )
    # Range bounds are sampled, so checkpoint to give all downstream reads the same partitioning.
    partitioned = checkpointed(
        value_counts.repartitionByRange(*keys, "exact").withColumn(
            "range", F.spark_partition_id()
        )
    )
    return partitioned.withColumn("value", F.col("exact").cast("double"))


def _quantile(probability: float) -> Column:
    """Interpolate linearly between the values at the ranks just below and above probability * (n - 1)."""
    position = f"{probability}D * (max(n) - 1)"
    lower, upper = (
        f"max(value) FILTER (WHERE rank <= {func}({probability}D * (n - 1)))"
        for func in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def _summarize(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics per group from range-partitioned value counts.

    A value's zero-based `rank` is the number of rows in earlier partitions plus the preceding rows in its own.
    """
    value_counts = value_counts.withColumn(
        "weight", F.expr("if(value IS NULL, 0, rows)")
    )
    group_window = Window.partitionBy(*keys)
    range_stats = (
        value_counts.groupBy(*keys, "range")
        .agg(
            F.sum("weight").alias("size"), F.expr("sum(value * weight)").alias("total")
        )
        .select(
            *keys,
            "range",
            (F.sum("size").over(group_window.orderBy("range")) - F.col("size")).alias(
                "before_range"
            ),
            F.sum("size").over(group_window).alias("n"),
            F.try_divide(
                F.sum("total").over(group_window), F.sum("size").over(group_window)
            ).alias("centre"),
        )
    )
    range_window = (
        Window.partitionBy(*keys, "range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = value_counts.join(range_stats, [*keys, "range"]).withColumn(
        "rank",
        F.col("before_range") + F.sum("weight").over(range_window) - F.col("weight"),
    )
    sum_of_squares = "if(min(value) = max(value), 0, sum(weight * (value - centre) * (value - centre)))"
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.expr("least(greatest(max(centre), min(value)), max(value))").alias("mean"),
        F.expr(
            f"CASE WHEN max(n) > 1 THEN sqrt({sum_of_squares} / (max(n) - 1)) END"
        ).alias("stddev"),
        F.min("value").alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("value").alias("max_value"),
        F.expr("try_sum(exact * weight)").alias("total"),
        F.expr("coalesce(sum(rows - weight), 0)").alias("missing"),
        F.expr("sequence(min(range), max(range))").alias("ranges"),
    )


def describe(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute exact summary statistics of `column` per group.

    Returns n and, as doubles, mean, sample stddev, min_value, interpolated q1, median and q3, and max_value.
    `total` is summed without casting to double, so it is exact for decimals, and `missing` counts the nulls.
    Rows with a null key are dropped. An all-null group has n = 0 and null statistics. `weight` names a
    positive integer column of frequency weights.
    """
    return _summarize(_count_values_by_range(df, keys, column, weight), keys).drop(
        "ranges"
    )


def box_stats(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute summary statistics, box plot whiskers and outlier_count for each group with non-null values.

    Whiskers end at the most extreme values on or inside the fences, but never inside the box.
    """
    value_counts = _count_values_by_range(
        df.filter(F.isnotnull(column)), keys, column, weight
    )
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = _summarize(value_counts, keys).withColumns(
        {
            "low_fence": F.round(F.col("q1") - fence_offset, COMPARISON_DECIMALS),
            "high_fence": F.round(F.col("q3") + fence_offset, COMPARISON_DECIMALS),
            "range": F.explode("ranges"),
        }
    )
    is_inlier = F.col("value").between(F.col("low_fence"), F.col("high_fence"))
    return (
        value_counts.join(fences, [*keys, "range"])
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in SUMMARY),
            F.least(F.min(F.when(is_inlier, F.col("value"))), F.max("q1")).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(is_inlier, F.col("value"))), F.max("q3")).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("rows"))).alias("outlier_count"),
        )
    )


def approximate_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum per group.

    Each quartile is an actual value from the group, with a rank error of at most n / accuracy. The sketch uses
    doubles, so values that lose precision are recovered by a lookup afterwards. When there are no such values,
    file statistics let the lookup's filter skip the data.
    """
    value = F.col(column)
    non_null = df.dropna(subset=[*keys, column])
    summary = non_null.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min(column).alias("min_value"),
        F.percentile_approx(column, list(QUARTILES.values()), accuracy).alias(
            "quartiles"
        ),
        F.max(column).alias("max_value"),
    )
    large_values = non_null.filter(
        (value >= _MAX_EXACT_DOUBLE_INT) | (value <= -_MAX_EXACT_DOUBLE_INT)
    )
    exact_values = large_values.groupBy(
        *keys, value.cast("double").alias("rounded")
    ).agg(F.min(value).alias("observed"))
    for index, name in enumerate(QUARTILES):
        estimate = F.col("quartiles")[index]
        joined = summary.withColumn("rounded", estimate.cast("double")).join(
            exact_values, [*keys, "rounded"], "left"
        )
        summary = joined.withColumn(name, F.coalesce("observed", estimate)).drop(
            "observed"
        )
    return summary.select(*keys, "n", "min_value", *QUARTILES, "max_value")
