"""Bootstrap confidence intervals for group means."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bootstrap_mean_ci(
    df: DataFrame,
    key: str,
    column: str,
    weight: str | None = None,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the exact n and mean per non-null key, with a percentile confidence interval (ci_low, ci_high).

    Uses the Poisson bootstrap, in which each row appears Poisson(1) times in a resample. A value shared by c rows
    then appears Poisson(c) times, so the cost scales with the number of distinct values rather than rows. Each
    value has its own random seed, which makes the result independent of partitioning and task retries.
    `weight` names an optional column of frequency weights.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, group_pdf in batch.groupby(key):
                sizes = np.zeros(num_resamples + 1, np.int64)
                totals = np.zeros(num_resamples + 1)
                for value, row_count, value_seed in zip(
                    group_pdf["value"], group_pdf["rows"], group_pdf["stream"]
                ):
                    draws = np.random.default_rng(value_seed % 2**64).poisson(
                        row_count, num_resamples + 1
                    )
                    draws[0] = row_count
                    sizes += draws
                    totals += draws * value
                yield pd.DataFrame(
                    {
                        key: group_key,
                        "resample": np.arange(num_resamples + 1),
                        "size": sizes,
                        "total": totals,
                    }
                )

    counts_df = (
        df.dropna(subset=[key, column])
        .groupBy(key, F.col(column).cast("double").alias("value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("rows"))
        .withColumn("stream", F.xxhash64(F.lit(seed), key, "value"))
        .sortWithinPartitions(key)
    )
    schema = f"`{key}` {dict(counts_df.dtypes)[key]}, resample bigint, size bigint, total double"
    means_df = (
        counts_df.mapInPandas(compute_partial_sums, schema)
        .groupBy(key, "resample")
        .agg(
            F.sum("size").alias("size"),
            F.try_divide(F.sum("total"), F.sum("size")).alias("average"),
        )
    )
    # Resample 0 is the original sample. Percentiles are computed over one mean per resample, so memory use is bounded.
    is_original_sample = F.col("resample") == 0
    resampled_mean = F.when(~is_original_sample, F.col("average"))
    return means_df.groupBy(key).agg(
        F.max(F.when(is_original_sample, F.col("size"))).alias("n"),
        F.max(F.when(is_original_sample, F.col("average"))).alias("mean"),
        F.percentile(resampled_mean, (1 - confidence) / 2).alias("ci_low"),
        F.percentile(resampled_mean, (1 + confidence) / 2).alias("ci_high"),
    )
