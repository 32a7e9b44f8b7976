"""Numeric feature preprocessing: median imputation, removal of unusable columns and standardization."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from ludolake.operators.summaries import describe


class ScalingParams(NamedTuple):
    """A feature's median, plus its mean and population standard deviation after median imputation."""

    median: float
    mean: float
    stddev: float


def compute_scaling_table(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute row_count, missing_count, the `ScalingParams` fields and a `kept` flag for `value` in each group.

    A feature with no values or with any non-finite value is not kept and has null scaling parameters. The moments
    after imputation are derived from the original moments, which avoids a second pass over the data.
    """
    summary_df = describe(df, keys, "value", weight).selectExpr(
        "*",
        "n > 0 AND greatest(abs(min_value), abs(max_value)) < double('inf') AS kept",
        "try_divide(missing, n + missing) AS filled_share",
        "coalesce(stddev * stddev * (n - 1), 0) AS squares",
    )
    variance = "squares / (n + missing) + filled_share * (1 - filled_share) * pow(median - mean, 2)"
    return summary_df.selectExpr(
        *keys,
        "n + missing AS row_count",
        "missing AS missing_count",
        "CASE WHEN kept THEN median END AS median",
        "CASE WHEN kept THEN mean + filled_share * (median - mean) END AS mean",
        f"CASE WHEN kept THEN sqrt({variance}) END AS stddev",
        "kept",
    )


def get_retained_scales(table_rows: Iterable[Row]) -> dict[str, ScalingParams]:
    """Return the scaling parameters of each kept `feature` in a collected scaling table, sorted by feature name."""
    return dict(
        sorted(
            (row.feature, ScalingParams(row.median, row.mean, row.stddev))
            for row in table_rows
            if row.kept
        )
    )


def standardize(
    df: DataFrame, scaling_params: Mapping[str, ScalingParams], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` expressions, then each feature's median-imputed z-score. Constant features become 0."""

    def build_z_score(name: str, params: ScalingParams) -> str:
        imputed = f"coalesce(CAST(`{name}` AS double), {params.median!r}D)"
        return (
            f"({imputed} - ({params.mean!r}D)) / {params.stddev!r}D"
            if params.stddev
            else "0D"
        )

    return df.selectExpr(
        *keep,
        *(
            f"{build_z_score(name, params)} AS `{name}`"
            for name, params in scaling_params.items()
        ),
    )
