"""Equal-width bin counts for histograms and scatter matrices.

Both operators scan their input twice, once for the bounds and once for the counts, and shuffle only a few rows per
task. Checkpoint the input if it is expensive to compute.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.flags import COMPARISON_TOLERANCE
from ludolake.operators.shape import create_local_df, melt, union_all


@dataclass(frozen=True)
class _Axis:
    low: float
    high: float
    bins: int
    is_constant: bool

    def bin_of(self, value: Column) -> Column:
        """Return the 1-based bin number. Values on an edge go to the upper bin, allowing for floating-point error."""
        scaled = self.bins * (value.cast("double") - self.low) / (self.high - self.low)
        bin_number = (
            F.lit(self.bins // 2 + 1)
            if self.is_constant
            else F.floor(scaled + COMPARISON_TOLERANCE) + 1
        )
        return F.when(
            value.isNotNull(), F.least(bin_number, F.lit(self.bins)).cast("int")
        )

    def edge(self, bin_number: int) -> float:
        """Return the upper edge of a bin."""
        return (
            self.high
            if bin_number == self.bins
            else self.low + (self.high - self.low) * bin_number / self.bins
        )


def _compute_axes(df: DataFrame, bins: dict[str, int]) -> dict[str, _Axis]:
    """Return a min-to-max axis for each column with non-null values. Constant columns are padded by 0.5 each side."""

    def build_axis(low: float, high: float, num_bins: int) -> _Axis:
        margin = 0.5 if low == high else 0.0
        return _Axis(low - margin, high + margin, num_bins, low == high)

    bounds = df.selectExpr(
        *(
            f"CAST(array(min(`{name}`), max(`{name}`)) AS array<double>)"
            for name in bins
        )
    ).first()
    return {
        name: build_axis(low, high, bins[name])
        for name, (low, high) in zip(bins, bounds)
        if low is not None
    }


def _assign_bins(
    df: DataFrame, columns: Iterable[str], axes: dict[str, _Axis]
) -> DataFrame:
    null_bin = F.lit(None).cast("int")
    return df.select(
        [
            (axes[name].bin_of(F.col(name)) if name in axes else null_bin).alias(name)
            for name in columns
        ]
    )


def histograms(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Compute a histogram for each column in `bins`, which maps column names to their number of bins.

    Returns series, bin, lower_edge, upper_edge and value_count. Empty bins have a count of 0, and all-null columns
    produce no rows.
    """
    axes = _compute_axes(df, bins)
    edges_df = create_local_df(
        df.sparkSession,
        [
            (name, bin_number, axis.edge(bin_number - 1), axis.edge(bin_number))
            for name, axis in axes.items()
            for bin_number in range(1, axis.bins + 1)
        ],
        "series string, bin int, lower_edge double, upper_edge double",
    )
    binned_df = (
        melt(_assign_bins(df, bins, axes), list(bins), "int", "series")
        .dropna()
        .toDF("series", "bin")
    )
    return (
        union_all(edges_df, binned_df)
        .groupBy("series", "bin")
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            (F.count("*") - 1).alias("value_count"),
        )
    )


def pair_density(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each column pair, with the row_count of each non-empty (x_bin, y_bin) cell."""
    column_bins = dict.fromkeys((name for pair in pairs for name in pair), bins)
    cells = ", ".join(
        f"struct('{x}' AS x_column, '{y}' AS y_column, `{x}` AS x_bin, `{y}` AS y_bin)"
        for x, y in pairs
    )
    binned_df = (
        _assign_bins(df, column_bins, _compute_axes(df, column_bins))
        .selectExpr(f"inline(array({cells}))")
        .dropna()
    )
    return binned_df.groupBy(binned_df.columns).agg(F.count("*").alias("row_count"))
