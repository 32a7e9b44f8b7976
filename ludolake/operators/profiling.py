"""Data profiling: row counts, null counts, summary statistics and most frequent values.

Each function takes several named tables at once so that they share one set of shuffles.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.ranking import top_per_group
from ludolake.operators.shape import create_local_df, melt, union_all, union_labelled
from ludolake.operators.summaries import SUMMARY, describe

COLUMN_KEYS = ("source", "column_name")


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the row_count of each table, including empty tables."""
    return union_labelled(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        label_col,
    )


def missing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return data_type, row_count and missing_count (the number of nulls) for each table and column."""

    def profile_table(df: DataFrame) -> DataFrame:
        counts = df.selectExpr(
            "count(*) AS row_count",
            f"array({', '.join(f'count(`{name}`)' for name in df.columns)}) AS present",
        )
        names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
        return counts.select("row_count", F.posexplode("present")).select(
            names[F.col("pos")].alias("column_name"),
            types[F.col("pos")].alias("data_type"),
            "row_count",
            (F.col("row_count") - F.col("col")).alias("missing_count"),
        )

    return union_labelled(
        {name: profile_table(df) for name, df in tables.items()}, "source"
    )


def _cells(tables: Mapping[str, DataFrame], value_type: str) -> DataFrame:
    melted = {
        name: melt(df, df.columns, value_type, "column_name")
        for name, df in tables.items()
    }
    return union_labelled(melted, "source")


def _pad_with_null_rows(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add a row of nulls per column, so that the columns of an empty table still form groups."""
    group_keys = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    return union_all(
        df,
        create_local_df(
            df.sparkSession, group_keys, "source string, column_name string"
        ),
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row_count for each table, column and value (cast to string), including nulls."""
    return (
        _cells(tables, "string")
        .groupBy(*COLUMN_KEYS, "value")
        .agg(F.count("*").alias("row_count"))
    )


def most_frequent_values(
    tables: Mapping[str, DataFrame], limit: int | None
) -> DataFrame:
    """Return the most frequent non-null values per table and column, ranked in `place` with ties broken by value.

    If `limit` is None, one task ranks all of a column's values, which suits low-cardinality flags and genres.
    """
    ranked = top_per_group(
        value_counts(tables).dropna(),
        COLUMN_KEYS,
        [F.desc("row_count"), "value"],
        limit,
    )
    return ranked.select(*COLUMN_KEYS, "place", "value", "row_count")


def describe_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return n, mean, sample stddev, min, max and exact quartiles per table and column. Columns must be numeric."""
    return describe(
        _pad_with_null_rows(_cells(tables, "double"), tables), COLUMN_KEYS, "value"
    ).select(*COLUMN_KEYS, *SUMMARY)


def describe_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return n, missing_count, distinct_count and total_chars per table and column, with values cast to string.

    top_value is the most frequent value (the lowest one on a tie), and top_count is its frequency.
    """
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return (
        _pad_with_null_rows(value_counts(tables), tables)
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.expr(f"coalesce(sum(row_count) {non_null_filter}, 0)").alias("n"),
            F.expr("coalesce(sum(row_count) FILTER (WHERE value IS NULL), 0)").alias(
                "missing_count"
            ),
            F.count("value").alias("distinct_count"),
            F.expr("coalesce(sum(row_count * char_length(value)), 0)").alias(
                "total_chars"
            ),
            F.expr(f"min(struct(-row_count, value)) {non_null_filter}")["value"].alias(
                "top_value"
            ),
            F.expr(f"max(row_count) {non_null_filter}").alias("top_count"),
        )
    )
