"""Helpers to project, union, reshape and validate DataFrames. Only `union_distinct` shuffles."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from types import UnionType
from typing import NamedTuple

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

Schema = StructType | str


@cache
def _parse_ddl(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a local relation from a few driver-side rows, such as labels or a fitted model."""
    struct = as_struct(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pyarrow.table([list(values) for values in columns], names=struct.names), struct
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).select(), schema)


def conform_to_schema(df: DataFrame, schema: Schema, **derived: Column) -> DataFrame:
    """Select exactly the schema's columns, in schema order and cast to the declared types.

    Each column comes from the matching `derived` expression, falling back to the input column and then to null.
    """

    def build_select_expr(name: str, target_type: str) -> str:
        value = f"`{name}`" if name in input_types else "NULL"
        return (
            value
            if input_types.get(name) == target_type
            else f"CAST({value} AS {target_type}) AS `{name}`"
        )

    input_df = df.withColumns(derived) if derived else df
    input_types = dict(input_df.dtypes)
    return input_df.selectExpr(
        *(
            build_select_expr(field.name, field.dataType.simpleString())
            for field in as_struct(schema)
        )
    )


def columns_of_type(
    df: DataFrame, data_type: type[DataType] | UnionType, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns of a given type, such as NumericType, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name and drop duplicate rows."""
    return union_all(*dfs).distinct()


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    label_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, the column name in `label_col`, and its `value`."""
    cast_df = df.selectExpr(
        *keep, *(f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns)
    )
    return cast_df.unpivot(list(keep), list(columns), label_col, "value")


def with_pushdown_barrier(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Block predicate pushdown on expensive columns so they are computed once. The columns are moved to the end.

    Catalyst pushes a filter below a projection by inlining its expressions, so a payload would be reparsed for
    each reference. Emitting the columns from a single-row generator stops filters on them from being pushed down.
    """
    barrier_cols = [f"`{name}`" for name in columns]
    other_cols = [f"`{name}`" for name in df.columns if f"`{name}`" not in barrier_cols]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(barrier_cols)})))"
    )


def first_failure_reason(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


@dataclass(frozen=True)
class RowValidation:
    """Not-null validation of `rows`. `required` maps each required column to its rejection reason."""

    rows: DataFrame
    required: Mapping[str, str]

    @property
    def accepted(self) -> DataFrame:
        """The rows that have all required values."""
        return with_pushdown_barrier(self.rows, self.required).filter(self._is_complete)

    @property
    def rejected(self) -> DataFrame:
        """The rows that fail validation, with the `reason` for the first missing value."""
        return self._judged.filter(f"NOT ({self._is_complete})")

    def ledger(self, keys: Sequence[str]) -> DataFrame:
        """Return each row's `keys` and a `rejected` struct holding the full row, or null if it was accepted."""
        return self._judged.selectExpr(
            *keys, f"if({self._is_complete}, NULL, struct(*)) AS rejected"
        )

    @property
    def _judged(self) -> DataFrame:
        reason = first_failure_reason(
            {reason: F.isnull(name) for name, reason in self.required.items()}
        )
        return with_pushdown_barrier(self.rows, self.required).withColumn(
            "reason", reason
        )

    @property
    def _is_complete(self) -> str:
        return " AND ".join(f"`{name}` IS NOT NULL" for name in self.required)


class CleaningResult(NamedTuple):
    """A cleaned table, the validation applied to its raw rows, and the keys then used to deduplicate them.

    If `rows` scans its source twice, `in_one_scan` builds it from the accepted rows' stored seq and keys instead.
    """

    rows: DataFrame
    screening: RowValidation
    keys_in_turn: Sequence[str] = ()
    in_one_scan: Callable[[DataFrame], DataFrame] | None = None
