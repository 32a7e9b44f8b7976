"""Clean values by converting missing-value markers to null and applying manual corrections.

Small sets of corrections are passed as Python values and inlined in the column expression. Corrections passed as a
DataFrame can be any size and are applied with a join.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.flags import is_one_of
from ludolake.functions.numbers import null_if_non_finite
from ludolake.functions.text import null_if_missing
from ludolake.operators.skew import lookup_join


@cache
def _missing_to_null(name: str, kind: str, keep_infinite: bool) -> Column:
    if kind == "string":
        return null_if_missing(F.col(name))
    return (
        F.nanvl(name, F.lit(None)) if keep_infinite else null_if_non_finite(F.col(name))
    )


def nullify_missing(
    df: DataFrame, without: Sequence[str] = (), keep_infinite: bool = False
) -> DataFrame:
    """Convert missing-value markers in string columns, and NaN or infinity in double columns, to null."""
    return df.withColumns(
        {
            name: _missing_to_null(name, dtype, keep_infinite)
            for name, dtype in df.dtypes
            if dtype in ("string", "double") and name not in without
        }
    )


def correct_cells(
    df: DataFrame, corrections: Mapping[str, str] | DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply exact-match corrections once per cell. A corrections DataFrame must hold unique (old, new) pairs."""
    if not isinstance(corrections, DataFrame):
        correction_map = F.from_json(
            F.lit(json.dumps(dict(corrections))), "map<string, string>"
        )
        return df.withColumns(
            {name: F.coalesce(correction_map[F.col(name)], name) for name in columns}
        )
    corrected = df
    for name in columns:
        corrected = lookup_join(corrected, corrections.toDF(name, "_right"), name)
        corrected = corrected.withColumn(name, F.coalesce("_right", name)).select(
            df.columns
        )
    return corrected


def nullify_for_keys(
    df: DataFrame, column: str, key: Column, keys: Sequence | DataFrame
) -> DataFrame:
    """Set `column` to null where `key` is in `keys`. A keys DataFrame must have a single column of unique keys."""
    if not isinstance(keys, DataFrame):
        return df.withColumn(column, F.when(~is_one_of(key, keys), F.col(column)))
    flagged = lookup_join(
        df.withColumn("_key", key),
        keys.toDF("_key").withColumn("_listed", F.lit(True)),
        "_key",
    )
    return flagged.withColumn(
        column, F.when(F.isnull("_listed"), F.col(column))
    ).select(df.columns)
