"""Join operators. Every join in this module is an equi-join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.dedupe import keep_best
from ludolake.operators.skew import salted_full_join, lookup_join

MAX_INLINED_NAMES = 200


def enrich(df: DataFrame, join_key: str, *sources: DataFrame) -> DataFrame:
    """Left join sources that have at most one row per join key. Unmatched rows get nulls.

    The redundant dropDuplicates tells Catalyst the key is unique, so it can prune a source whose columns are unused.
    Repartitioning first lets the deduplication share the shuffle and sort that the join already needs.
    """
    for source in sources:
        df = df.join(
            source.repartition(join_key).dropDuplicates([join_key]), join_key, "left"
        )
    return df


def lookup_columns(
    df: DataFrame,
    lookup: DataFrame,
    column_mapping: Mapping[str, str],
    max_inlined_rows: int = MAX_INLINED_NAMES,
) -> DataFrame:
    """Look up several columns in one table of unique (key, value) rows.

    `column_mapping` maps each input column to its output column. A lookup table of up to `max_inlined_rows` rows is
    inlined as a map literal; a larger one is joined.
    """
    pairs = lookup.dropna().take(max_inlined_rows + 1)
    if 0 < len(pairs) <= max_inlined_rows:
        lookup_map = F.map_from_arrays(
            *(
                F.lit(list(values)).cast(f"array<{dtype}>")
                for values, (_, dtype) in zip(zip(*pairs), lookup.dtypes)
            )
        )
        return df.withColumns(
            {
                output_col: lookup_map[F.col(input_col)]
                for input_col, output_col in column_mapping.items()
            }
        )
    for input_col, output_col in column_mapping.items():
        df = lookup_join(df, lookup.toDF(input_col, output_col), input_col)
    return df


def join_first_match(
    df: DataFrame, related: DataFrame, join_key: str, order_by: str
) -> DataFrame:
    """Left join the first matching `related` row according to the SQL ordering `order_by`. Rows never fan out."""
    return lookup_join(df, keep_best(related, [join_key], order_by), join_key)


def join_on_array(
    df: DataFrame,
    key_array: Column,
    dimension: DataFrame,
    join_key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every dimension row whose key is in `key_array`. Duplicate array elements match once.

    This expresses `key = a OR key = b OR ...` as an equi-join. With how='left', rows with no keys are kept and
    distributed across partitions by their `spread_by` columns.
    """
    keyed_df = df.withColumn(join_key, F.array_except(key_array, F.array(F.lit(None))))
    return lookup_join(
        keyed_df.withColumn(join_key, F.explode_outer(join_key)),
        dimension,
        join_key,
        how,
        spread_by,
    )


def reconcile(tables: Mapping[str, DataFrame], join_key: str) -> DataFrame:
    """Full outer join two named tables. `found_in` is 'both' or the name of the only table containing the key."""
    left, right = (
        df.withColumn(f"_in_{name}", F.lit(name)) for name, df in tables.items()
    )
    in_left, in_right = (f"_in_{name}" for name in tables)
    found_in = F.when(F.isnotnull(in_left) & F.isnotnull(in_right), "both").otherwise(
        F.coalesce(in_left, in_right)
    )
    return (
        left.join(right, join_key, "full")
        .withColumn("found_in", found_in)
        .drop(in_left, in_right)
    )


def natural_full_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Run a null-safe full outer join on all shared columns, salted to spread duplicate keys across tasks."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("The tables share no column to merge on.")
    packed_left, packed_right = (
        df.withColumn("_shared", F.struct(*join_keys)).drop(*join_keys)
        for df in (left, right)
    )
    joined_df = salted_full_join(packed_left, packed_right, "_shared")
    return joined_df.select("_shared.*", *joined_df.drop("_shared").columns)
