"""Column expression helpers for parsing nested text, such as tags and brackets, at any depth."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return F.transform(F.array(value), body)[0]


def add_nesting_levels(markers: Column) -> Column:
    """Add a nesting `level` to structs with an `opens` flag. Matching pairs share a level, with 0 as the outermost.

    Opening markers come first in the result. No running sum is needed: if the n-th opening marker has rank r
    among all markers, then r - n closing markers precede it.
    """

    def assign_levels(ranked_markers: Column) -> Column:
        openers = F.filter(ranked_markers, lambda marker: marker.opens)
        closers = F.filter(ranked_markers, lambda marker: ~marker.opens)
        return F.concat(
            F.transform(
                openers,
                lambda marker, n: marker.withField("level", 2 * n - marker.rank),
            ),
            F.transform(
                closers,
                lambda marker, n: marker.withField("level", marker.rank - 2 * n - 1),
            ),
        )

    return let(
        F.transform(markers, lambda marker, rank: marker.withField("rank", rank)),
        assign_levels,
    )


def truncate_nesting(
    text: Column,
    level: int,
    string_pattern: str,
    openers: str = "[{",
    closers: str = "]}",
) -> Column:
    """Remove the contents of bracket pairs at `level`. The input must be balanced and start with a bracket.

    `string_pattern` is a regex for quoted strings, inside which brackets are ignored.
    """
    opening_brackets, all_brackets = (
        "".join(f"\\{char}" for char in brackets)
        for brackets in (openers, openers + closers)
    )

    def to_marker(token: Column) -> Column:
        return F.struct(
            token.alias("text"), token.rlike(rf"\A[{opening_brackets}]").alias("opens")
        )

    def truncate_marker(marker: Column) -> Column:
        truncated = F.when(
            marker.opens & (marker.level == level), F.left(marker.text, F.lit(1))
        ).otherwise(marker.text)
        return F.struct(
            marker.rank, F.when(marker.level <= level, truncated).alias("text")
        )

    tokens = F.regexp_extract_all(
        text,
        F.lit(f"""[{all_brackets}](?:[^{all_brackets}'"]++|{string_pattern})*+"""),
        0,
    )
    return F.array_join(
        F.sort_array(
            F.transform(
                add_nesting_levels(F.transform(tokens, to_marker)), truncate_marker
            )
        )["text"],
        "",
    )


def _bisection_exponents(size: Column) -> Column:
    """Return the exponents of all powers of two up to `size` in descending order, always including 0."""
    return F.sequence(F.length(F.bin(size)) - 1, F.lit(0), F.lit(-1))


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array below `value` using binary search. Bind the array with `let` first."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        _bisection_exponents(F.array_size(sorted_values)), F.lit(0), search_step
    )


def chain(successors: Column) -> Column:
    """Return the indexes visited by following successor pointers from index 0 until one is out of bounds.

    Each element must point to a later index. Appending one index at a time would copy the result at every step,
    so this uses pointer jumping: each iteration doubles both the path length and the jump distance.
    """

    def double_path(acc: Column, _: Column) -> Column:
        path, jump_table = acc[0], acc[1]
        jump_targets = (
            F.transform(indexes, lambda index: F.get(jump_table, index))
            for indexes in (path, jump_table)
        )
        return F.array(F.concat(path, next(jump_targets)), next(jump_targets))

    def traverse(jump_table: Column) -> Column:
        size = F.array_size(jump_table)
        path = F.aggregate(
            _bisection_exponents(size),
            F.array(F.array(F.lit(0)), jump_table),
            double_path,
        )[0]
        return F.filter(path, lambda index: index < size)

    return let(successors, traverse)
