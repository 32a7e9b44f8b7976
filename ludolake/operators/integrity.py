"""Database-style integrity constraint checks and violation reports for DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.shape import union_all
from ludolake.operators.skew import join_sliced


class IntegrityError(Exception):
    """Raised when rows violate a constraint and are not published."""


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. Nulls violate only 'not_null'."""

    column: str
    kind: str
    limit: int | None = None
    by_construction: bool = False

    @property
    def compares_rows(self) -> bool:
        """Whether a row's validity depends on other rows."""
        return self.kind == "unique"

    def broken_by_row(self) -> Column:
        """Return a predicate that is true for rows that violate this row-level rule."""
        return (
            F.isnull(self.column)
            if self.kind == "not_null"
            else F.char_length(self.column) > self.limit
        )


def not_null(column: str) -> Rule:
    """Require a non-null value in every row."""
    return Rule(column, "not_null")


def unique(column: str, by_construction: bool = False) -> Rule:
    """Require unique values. With `by_construction`, `enforce_constraints` skips the check to avoid a shuffle."""
    return Rule(column, "unique", by_construction=by_construction)


def max_length(column: str, limit: int) -> Rule:
    """Require strings to have at most `limit` code points."""
    return Rule(column, "max_length", limit)


def key(column: str) -> tuple[Rule, Rule]:
    """Require the column to be a primary key: non-null and unique."""
    return not_null(column), unique(column)


def _rule_label_columns(rule: Rule) -> tuple[Column, Column]:
    return F.lit(rule.column).alias("column_name"), F.lit(rule.kind).alias("rule")


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Check all rules in one scan, returning column_name, rule, checked_rows, violating_rows and passed for each.

    Every occurrence of a duplicate value violates 'unique', including the first.
    """

    def build_check_value(rule: Rule) -> Column:
        return (
            F.col(rule.column).cast("string")
            if rule.compares_rows
            else F.when(rule.broken_by_row(), "")
        )

    def sum_counts(position: int, min_count: int) -> Column:
        return F.expr(
            f"coalesce(sum(count) FILTER (WHERE pos = {position} AND count >= {min_count}), 0)"
        )

    # Position 0 is emitted for every row, so it gives the total row count.
    checks_df = df.select(
        F.posexplode(F.array(F.lit(""), *map(build_check_value, rules)))
    ).filter("col IS NOT NULL")
    results = [
        F.struct(
            *_rule_label_columns(rule),
            sum_counts(0, 1).alias("checked_rows"),
            sum_counts(position, 2 if rule.compares_rows else 1).alias(
                "violating_rows"
            ),
        )
        for position, rule in enumerate(rules, start=1)
    ]
    report_df = (
        checks_df.groupBy("pos", "col").count().agg(F.array(*results).alias("results"))
    )
    return report_df.select(F.inline("results")).withColumn(
        "passed", F.col("violating_rows") == 0
    )


def violating_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with column_name, rule and the input row as a `record` struct."""

    def find_violations(rule: Rule) -> DataFrame:
        if not rule.compares_rows:
            return df.filter(rule.broken_by_row())
        duplicates_df = (
            df.groupBy(rule.column)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
        )
        return join_sliced(
            duplicates_df, df, rule.column, df.columns, counted_in="_copies"
        )

    record = F.struct(*df.columns).alias("record")
    return union_all(
        *(
            find_violations(rule).select(*_rule_label_columns(rule), record)
            for rule in rules
        )
    )


def find_orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return child keys with no matching parent, as orphan_value (string) and child_rows.

    Both inputs must have a single column. Null and empty keys are ignored. Children are aggregated before the join,
    so a hot key is joined as one row.
    """
    counts_df = (
        children.toDF("value").groupBy("value").agg(F.count("*").alias("child_rows"))
    )
    orphans_df = counts_df.join(parents.toDF("value"), "value", "anti")
    return orphans_df.selectExpr(
        "CAST(value AS string) AS orphan_value", "child_rows"
    ).filter("orphan_value != ''")


def enforce_constraints(
    table_name: str,
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Sequence[DataFrame] = (),
) -> None:
    """Raise IntegrityError if any rule or foreign key constraint is violated.

    Each parent must have a single column with the same name as the foreign key column in `df`.
    """
    rules = [rule for rule in rules if not rule.by_construction]
    rule_violations = (
        [check_rules(df, rules).filter("NOT passed").drop("checked_rows", "passed")]
        if rules
        else []
    )
    fk_violations = [
        find_orphans(df.select(parent.columns), parent)
        .groupBy(*_rule_label_columns(Rule(parent.columns[0], "foreign_key")))
        .agg(F.sum("child_rows").alias("violating_rows"))
        for parent in parents
    ]
    failures = (
        union_all(*rule_violations, *fk_violations).collect()
        if rule_violations or fk_violations
        else []
    )
    if failures:
        details = "; ".join(
            f"{row_count} rows break {rule} on {column}"
            for column, rule, row_count in failures
        )
        raise IntegrityError(f"{table_name}: {details}")
