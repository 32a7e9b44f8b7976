"""Manually maintained correction rules applied during cleaning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ludolake.functions.text import ReplacementRules
from ludolake.operators.rewriting import substring_rules, wildcard_rules

MAX_INLINED_RULES = 500


@dataclass(frozen=True)
class Corrections:
    """Correction rules grouped by kind.

    `cells` replace whole cell values in the studio list. `title_rewrites` replace substrings of titles and
    `title_overrides` replace titles that match a wildcard pattern, both in rule order. `undated_apps` are the
    ids, as strings, of apps whose release date is known to be wrong.
    """

    cells: Mapping[str, str] | DataFrame = field(default_factory=dict)
    title_rewrites: ReplacementRules | DataFrame = ()
    title_overrides: ReplacementRules | DataFrame = ()
    undated_apps: Sequence[str] | DataFrame = ()


def _fill_nulls(rules: DataFrame) -> DataFrame:
    return rules.fillna("", subset=["pattern", "replacement"])


def _get_rules_of_kind(rules: Sequence[Row], kind: str) -> ReplacementRules:
    return tuple(
        (rule.pattern, rule.replacement) for rule in rules if rule.kind == kind
    )


def build_join_corrections(rules: DataFrame) -> Corrections:
    """Build DataFrame-backed corrections from a (rule_no, kind, pattern, replacement) table of any size.

    Null patterns and replacements are treated as empty strings.
    """
    rules = _fill_nulls(rules)
    return Corrections(
        rules.filter("kind = 'cell'")
        .groupBy("pattern")
        .agg(F.min_by("replacement", "rule_no")),
        substring_rules(rules.filter("kind = 'substring'")),
        wildcard_rules(rules.filter("kind = 'like'")),
        rules.filter("kind = 'blank_date'").select("pattern").distinct(),
    )


def load_corrections(
    rules: DataFrame, max_inlined_rules: int = MAX_INLINED_RULES
) -> Corrections:
    """Collect the rules for inlining into expressions, or use `build_join_corrections` if there are too many."""
    rule_rows = _fill_nulls(rules).orderBy("rule_no").take(max_inlined_rules + 1)
    if len(rule_rows) > max_inlined_rules:
        return build_join_corrections(rules)
    cell_replacements = dict(reversed(_get_rules_of_kind(rule_rows, "cell")))
    undated_apps = tuple(
        pattern for pattern, _ in _get_rules_of_kind(rule_rows, "blank_date")
    )
    return Corrections(
        cell_replacements,
        _get_rules_of_kind(rule_rows, "substring"),
        _get_rules_of_kind(rule_rows, "like"),
        undated_apps,
    )
