"""Data quality gate that validates raw inputs against the key and length constraints of a relational load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ludolake.operators.integrity import (
    check_rules,
    key,
    max_length,
    not_null,
    unique,
    violating_rows,
)
from ludolake.operators.shape import union_labelled
from ludolake.runtime import concurrently
from ludolake.sources.inputs import SCHEMAS, InputFolder
from ludolake.sources.zone import Zone

# Key and string length constraints declared by the relational tables.
INPUT_RULES = {
    "usage_stats": (*key("appid"), unique("name"), max_length("name", 200)),
    "store_details": (
        *key("steam_appid"),
        unique("name"),
        max_length("detailed_description", 100_000),
    ),
    "store_scrape": (unique("title"),),
    "studio_rows": (
        unique("developer_name"),
        max_length("notable_games", 1000),
        max_length("notes", 500),
    ),
    "movie_rows": (max_length("overview", 1000),),
    "series_rows": (max_length("overview", 5000),),
    "stream_polls": (
        not_null("id"),
        max_length("title", 500),
        max_length("language", 10),
    ),
}


def admit_inputs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish each input that passes all its rules. For inputs that fail, publish only the violating rows.

    Returns one row per input, column and rule, with counts of checked and violating rows.
    """
    zone = Zone(spark, target)
    folder = InputFolder(spark, source)
    inputs = {name: folder.read(name) for name in INPUT_RULES}
    checks = {
        name: check_rules(inputs[name], rules) for name, rules in INPUT_RULES.items()
    }
    report_df = zone.replace("rule_checks", union_labelled(checks, "table_name"))
    failed_checks = set(
        report_df.filter("NOT passed")
        .select("table_name", "column_name", "rule")
        .collect()
    )

    def publish_or_reject(name: str) -> None:
        df, rules = inputs[name], INPUT_RULES[name]
        if failed_rules := [
            rule for rule in rules if (name, rule.column, rule.kind) in failed_checks
        ]:
            zone.replace(f"violations/{name}", violating_rows(df, failed_rules))
        else:
            zone.replace(
                f"violations/{name}", violating_rows(df.filter("false"), rules)
            )
            zone.replace(f"admitted/{name}", df)

    concurrently(spark, *(partial(publish_or_reject, name) for name in inputs))
    return report_df


def read_validated_inputs(spark: SparkSession, gate: str) -> dict[str, DataFrame]:
    """Read the latest validated version of each input. Raises FileNotFoundError if an input has never passed."""
    return {
        name: Zone(spark, gate).read(f"admitted/{name}", SCHEMAS[name])
        for name in INPUT_RULES
    }
