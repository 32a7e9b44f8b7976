"""Classify landed API responses by outcome and flatten their JSON into typed rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions import payloads
from ludolake.functions.payloads import flatten_fields
from ludolake.operators.shape import Schema, as_struct, with_pushdown_barrier

OK, FAILED, SKIPPED = "ok", "failed", "skipped"


@dataclass(frozen=True)
class SuccessRule:
    """The success check for one source: `body` extracts the part of the payload that `succeeded` evaluates.

    `excerpt` is a schema covering every field that is read. For oversized payloads, only these fields are parsed.
    """

    succeeded: Callable[[Column], Column]
    excerpt: str
    body: Callable[[Column], Column] = lambda document: document


@cache
def _parsed_payload() -> Column:
    return payloads.parse_object(F.col("payload"))


def _select_by_payload_size(regular: Column, oversized: Column) -> Column:
    return F.when(F.isnull("oversized"), regular).otherwise(oversized)


@cache
def _extract_body(rule: SuccessRule) -> Column:
    return rule.body(
        _select_by_payload_size(
            F.col("document"),
            payloads.project_oversized(F.col("oversized"), rule.excerpt),
        )
    )


def route_responses(
    responses: DataFrame, rules: Mapping[str, SuccessRule]
) -> DataFrame:
    """Replace `payload` with its parsed `body` and an `outcome`. Supports batch and streaming input.

    Payloads that are not a single complete JSON object are marked skipped. The rest are ok unless the rule for their
    `source` marks them failed. A payload too large for a VARIANT is kept as a string in `oversized`, which the
    functions below split into entries before parsing.
    """
    # JSON allows duplicate keys, and this session setting is the only way to make Spark's parser accept them.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("document")
    succeeded = F.lit(True)
    source = F.col("source")
    for name, rule in rules.items():
        body = F.when(source == name, _extract_body(rule)).otherwise(body)
        succeeded = F.when(source == name, rule.succeeded(F.col("body"))).otherwise(
            succeeded
        )
    is_malformed = F.isnull("document") & F.isnull("oversized")
    outcome = F.when(is_malformed, SKIPPED).when(succeeded, OK).otherwise(FAILED)
    parsed = responses.select("*", F.inline(F.array(_parsed_payload()))).drop("payload")
    classified = parsed.withColumn("body", body).withColumn("outcome", outcome)
    return with_pushdown_barrier(classified.drop("document"), ["outcome"])


def flatten_records(
    routed: DataFrame, path: str, schema: Schema, keep: Sequence[str]
) -> DataFrame:
    """Return one row per response: the `keep` columns and a column per leaf of the record at `path` in its body."""
    records = routed.withColumn("body", payloads.node(F.col("body"), path))
    return records.select(*keep, *flatten_fields(F.col("body"), as_struct(schema)))


@cache
def _extract_elements(path: str, fields: str) -> Column:
    oversized = payloads.get_oversized_elements(
        F.col("oversized"), path, as_struct(fields)
    )
    return _select_by_payload_size(
        payloads.get_array_elements(F.col("body"), path), oversized
    )


def page_rows(
    routed: DataFrame, path: str, schema: Schema, keep: Sequence[str]
) -> DataFrame:
    """Explode the array at `path` into rows with the `keep` columns, a 1-based `pos` and the element's fields."""
    exploded = routed.select(
        *keep,
        F.posexplode(_extract_elements(path, as_struct(schema).simpleString())).alias(
            "pos", "body"
        )
    )
    return flatten_records(
        exploded.withColumn("pos", F.col("pos") + 1), "$", schema, [*keep, "pos"]
    )


def page_lists(
    routed: DataFrame, path: str, schema: Schema, keep: Sequence[str]
) -> DataFrame:
    """Return one row per response: the `keep` columns and the typed elements of the array at `path` as `records`."""
    fields = as_struct(schema)
    records = F.transform(
        _extract_elements(path, fields.simpleString()),
        lambda element: F.struct(*flatten_fields(element, fields)),
    )
    return routed.select(*keep, records.alias("records"))


def keyed_rows(routed: DataFrame, schema: Schema, keep: Sequence[str]) -> DataFrame:
    """Explode an {id: record} body into rows with the `keep` columns, the entry's `key` and the record's fields."""
    fields = as_struct(schema)
    regular = payloads.entries(F.col("body"))
    oversized = payloads.get_oversized_entries(F.col("oversized"), fields)
    # Cast the entries before exploding them to avoid copying the page's full id list into every row.
    records = F.transform(
        _select_by_payload_size(F.map_entries(regular), oversized),
        lambda entry: F.struct(entry["key"], *flatten_fields(entry["value"], fields)),
    )
    return routed.select(*keep, F.inline(records))
