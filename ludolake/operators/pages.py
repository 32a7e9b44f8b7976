"""Extract data from a table of fetched pages (page_id, kind, url, html)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions import html
from ludolake.functions.text import build_alternation_pattern, null_if_empty, quoted
from ludolake.operators.dedupe import keep_best
from ludolake.operators.shape import first_failure_reason, union_all

_NESTED_TABLE = "<table>"


def extract_from_latest_pages(
    pages: DataFrame, kinds: Sequence[str], extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the columns `extract` derives from `html` for the latest fetch of each URL, if its kind is in `kinds`.

    Extraction runs during the scan, before deduplication, so HTML is never shuffled.
    """
    metadata_cols = ["page_id", "kind", "url"]
    matches_kind = F.col("kind").isin(*kinds)
    extracted = extract(
        pages.filter(matches_kind).select(
            *metadata_cols, html.strip_scripts_and_comments(F.col("html")).alias("html")
        )
    ).drop("html")
    fetches = union_all(extracted, pages.filter(~matches_kind).select(metadata_cols))
    return keep_best(fetches, ["url"], "page_id DESC").filter(matches_kind)


def extract_results(
    page: Column, container_id: str, css_classes: Mapping[str, str]
) -> Column:
    """Extract a struct per anchor in the container: 1-based pos, link, and a text field per `css_classes` entry."""

    def parse_anchor(anchor: Column, index: Column) -> Column:
        text_fields = (
            html.text(html.find(anchor, css_class=css)).alias(name)
            for name, css in css_classes.items()
        )
        return F.struct(
            (index + 1).alias("pos"),
            html.get_attribute(anchor, "href").alias("link"),
            *text_fields,
        )

    return F.transform(
        html.find_outermost(html.find(page, element_id=container_id), "a"), parse_anchor
    )


def extract_labelled_fields(
    text: Column, labels: Mapping[str, str], other_labels: Sequence[str] = ()
) -> dict[str, Column]:
    """For each column in `labels`, extract the text from its label's first occurrence to the next label, or null."""
    boundary = build_alternation_pattern([*labels.values(), *other_labels])
    return {
        name: null_if_empty(
            F.trim(
                F.regexp_extract(text, rf"(?s){quoted(label)}(.*?)(?:{boundary}|\z)", 1)
            )
        )
        for name, label in labels.items()
    }


def first_non_empty_text(*fragments: Column) -> Column:
    """Return the first non-empty text among the HTML fragments."""
    return F.coalesce(*map(html.text, fragments))


def extract_table(
    pages: DataFrame, kinds: Sequence[str], css_class: str, headers: Mapping[str, str]
) -> DataFrame:
    """Extract one HTML table's body rows per page: page_id, kind, 1-based row_no, `cells` and a column per header.

    `headers` maps column names to header text. Uses the first table with `css_class` that starts with the first
    of these headers. Rows whose cells cannot be mapped to columns get a rejection `reason`.
    """

    def parse_row(row: Column) -> Column:
        return F.struct(
            F.transform(html.find_all(row, html.CELL), html.text).alias("cells"),
            html.has_spanning_cell(row).alias("spans"),
            row.contains(_NESTED_TABLE).alias("nests"),
            row.rlike(r"(?i)<th[\s>]").alias("heads"),
        )

    table = html.find_table(F.col("html"), css_class, next(iter(headers.values())))
    rows = F.transform(
        html.find_all(html.replace_elements(table, _NESTED_TABLE, "table"), "tr"),
        parse_row,
    )
    body_rows = (
        extract_from_latest_pages(pages, kinds, lambda df: df.withColumn("rows", rows))
        .withColumn("header_pos", F.expr("int(array_position(rows.heads, true)) - 1"))
        .selectExpr(
            "page_id",
            "kind",
            "header_pos",
            "get(rows, header_pos).cells AS header",
            "posexplode(rows)",
        )
        .selectExpr("page_id", "kind", "pos - header_pos AS row_no", "header", "col.*")
        .filter("row_no > 0")
    )
    reason = first_failure_reason(
        {
            "spanning cell": F.col("spans"),
            "nested table": F.col("nests"),
            "wrong number of cells": F.size("cells") != F.size("header"),
        }
    )
    value_cols = (
        F.get("cells", F.array_position("header", title).cast("int") - 1).alias(name)
        for name, title in headers.items()
    )
    return body_rows.select(
        "page_id", "kind", "row_no", "cells", *value_cols, reason.alias("reason")
    )
