"""Individual cleaning steps applied to full raw inputs, for previewing a rule before using it in a load."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions import companies
from ludolake.functions.dates import date_parts
from ludolake.functions.lists import decode_number_list, decode_text_list
from ludolake.functions.text import null_if_missing, clean_title
from ludolake.operators.repair import nullify_missing
from ludolake.operators.rewriting import rewrite_steps, apply_final_rewrites
from ludolake.operators.shape import melt, union_labelled
from ludolake.plans import game_sources
from ludolake.plans.corrections import build_join_corrections, load_corrections
from ludolake.sources.inputs import InputFolder


def _explode_company_names(
    spark: SparkSession, folder: str, parse_names: Callable[[Column], Column]
) -> DataFrame:
    unpivoted = melt(
        InputFolder(spark, folder).read("usage_stats"),
        ["developer", "publisher"],
        "string",
        "role",
        ["seq"],
    )
    names = unpivoted.select("seq", "role", F.posexplode(parse_names(F.col("value"))))
    return names.selectExpr("seq", "role", "pos + 1 AS pos", "col AS name")


def company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each usage record's developers and publishers into one row per name, with legal suffixes removed."""
    return _explode_company_names(spark, folder, companies.company_names)


def company_names_by_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Like `company_names`, but also strip legal suffixes inside words, to match names cleaned that way."""
    return _explode_company_names(spark, folder, companies.company_names_by_substring)


def title_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usage record's title after substring rewrites, and its final title after wildcard overrides."""
    inputs = InputFolder(spark, folder)
    corrections = load_corrections(inputs.read("fix_rules"))
    cleaned = game_sources.with_clean_title(
        inputs.read("usage_stats"), "name", corrections
    )
    titles = game_sources.with_final_title(
        cleaned.selectExpr("seq", "title AS clean_title", "title"), corrections
    )
    return titles.withColumnRenamed("title", "final_title")


def title_correction_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every change the title rules make to each distinct usage record name, for auditing large rule tables."""
    inputs = InputFolder(spark, folder)
    corrections = build_join_corrections(inputs.read("fix_rules"))
    name_col = null_if_missing(F.col("name"))
    names = (
        inputs.read("usage_stats")
        .select(name_col.alias("raw_title"), name_col.alias("text"))
        .distinct()
    )
    rewrites = rewrite_steps(names.select("text"), corrections.title_rewrites)
    cleaned = apply_final_rewrites(names, "text", rewrites).withColumn(
        "text", clean_title(F.col("text"))
    )
    overrides = rewrite_steps(cleaned.select("text"), corrections.title_overrides)
    steps_by_kind = {
        "substring": rewrites.withColumn("raw_title", F.col("text")),
        "like": cleaned.join(overrides, "text"),
    }
    return union_labelled(steps_by_kind, "kind").selectExpr(
        "kind",
        "raw_title",
        "rule_no",
        "before AS title_before",
        "result AS title_after",
    )


def plain_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Strip known markup from each store record's description, languages and system requirements."""
    text_exprs = game_sources.plain_texts()
    return (
        InputFolder(spark, folder)
        .read("store_details")
        .withColumns(text_exprs)
        .select("seq", *text_exprs)
    )


def release_months(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each store record's release month from multilingual text; dates known to be wrong become null."""
    inputs = InputFolder(spark, folder)
    parsed = game_sources.with_release_month(
        inputs.read("store_details"), load_corrections(inputs.read("fix_rules"))
    )
    return parsed.select("seq", "release_date").withColumns(
        date_parts(F.col("release_date"), "release")
    )


def decode_list_text(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each series' genre IDs and countries into arrays, and flag rows where either value is malformed."""
    series = nullify_missing(
        InputFolder(spark, folder)
        .read("series_rows")
        .select("seq", "genre_ids", "origin_country")
    )
    return series.withColumns(
        {
            "ids": decode_number_list(F.col("genre_ids")),
            "countries": decode_text_list(F.col("origin_country")),
        }
    ).selectExpr(
        "seq",
        "ids AS genre_ids",
        "countries AS origin_country",
        "isnull(ids) != isnull(genre_ids) OR isnull(countries) != isnull(origin_country) AS is_malformed",
    )
