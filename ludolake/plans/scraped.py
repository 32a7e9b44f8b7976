"""Parse scraped store, statistics site and studio list pages into raw tables."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions import html
from ludolake.functions.estimates import (
    extract_review_count,
    extract_review_percentage,
    split_ratings,
)
from ludolake.functions.nesting import let
from ludolake.functions.numbers import money_amount
from ludolake.functions.text import build_slug_url
from ludolake.operators.joins import natural_full_join
from ludolake.operators.pages import (
    extract_table,
    first_non_empty_text,
    extract_from_latest_pages,
    extract_labelled_fields,
    extract_results,
)
from ludolake.operators.repair import nullify_missing
from ludolake.operators.shape import conform_to_schema
from ludolake.operators.skew import lookup_join
from ludolake.runtime import checkpointed
from ludolake.sources.inputs import STUDIO_RECORD_SCHEMA

STUDIO_KINDS = ("commercial", "indie")

# Output columns mapped to their table headers in the studio lists and their field labels on game pages.
STUDIO_HEADERS = {
    "developer_name": "Developer",
    "city": "City",
    "administrative_division": "Division",
    "country": "Country",
    "established_since": "Founded",
    "notable_games": "Games",
    "notes": "Notes",
}
GAME_LABELS = {
    "title": "Title:",
    "genres": "Genre:",
    "developer": "Developer:",
    "publisher": "Publisher:",
    "franchise": "Franchise:",
}

STATISTICS_BASE_URL = "https://stats.example/game/"
REVENUE_PARAGRAPH = 14

STUDIO_LIST_SCHEMA = f"page_id bigint, row_no int, {STUDIO_RECORD_SCHEMA}"
STORE_CATALOG_SCHEMA = """
    page_id bigint, pos int, title1 string, link string, title string, genres string, developer string,
    publisher string, franchise string, tot_ratings double, pos_ratings double, neg_ratings double,
    pos_ratings_perc double, link_gamestat string, revenue decimal(20,2)"""


def studio_table_rows(pages: DataFrame) -> DataFrame:
    """Extract the rows of both studio lists, tagged with developer_type. Malformed rows have a non-null `reason`."""
    return extract_table(
        pages, STUDIO_KINDS, "wikitable", STUDIO_HEADERS
    ).withColumnRenamed("kind", "developer_type")


def studio_list(table_rows: DataFrame) -> DataFrame:
    """Return the valid rows from `studio_table_rows`."""
    return conform_to_schema(table_rows.filter("reason IS NULL"), STUDIO_LIST_SCHEMA)


def merge_studio_lists(scraped_list: DataFrame, flat_list: DataFrame) -> DataFrame:
    """Full outer join the scraped and flat studio lists on all shared columns.

    Missing-value markers become null and the join is null-safe. found_in is 'both', 'scraped' or 'flat'.
    """
    merged = natural_full_join(
        nullify_missing(scraped_list), nullify_missing(flat_list)
    )
    found_in = (
        F.when(F.isnull("seq"), "scraped")
        .when(F.isnull("page_id"), "flat")
        .otherwise("both")
    )
    return merged.select(
        "page_id", "row_no", *flat_list.columns, found_in.alias("found_in")
    )


@cache
def _page_text_columns(kind: str) -> dict[str, Column]:
    """Build the text extraction expressions for a page kind. They evaluate to null for other kinds."""
    page = F.when(F.col("kind") == kind, F.col("html"))
    if kind == "listing":
        css_classes = {"title": "title", "release_text": "search_released"}
        return {"results": extract_results(page, "search_resultsRows", css_classes)}
    if kind == "revenue":
        paragraph = F.get(
            html.find_all(html.find(page, "section"), "p"), REVENUE_PARAGRAPH - 1
        )
        return {"amount_text": html.own_text(paragraph)}
    review_rows = F.slice(
        html.children(html.find(page, element_id="userReviews"), "div"), 1, 2
    )
    review_summaries = F.transform(
        review_rows, lambda row: F.get(html.find_all(row, "span"), 2)
    )
    return {
        "labelled": html.text(html.find(page, element_id="genresAndManufacturer")),
        # The second row is the all-time summary. Pages without a separate recent-reviews summary have only one row.
        "sentence": let(
            review_summaries,
            lambda spans: first_non_empty_text(F.get(spans, 1), F.get(spans, 0)),
        ),
    }


def _parse_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    columns = {
        name: column
        for kind in kinds
        for name, column in _page_text_columns(kind).items()
    }
    return extract_from_latest_pages(pages, kinds, lambda df: df.withColumns(columns))


def _explode_results(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.select("page_id", F.inline("results")).select(
        "page_id", "pos", "title", "link", "release_text"
    )


def _extract_game_fields(parsed_pages: DataFrame) -> DataFrame:
    positive, negative = split_ratings(F.col("tot_ratings"), F.col("pos_ratings_perc"))
    return (
        parsed_pages.filter("kind = 'game'")
        .withColumns(
            {
                **extract_labelled_fields(
                    F.col("labelled"), GAME_LABELS, other_labels=["Release Date:"]
                ),
                "tot_ratings": extract_review_count(F.col("sentence")),
                "pos_ratings_perc": extract_review_percentage(F.col("sentence")),
            }
        )
        .select(
            "page_id",
            "url",
            *GAME_LABELS,
            "tot_ratings",
            positive.alias("pos_ratings"),
            negative.alias("neg_ratings"),
            "pos_ratings_perc",
        )
    )


def _extract_revenue(parsed_pages: DataFrame) -> DataFrame:
    revenue = money_amount(F.col("amount_text")).alias("revenue")
    return parsed_pages.filter("kind = 'revenue'").select(
        "page_id", "url", "amount_text", revenue
    )


def listing_rows(pages: DataFrame) -> DataFrame:
    """Return one row per search result on the store's listing pages."""
    return _explode_results(_parse_pages(pages, "listing"))


def game_page_facts(pages: DataFrame) -> DataFrame:
    """Return one row per game page with its labelled fields and review metrics. Missing fields are null."""
    return _extract_game_fields(_parse_pages(pages, "game"))


def revenue_amounts(pages: DataFrame) -> DataFrame:
    """Return one row per statistics site page with its revenue estimate as raw text and as a parsed amount."""
    return _extract_revenue(_parse_pages(pages, "revenue"))


def store_catalog(
    pages: DataFrame, statistics_base_url: str = STATISTICS_BASE_URL
) -> DataFrame:
    """Join search results to their game page fields and third-party revenue estimates.

    Results without a titled game page are dropped. All three page kinds are parsed in a single pass.
    """
    parsed_pages = checkpointed(_parse_pages(pages, "listing", "game", "revenue"))
    results = _explode_results(parsed_pages).selectExpr(
        "page_id", "pos", "title AS title1", "link"
    )
    game_fields = (
        _extract_game_fields(parsed_pages)
        .filter("title IS NOT NULL")
        .drop("page_id")
        .withColumnRenamed("url", "link")
    )
    enriched = lookup_join(results, game_fields, "link", "inner")
    with_stats_url = enriched.withColumn(
        "link_gamestat", build_slug_url(F.col("title1"), statistics_base_url)
    )
    revenues = _extract_revenue(parsed_pages).selectExpr(
        "url AS link_gamestat", "revenue"
    )
    return conform_to_schema(
        lookup_join(with_stats_url, revenues, "link_gamestat", spread_by=["page_id"]),
        STORE_CATALOG_SCHEMA,
    )
