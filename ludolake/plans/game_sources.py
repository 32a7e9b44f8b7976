"""Clean and deduplicate each of the four raw game sources to one row per game.

Only the id and title are derived before deduplication; the other columns are computed for the remaining
rows, and only if they are used.
"""

from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.companies import company_names, extract_company_names
from ludolake.functions.dates import release_month
from ludolake.functions.estimates import estimated_units
from ludolake.functions.flags import pair_flags
from ludolake.functions.lists import (
    DEFAULT_SLOT_COUNT,
    array_to_columns,
    split_list,
    unpack_record,
)
from ludolake.functions.numbers import MONEY_TYPE, from_cents, whole_number
from ludolake.functions.text import (
    ReplacementRules,
    app_id_in_link,
    normalize_title,
    null_if_empty,
    null_if_missing,
    override_like,
    strip_markup,
    clean_title,
    trim_space,
)
from ludolake.operators.dedupe import keep_first
from ludolake.operators.joins import enrich
from ludolake.operators.repair import nullify_for_keys, nullify_missing
from ludolake.operators.rewriting import rewrite_column
from ludolake.operators.shape import CleaningResult, RowValidation, conform_to_schema
from ludolake.plans import tables
from ludolake.plans.corrections import Corrections

# Markup stripped from all three store text columns, with additions for prose and for system requirements.
LAYOUT_MARKUP = (
    "<br>",
    "</br>",
    "<br />",
    "<li>",
    "</li>",
    "<p>",
    "</p>",
    "<strong>",
    "</strong>",
    '<ul class="bb_ul">',
    "</ul>",
    '<h2 class="bb_tag">',
    "</h2>",
)
PROSE_MARKUP = (
    *LAYOUT_MARKUP,
    "<a href=",
    "<img src=",
    "<h1>",
    "</h1>",
    "<i>",
    "</i>",
    "<a>",
    "</a>",
)
REQUIREMENTS_MARKUP = (*LAYOUT_MARKUP, "\r", "\t", "\n")

GENRE_FLAGS = ("action", "adventure", "action_and_adventure")

_ID_AND_TITLE = {"app_id": "no app id", "title": "no title"}
_ID_THEN_TITLE = ("app_id", "title")
_TITLE_THEN_ID = ("title", "app_id")


def genre_flags(first_genre: Column, second_genre: Column) -> dict[str, Column]:
    """Build the mutually exclusive genre flags used to compare games with movies."""
    return dict(
        zip(GENRE_FLAGS, pair_flags([first_genre, second_genre], "Action", "Adventure"))
    )


@lru_cache
def _normalized_title(column: str, rewrites: ReplacementRules) -> Column:
    return normalize_title(F.col(column), rewrites)


@lru_cache
def _overridden_title(overrides: ReplacementRules) -> Column:
    return override_like(F.col("title"), overrides)


def with_clean_title(rows: DataFrame, name: str, corrections: Corrections) -> DataFrame:
    """Add a normalized `title` by applying the substring rewrites to the column given by `name`."""
    if not isinstance(corrections.title_rewrites, DataFrame):
        return rows.withColumn(
            "title", _normalized_title(name, tuple(corrections.title_rewrites))
        )
    with_title = rows.withColumn("title", null_if_missing(F.col(name)))
    return rewrite_column(with_title, "title", corrections.title_rewrites).withColumn(
        "title", clean_title(F.col("title"))
    )


def with_final_title(rows: DataFrame, corrections: Corrections) -> DataFrame:
    """Apply the wildcard overrides to `title`."""
    if not isinstance(corrections.title_overrides, DataFrame):
        return rows.withColumn(
            "title", _overridden_title(tuple(corrections.title_overrides))
        )
    return rewrite_column(rows, "title", corrections.title_overrides)


def _validate_games(
    raw: DataFrame, app_id: Column, name: str, corrections: Corrections
) -> RowValidation:
    return RowValidation(
        with_clean_title(raw.withColumn("app_id", app_id), name, corrections),
        _ID_AND_TITLE,
    )


@cache
def _delimited_list_columns(genres: str) -> dict[str, Column]:
    return {
        "genre_list": split_list(F.col(genres)),
        "developer_list": company_names(F.col("developer")),
        "publisher_list": company_names(F.col("publisher")),
        "has_publisher": F.isnotnull("publisher"),
    }


@cache
def _slot_and_flag_columns() -> dict[str, Column]:
    """Build the shared numbered columns and flags derived from genre_list, developer_list and publisher_list."""
    genres = array_to_columns(F.col("genre_list"), "genre")
    developers = array_to_columns(F.col("developer_list"), "developer")
    return {
        **genres,
        **developers,
        **array_to_columns(F.col("publisher_list"), "publisher"),
        **genre_flags(genres["genre1"], genres["genre2"]),
        "has_another_developer": developers["developer2"].isNotNull(),
    }


@cache
def _player_count_columns() -> dict[str, Column]:
    title, owners, app_id = unpack_record(
        F.col("title"), F.col("players_estimate"), F.col("steam_app_id")
    )
    return {
        "raw_title": F.col("title"),
        "title": null_if_empty(title),
        "owners_estimate": whole_number(owners),
        "app_id": whole_number(app_id),
    }


def clean_player_counts(raw: DataFrame) -> CleaningResult:
    """Clean the owner estimates, keeping the earliest row per id, then per title.

    Whole records often arrive packed into the title column and are unpacked first.
    """
    required_columns = {
        "title": "no title",
        "owners_estimate": "no number of owners",
        "app_id": "no app id",
    }
    validation = RowValidation(
        nullify_missing(raw).withColumns(_player_count_columns()), required_columns
    )
    deduped = keep_first(validation.accepted, _ID_THEN_TITLE)
    return CleaningResult(
        conform_to_schema(deduped, tables.PLAYER_COUNTS.schema),
        validation,
        _ID_THEN_TITLE,
    )


@cache
def _usage_columns() -> dict[str, Column]:
    return {
        "average_playtime_forever": F.col("average_forever"),
        "average_playtime_2weeks": F.col("average_2weeks"),
        "median_playtime_forever": F.col("median_forever"),
        "median_playtime_2weeks": F.col("median_2weeks"),
        "current_price": from_cents(F.col("price")),
        "initial_price": from_cents(F.col("initialprice")),
        **_slot_and_flag_columns(),
    }


def clean_game_usage(raw: DataFrame, corrections: Corrections) -> CleaningResult:
    """Clean the usage API's playtimes, owner ranges and prices, keeping the earliest row per id, then per title."""
    validation = _validate_games(raw, F.col("appid"), "name", corrections)
    games = nullify_missing(
        keep_first(validation.accepted, _ID_THEN_TITLE), without=["title"]
    )
    parsed = games.withColumns(_delimited_list_columns("genre"))
    return CleaningResult(
        conform_to_schema(parsed, tables.GAME_USAGE.schema, **_usage_columns()),
        validation,
        _ID_THEN_TITLE,
    )


@cache
def _store_columns() -> dict[str, Column]:
    def concat_names(column: str) -> Column:
        return F.when(F.array_size(column) > 0, F.array_join(column, ", "))

    ratings = F.col("tot_ratings").try_cast("bigint")
    return {
        "developers": concat_names("developer_list"),
        "publishers": concat_names("publisher_list"),
        "total_ratings": ratings,
        "estimated_units": estimated_units(ratings),
        "positivity": F.col("pos_ratings_perc"),
        "revenue_thirdparty": F.col("revenue").try_cast(MONEY_TYPE),
        **array_to_columns(split_list(F.col("franchise")), "franchise"),
        **_slot_and_flag_columns(),
    }


def clean_store_games(raw: DataFrame, corrections: Corrections) -> CleaningResult:
    """Clean the store scrape's ratings and third-party revenue, keeping the earliest row per title, then per id.

    Title overrides are applied after deduplication, so duplicate titles may remain until the sources are merged.
    """
    validation = _validate_games(
        raw, app_id_in_link(F.col("link")), "title", corrections
    )
    games = nullify_missing(
        keep_first(validation.accepted, _TITLE_THEN_ID), without=["title"]
    )
    parsed = with_final_title(games, corrections).withColumns(
        _delimited_list_columns("genres")
    )
    return CleaningResult(
        conform_to_schema(parsed, tables.STORE_GAMES.schema, **_store_columns()),
        validation,
        _TITLE_THEN_ID,
    )


@cache
def plain_texts() -> dict[str, Column]:
    """Build expressions that strip known markup from a store record's description, languages and system requirements."""

    def to_plain_text(column: str, markup: tuple[str, ...]) -> Column:
        return strip_markup(null_if_missing(F.col(column)), markup)

    return {
        "detailed_description": to_plain_text("detailed_description", PROSE_MARKUP),
        "languages": F.replace(
            to_plain_text("supported_languages", PROSE_MARKUP), F.lit("*"), F.lit(" ")
        ),
        "pc_requirements_minimum": to_plain_text(
            "pc_requirements.minimum", REQUIREMENTS_MARKUP
        ),
    }


@cache
def _release_month() -> Column:
    return release_month(F.col("release_date.date"))


def with_release_month(records: DataFrame, corrections: Corrections) -> DataFrame:
    """Parse release_date to the first day of its month, or null if it is unparseable or known to be wrong."""
    parsed = records.withColumn("release_date", _release_month())
    return nullify_for_keys(
        parsed,
        "release_date",
        F.col("steam_appid").cast("string"),
        corrections.undated_apps,
    )


@cache
def _record_list_columns() -> dict[str, Column]:
    def get_first_descriptions(column: str) -> Column:
        return F.transform(
            F.slice(f"{column}.description", 1, DEFAULT_SLOT_COUNT), trim_space
        )

    return {
        "genre_list": get_first_descriptions("genres"),
        "tag_list": get_first_descriptions("categories"),
        "developer_list": extract_company_names(F.col("developers")),
        "publisher_list": extract_company_names(F.col("publishers")),
        "has_publisher": F.isnotnull("publishers"),
    }


@cache
def _details_columns() -> dict[str, Column]:
    return {
        "game_type": null_if_missing(F.col("type")),
        "initial_price": from_cents(F.col("price_overview.initial")),
        "current_price": from_cents(F.col("price_overview.final")),
        "discount": F.col("price_overview.discount_percent"),
        "metacritic_score": F.col("metacritic.score"),
        "total_nr_recommendations": F.col("recommendations.total"),
        "has_dlc": F.isnotnull("dlc"),
        **array_to_columns(F.col("tag_list"), "tag"),
        **_slot_and_flag_columns(),
    }


def clean_game_details(raw: DataFrame, corrections: Corrections) -> CleaningResult:
    """Clean the store API's nested records, keeping the earliest row per id, then per title.

    Parses the release month and strips markup. The long text columns are excluded from deduplication by title,
    so they are shuffled once, by id, and only if they are used.
    """

    def build_output(games: DataFrame) -> DataFrame:
        parsed = with_release_month(games, corrections).withColumns(
            _record_list_columns()
        )
        return conform_to_schema(
            parsed, tables.GAME_DETAILS.schema, **_details_columns()
        )

    def build_in_single_scan(keys: DataFrame) -> DataFrame:
        return build_output(
            earliest_per_id.join(
                keep_first(keys, _ID_THEN_TITLE).select("app_id"), "app_id"
            )
        )

    validation = _validate_games(raw, F.col("steam_appid"), "name", corrections)
    earliest_per_id = keep_first(validation.accepted, ["app_id"]).withColumns(
        plain_texts()
    )
    deduped = keep_first(validation.accepted, _ID_THEN_TITLE).drop(*plain_texts())
    cleaned = build_output(
        enrich(deduped, "app_id", earliest_per_id.select("app_id", *plain_texts()))
    )
    return CleaningResult(cleaned, validation, _ID_THEN_TITLE, build_in_single_scan)
