"""Clean movies and series, and join their metrics to games by genre and release month."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.dates import month_of_iso_date
from ludolake.functions.flags import COMPARISON_DECIMALS, exceeds, in_exactly_one
from ludolake.functions.lists import decode_number_list
from ludolake.operators.joins import lookup_columns
from ludolake.operators.keys import with_surrogate_key
from ludolake.operators.repair import nullify_missing
from ludolake.operators.shape import (
    CleaningResult,
    RowValidation,
    conform_to_schema,
    union_labelled,
)
from ludolake.plans import tables
from ludolake.plans.game_sources import GENRE_FLAGS, genre_flags

MOVIE, SERIES = "movie", "series"

# Media with an average vote above this threshold are considered successful.
SUCCESS_VOTE = 6.55

GAME_COLUMNS = ("app_id", "title", "release_date", *GENRE_FLAGS)
MEDIA_COLUMNS = (
    "media_vote_average",
    "media_vote_count",
    "media_popularity",
    "has_successful_media",
)

_AGG_BY_MEASURE = {"vote_average": "avg", "vote_count": "sum", "popularity": "sum"}

# Join keys for games, movies and series: the genre flag (at most one is set) and the release month.
_PERIOD_KEY_EXPRS = (
    "CASE WHEN action THEN 1 WHEN adventure THEN 2 WHEN action_and_adventure THEN 3 END AS flag",
    "release_date AS month",
)


def genre_names(genres: DataFrame, medium: str) -> DataFrame:
    """Return the (id, name) genre lookup for the given medium."""
    return genres.filter(f"medium = '{medium}'").selectExpr("id", "name")


@cache
def _genre_ids_and_month(date_column: str) -> dict[str, Column]:
    genre_ids = decode_number_list(F.col("genre_ids"))
    return {
        "genre_1": F.get(genre_ids, 0),
        "genre_2": F.coalesce(F.get(genre_ids, 1), F.lit(0)),
        "release_month": month_of_iso_date(F.col(date_column)),
    }


def _with_genre_names(
    validation: RowValidation, genres: DataFrame, medium: str
) -> DataFrame:
    column_mapping = {"genre_1": "genre_name1", "genre_2": "genre_name2"}
    return lookup_columns(
        validation.accepted, genre_names(genres, medium), column_mapping
    )


def _shared_columns() -> dict[str, Column]:
    has_name = F.coalesce("genre_name1", "genre_name2").isNotNull()
    return {
        "genre_accumulated": F.when(
            has_name, F.concat_ws(",", "genre_name1", "genre_name2")
        ),
        "release_date": F.col("release_month"),
        "release_year": F.year("release_month"),
    }


@cache
def _movie_columns() -> dict[str, Column]:
    return {
        **_shared_columns(),
        **genre_flags(F.col("genre_name1"), F.col("genre_name2")),
    }


def clean_movies(raw: DataFrame, genres: DataFrame) -> CleaningResult:
    """Clean movies, adding two genre names, genre flags and the release month. Reject rows without a genre."""
    validation = RowValidation(
        nullify_missing(raw).withColumns(_genre_ids_and_month("release_date")),
        {"genre_1": "no genre"},
    )
    return CleaningResult(
        conform_to_schema(
            _with_genre_names(validation, genres, MOVIE),
            tables.MOVIES.schema,
            **_movie_columns(),
        ),
        validation,
    )


@cache
def _series_columns() -> dict[str, Column]:
    return {
        **_shared_columns(),
        "title": F.col("name"),
        "original_title": F.col("original_name"),
        "action_and_adventure": in_exactly_one(
            F.col("genre_name1"), F.col("genre_name2"), "Action & Adventure"
        ),
    }


def clean_series(raw: DataFrame, genres: DataFrame) -> CleaningResult:
    """Clean series and align their column names with movies. Reject rows missing a genre or first air date."""
    parsed = nullify_missing(raw).withColumns(_genre_ids_and_month("first_air_date"))
    validation = RowValidation(
        parsed, {"genre_1": "no genre", "release_month": "no date"}
    )
    return CleaningResult(
        conform_to_schema(
            _with_genre_names(validation, genres, SERIES),
            tables.SERIES.schema,
            **_series_columns(),
        ),
        validation,
    )


def _with_period_metrics(
    games: DataFrame, movies: DataFrame, series: DataFrame
) -> DataFrame:
    """Join movie and series metrics to games on genre flag and release month.

    The media are aggregated first. Three flags across all months of four-digit years give at most 360,000 rows
    regardless of input size, so the aggregate is broadcast to avoid shuffling the games.
    """
    media = union_labelled({MOVIE: movies, SERIES: series}, "medium").selectExpr(
        "medium", *_PERIOD_KEY_EXPRS, *_AGG_BY_MEASURE
    )
    period_metrics = (
        media.filter("flag IS NOT NULL AND month IS NOT NULL")
        .groupBy("flag", "month")
        .agg(
            *(
                F.expr(
                    f"{agg_func}({measure}) FILTER (WHERE medium = '{medium}') AS {medium}_{measure}"
                )
                for medium in (MOVIE, SERIES)
                for measure, agg_func in _AGG_BY_MEASURE.items()
            )
        )
    )
    movie_sort_key, series_sort_key = (
        f"struct(round({medium}_vote_average, {COMPARISON_DECIMALS}) AS mean, {medium}_vote_count AS votes, "
        f"round({medium}_popularity, {COMPARISON_DECIMALS}) AS popularity)"
        for medium in (MOVIE, SERIES)
    )
    metrics_lookup = period_metrics.selectExpr(
        "*",
        f"{series_sort_key} != {movie_sort_key} AS series_differ",
        f"{series_sort_key} > {movie_sort_key} AS series_win",
    )
    return games.selectExpr("*", *_PERIOD_KEY_EXPRS).join(
        F.broadcast(metrics_lookup), ["flag", "month"], "left"
    )


@cache
def _metric_columns(of_series: str) -> dict[str, Column]:
    metrics = {
        f"media_{name}": F.expr(f"if({of_series}, {SERIES}_{name}, {MOVIE}_{name})")
        for name in _AGG_BY_MEASURE
    }
    is_successful = F.when(
        F.isnotnull("flag"), exceeds(metrics["media_vote_average"], SUCCESS_VOTE)
    )
    return {**metrics, "has_successful_media": is_successful}


def media_affinity(games: DataFrame, movies: DataFrame, series: DataFrame) -> DataFrame:
    """Return a row of movie metrics for each game with a genre flag, matched on flag and release month.

    Series only have the combined Action & Adventure genre, so games in that genre get a second row with the series
    metrics if they differ. is_chosen marks the row with the higher average vote, with ties broken by vote count
    and then popularity.
    """
    media_types = f"if(action_and_adventure AND series_differ, array('{MOVIE}', '{SERIES}'), array('{MOVIE}'))"
    is_series = f"(medium = '{SERIES}')"
    with_metrics = (
        _with_period_metrics(games, movies, series)
        .filter("flag IS NOT NULL")
        .selectExpr("*", f"explode({media_types}) AS medium")
        .withColumns(
            {
                **_metric_columns(is_series),
                "is_chosen": F.expr(f"{is_series} = (series_win <=> true)"),
            }
        )
    )
    keyed = with_surrogate_key(with_metrics, "media_affinity_id", ["app_id", "medium"])
    return conform_to_schema(keyed, tables.MEDIA_AFFINITY.schema)


def with_chosen_media(
    games: DataFrame, movies: DataFrame, series: DataFrame
) -> DataFrame:
    """Add `MEDIA_COLUMNS` from each game's chosen `media_affinity` row, or nulls if it has no genre flag."""
    with_metrics = _with_period_metrics(games, movies, series).withColumns(
        _metric_columns("series_win")
    )
    return with_metrics.selectExpr(*games.columns, *MEDIA_COLUMNS)
