"""Queries that validate, publish and read back the lake tables."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.jobs import chain
from ludolake.jobs.cleaned_zone import (
    LakeLoader,
    refresh_games,
    refresh_media,
    refresh_streams,
)
from ludolake.plans import games, streams, studios, tables
from ludolake.plans.derived import read_tables
from ludolake.runtime import concurrently, make_scratch_path
from ludolake.sources.lake import Lake


def _create_lake_loader(spark: SparkSession, folder: str) -> LakeLoader:
    return LakeLoader.between(spark, folder, make_scratch_path(spark, "lake"))


def clean_studios(spark: SparkSession, folder: str) -> DataFrame:
    """Load the corrected studio list, deduplicated by cleaned name."""
    return _create_lake_loader(spark, folder).load_source(tables.LISTED_STUDIOS)


def clean_player_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the estimated owner count for each game."""
    return _create_lake_loader(spark, folder).load_source(tables.PLAYER_COUNTS)


def clean_game_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Load each game's prices, playtimes, genres and companies from the usage API data."""
    return _create_lake_loader(spark, folder).load_source(tables.GAME_USAGE)


def clean_store_games(spark: SparkSession, folder: str) -> DataFrame:
    """Load each game's ratings, third-party revenue, genres and companies from the scraped store data."""
    return _create_lake_loader(spark, folder).load_source(tables.STORE_GAMES)


def clean_game_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load each game's prices, text fields, release month, tags and companies from the store API data."""
    return _create_lake_loader(spark, folder).load_source(tables.GAME_DETAILS)


def game_master(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all four sources into one row per game, with review-based and owner-based revenue estimates."""
    return _create_lake_loader(spark, folder).load_game_master()


def known_games(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile games across all four sources, showing ID and title mismatches and games missing from the master."""
    return games.reconcile_game_keys(*read_tables(spark, folder, *games.MERGED_SOURCES))


def studio_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load the studio dimension: listed studios plus those referenced only by games."""
    return _create_lake_loader(spark, folder).complete_studios()


def studio_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bridge table with one row per game and studio, up to three studios per game."""
    return _create_lake_loader(spark, folder).load_studio_bridge()


def games_cleaned_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Load all eight game and studio tables and return a per-table summary of raw row outcomes."""
    return refresh_games(spark, folder, make_scratch_path(spark, "lake"))


def landed_to_game_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the game master from landed API responses and scraped pages, and return its main columns."""
    return chain.landed_to_games(
        spark, folder, make_scratch_path(spark, "chain")
    ).select(
        "app_id",
        "title",
        "genre1",
        "genre2",
        "developer1",
        "developer2",
        "publisher1",
        "tag1",
        "release_date",
        "has_dlc",
        "initial_price",
        "owners_estimate",
        "total_ratings",
        "positivity",
        "revenue_thirdparty",
        "revenue_reviews",
        "revenue_owners",
    )


def uploaded_to_cleaned_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Build the game master from the latest delivered files and join each game's studio data."""
    target = make_scratch_path(spark, "chain")
    chain.deliveries_to_games(spark, folder, target)
    lake_tables = Lake(spark, f"{target}/lake").read_all(
        tables.GAMES, tables.STUDIO_BRIDGE, tables.STUDIOS
    )
    return studios.with_first_studio(*lake_tables)


def clean_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Load movies that have a genre, with two genre names, flags and the release month."""
    return _create_lake_loader(spark, folder).load_source(tables.MOVIES)


def clean_series(spark: SparkSession, folder: str) -> DataFrame:
    """Load series that have a genre and a first air date, conformed to the movie schema."""
    return _create_lake_loader(spark, folder).load_source(tables.SERIES)


def media_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return audience reception metrics for movies and series matching each game's genre and release month."""
    return refresh_media(spark, folder, make_scratch_path(spark, "lake")).drop(
        "media_affinity_id"
    )


def game_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's foreign keys to its representative studio bridge row and media row."""
    loader = _create_lake_loader(spark, folder)
    titles = loader.load_game_master().select("app_id", "title")
    return games.with_foreign_keys(
        titles, *concurrently(spark, loader.load_studio_bridge, loader.load_media)
    )


def clean_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Load all stream observations, casting column types and converting missing-value placeholders to null."""
    return _create_lake_loader(spark, folder).load_streams()


def streamed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stream observations whose game name matches a known game title."""
    return refresh_streams(spark, folder, make_scratch_path(spark, "lake"))


def polls_to_cleaned_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed poll files into the stream master, then return all cleaned observations with their `app_id`."""
    target = make_scratch_path(spark, "chain")
    chain.polls_to_streamed_games(spark, folder, target)
    return streams.with_app_ids(
        *Lake(spark, f"{target}/lake").read_all(tables.STREAMS, tables.STREAMED_GAMES)
    )
