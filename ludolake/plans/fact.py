"""The warehouse's fact table: one row per game, studio and stream observation."""

from pyspark.sql import DataFrame

from ludolake.operators.shape import conform_to_schema
from ludolake.operators.skew import join_to_many, lookup_join
from ludolake.plans import tables
from ludolake.sources.lake import TableProvider

_STUDIO_COLUMNS = ("developer_name", "developer_type", "country", "city")


def game_facts(games: DataFrame) -> DataFrame:
    """Rename game columns to match the fact table schema."""
    return games.withColumnsRenamed(
        {"total_ratings": "total_ratings_store", "positivity": "positivity_store"}
    )


def fact_sheet(
    cleaned_tables: TableProvider, referenced_games_only: bool = False
) -> DataFrame:
    """Join the cleaned tables into the fact table. Games without studios or streams get nulls in those columns.

    With `referenced_games_only`, a studio's attributes appear only on the one game that the studio references.
    The stream observations are by far the largest input, so they are joined last and shuffled at most once.
    """
    game_master, studio_bridge, studio_dim, media_affinity, streamed_games = (
        cleaned_tables.read_all(
            tables.GAMES,
            tables.STUDIO_BRIDGE,
            tables.STUDIOS,
            tables.MEDIA_AFFINITY,
            tables.STREAMED_GAMES,
        )
    )
    studio_links = studio_bridge.selectExpr(
        "app_id",
        (
            "if(is_studio_pointer, developer_id, NULL) AS developer_id"
            if referenced_games_only
            else "developer_id"
        ),
    )
    studios = lookup_join(
        studio_links,
        studio_dim.select("developer_id", *_STUDIO_COLUMNS),
        "developer_id",
        spread_by=["app_id"],
    )
    media_flags = media_affinity.filter("is_chosen").select(
        "app_id", "has_successful_media"
    )
    games = (
        game_facts(game_master)
        .join(media_flags, "app_id", "left")
        .join(studios, "app_id", "left")
    )
    observations = streamed_games.drop("title")
    facts = games.select(
        "app_id", *(name for name in tables.FACT_SHEET.columns if name in games.columns)
    )
    return conform_to_schema(
        join_to_many(facts, observations, "app_id", ["stream_id"], "left"),
        tables.FACT_SHEET.schema,
    )
