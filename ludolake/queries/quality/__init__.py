"""Data quality reports for the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.jobs.admission import admit_inputs
from ludolake.operators.dedupe import drop_exact_duplicates, find_duplicate_rows
from ludolake.operators.integrity import find_orphans
from ludolake.operators.shape import union_labelled
from ludolake.plans import studios, tables
from ludolake.plans.derived import RAW_INPUT_BY_TABLE, DerivedTables
from ludolake.plans.media import MOVIE, SERIES, genre_names
from ludolake.runtime import checkpointed, make_scratch_path
from ludolake.sources.inputs import InputFolder


def duplicate_stream_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all duplicate stream observations, ignoring `snapshot_ts`, with the size of each duplicate group."""
    duplicates = find_duplicate_rows(
        InputFolder(spark, folder).read("stream_polls"), ["snapshot_ts"]
    )
    return duplicates.select(
        "id", "snapshot_ts", "user_id", "game_name", "title", "viewer_count", "copies"
    )


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows, distinct rows and rows with an exact duplicate in each raw studio and game file."""

    def summarize_duplicates(input_name: str) -> DataFrame:
        return drop_exact_duplicates(
            InputFolder(spark, folder).read(input_name)
        ).selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_rows",
            "coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS rows_with_a_copy",
        )

    return union_labelled(
        {
            RAW_INPUT_BY_TABLE[table]: summarize_duplicates(RAW_INPUT_BY_TABLE[table])
            for table in tables.GAME_SOURCES
        },
        "table_name",
    )


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that violate each key, not-null and length constraint of a relational load."""
    return admit_inputs(spark, folder, make_scratch_path(spark, "admission"))


def rejected_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw rows rejected during cleaning, with their target table and rejection reason."""
    derived_tables = DerivedTables(InputFolder(spark, folder))
    rejected_by_table = {
        table.name: derived_tables.cleaned(table).screening.rejected.select(
            "seq", "reason"
        )
        for table in (*tables.GAME_SOURCES, tables.MOVIES, tables.SERIES)
    }
    return union_labelled(rejected_by_table, "table_name")


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned studio, game and genre foreign keys, with the number of rows referencing each."""
    inputs = InputFolder(spark, folder)
    read_table = DerivedTables(inputs).read
    genres = inputs.read("media_genres")
    games = checkpointed(read_table(tables.GAMES).select(*studios.GAME_COLUMNS))
    referenced_studios = games.select(F.explode(studios.distinct_studio_names()))
    relations = {
        "game_studio": (
            referenced_studios,
            read_table(tables.LISTED_STUDIOS).select("developer_name"),
        ),
        "stream_game": (
            read_table(tables.STREAMS).select("game_name"),
            games.select("title"),
        ),
        "players_game": (
            read_table(tables.PLAYER_COUNTS).select("app_id"),
            games.select("app_id"),
        ),
        "details_game": (
            read_table(tables.GAME_DETAILS).select("app_id"),
            games.select("app_id"),
        ),
        "movie_genre": (
            read_table(tables.MOVIES).select("genre_1"),
            genre_names(genres, MOVIE).select("id"),
        ),
        "series_genre": (
            read_table(tables.SERIES).select("genre_1"),
            genre_names(genres, SERIES).select("id"),
        ),
    }
    return union_labelled(
        {
            name: find_orphans(*child_and_parent)
            for name, child_and_parent in relations.items()
        },
        "relation",
    )
