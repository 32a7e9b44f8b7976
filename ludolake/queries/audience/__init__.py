"""Analyses of live-stream viewership for games."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.operators.bootstrap import bootstrap_mean_ci
from ludolake.operators.summaries import approximate_quartiles, box_stats
from ludolake.plans import tables
from ludolake.plans.derived import TableSource, read_tables
from ludolake.plans.streams import join_streams, count_observations_by_viewers


def _read_revenue_games_and_streams(
    spark: SparkSession, folder: TableSource
) -> tuple[DataFrame, DataFrame]:
    games, streams = read_tables(spark, folder, tables.GAMES, tables.STREAMS)
    games_with_revenue = games.select("title", "genre1", "revenue_reviews").filter(
        "genre1 IS NOT NULL AND revenue_reviews > 0"
    )
    return games_with_revenue, streams.dropna(subset=["user_name", "viewer_count"])


def audience_points(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Return viewer count and revenue per stream observation of games with positive revenue, excluding nulls."""
    joined = join_streams(*_read_revenue_games_and_streams(spark, folder))
    return joined.select(
        "title", "genre1", "revenue_reviews", "user_name", "viewer_count"
    )


def audience_box_stats(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute box plot statistics for viewer counts in `audience_points`, per primary genre and overall."""
    counts_by_scope = count_observations_by_viewers(
        *_read_revenue_games_and_streams(spark, folder)
    ).selectExpr(
        "stack(2, 'genre', genre1, 'all', '') AS (scope, genre1)",
        "viewer_count",
        "observations",
    )
    return box_stats(
        counts_by_scope, ["scope", "genre1"], "viewer_count", weight="observations"
    )


def audience_mean_interval(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute mean viewer count in `audience_points` per primary genre, with a 95% bootstrap confidence interval."""
    counts = count_observations_by_viewers(
        *_read_revenue_games_and_streams(spark, folder)
    )
    return bootstrap_mean_ci(counts, "genre1", "viewer_count", weight="observations")


def approx_viewer_quartiles(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute approximate viewer count quartiles per streamed game name, without sorting the observations."""
    [streams] = read_tables(spark, folder, tables.STREAMS)
    return approximate_quartiles(streams, ["game_name"], "viewer_count")


def streams_by_headline(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Join stream observations to games on the stream title, and flag whether `game_name` also matches."""
    games, streams = read_tables(spark, folder, tables.GAMES, tables.STREAMS)
    return join_streams(
        games.select("app_id", "title"), streams, on="title"
    ).selectExpr(
        "stream_id",
        "snapshot_ts",
        "app_id",
        "title",
        "user_name",
        "language",
        "viewer_count",
        "game_name <=> title AS same_game_name",
    )
