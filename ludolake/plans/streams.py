"""Clean live-stream observations, join them to games and sample them by quota."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.functions.dates import utc_instant
from ludolake.operators.ranking import top_per_group
from ludolake.operators.repair import nullify_missing
from ludolake.operators.shape import conform_to_schema
from ludolake.operators.skew import broadcast_if_small, join_to_many, lookup_join
from ludolake.plans import tables
from ludolake.runtime import checkpointed

# Maximum streams sampled per game in each poll, ordered by game rank (most watched first).
STREAM_QUOTAS = (100,) + (25,) * 18


def clean_streams(raw: DataFrame) -> DataFrame:
    """Convert missing-value markers to null and parse started_at as a timestamp. Duplicates are kept."""
    return conform_to_schema(
        nullify_missing(raw),
        tables.STREAMS.schema,
        started_at=utc_instant(F.col("started_at")),
    )


def join_streams(
    games: DataFrame, streams: DataFrame, on: str = "game_name", how: str = "inner"
) -> DataFrame:
    """Join each game to the stream observations whose `on` column exactly matches its title.

    Adds stream_id, snapshot_ts, game_name, user_name, language and viewer_count. With how='left', games without
    observations are kept. Pass only the game columns that are needed.
    """
    observations = streams.selectExpr(
        f"{on} AS title",
        "id AS stream_id",
        "snapshot_ts",
        "game_name",
        "user_name",
        "language",
        "viewer_count",
    )
    return join_to_many(games, observations, "title", ["stream_id"], how)


def count_observations_by_viewers(games: DataFrame, streams: DataFrame) -> DataFrame:
    """Count `observations` per game and viewer_count.

    This frequency table is sufficient for viewer statistics and much smaller than the raw observations.
    """
    frequencies = (
        streams.dropna(subset=["game_name", "viewer_count"])
        .groupBy(F.col("game_name").alias("title"), "viewer_count")
        .agg(F.count("*").alias("observations"))
    )
    return lookup_join(frequencies, games, "title", "inner")


def streamed_games(
    games: DataFrame, streams: DataFrame, on: str = "game_name"
) -> DataFrame:
    """Return the observations that match a known game, each with a surrogate key.

    Duplicate observations have no natural key, so the id is derived from row position and only stable once written.
    """
    matched = join_streams(games.select("app_id", "title"), streams, on)
    return conform_to_schema(
        matched,
        tables.STREAMED_GAMES.schema,
        streamed_games_id=F.monotonically_increasing_id(),
    )


def with_app_ids(streams: DataFrame, matched_streams: DataFrame) -> DataFrame:
    """Add app_id to each observation by looking up its game name in `streamed_games`. Unmatched rows get null."""
    app_id_lookup = broadcast_if_small(
        checkpointed(
            matched_streams.selectExpr("title AS game_name", "app_id").distinct()
        )
    )
    return lookup_join(streams, app_id_lookup, "game_name", spread_by=["id"]).select(
        *streams.columns, "app_id"
    )


def sample_by_quota(
    polls: DataFrame, top_games: DataFrame, quotas: Sequence[int] = STREAM_QUOTAS
) -> DataFrame:
    """Select the most watched streams of each poll's top games, up to the quota for each game's rank.

    `top_games` holds each poll's ranking as (snapshot_ts, game_rank, id). Streams repeated within a poll
    are deduplicated, keeping the highest viewer_count.
    """
    poll_game_keys = ["snapshot_ts", "game_id"]
    game_ranks = (
        top_games.filter(F.col("game_rank") <= len(quotas))
        .dropna(subset=["id"])
        .groupBy(F.struct("snapshot_ts", F.col("id").alias("game_id")).alias("ranked"))
        .agg(F.min("game_rank").alias("game_rank"))
    )
    observations = polls.withColumn("ranked", F.struct(*poll_game_keys))
    candidates = (
        join_to_many(game_ranks, observations, "ranked", ["id"])
        .groupBy("snapshot_ts", "game_rank", "game_id", F.col("id").alias("stream_id"))
        .agg(F.max("viewer_count").alias("viewer_count"))
    )
    ranked_streams = top_per_group(
        candidates,
        poll_game_keys,
        [F.desc_nulls_last("viewer_count"), "stream_id"],
        max(quotas),
    )
    sample = ranked_streams.filter(
        F.col("place") <= F.element_at(F.lit(list(quotas)), F.col("game_rank"))
    )
    return sample.select(
        "snapshot_ts", "game_rank", "game_id", "place", "stream_id", "viewer_count"
    )
