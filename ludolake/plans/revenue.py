"""Analyses of estimated game revenue by genre, release date, studio and media released in the same month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.numbers import log_of_whole_part
from ludolake.operators.binning import histograms
from ludolake.operators.inference import compare_groups
from ludolake.operators.ranking import top_per_group
from ludolake.operators.shape import melt
from ludolake.operators.summaries import describe
from ludolake.plans.media import MEDIA_COLUMNS, with_chosen_media
from ludolake.plans.studios import with_studio_names, with_studios
from ludolake.runtime import checkpointed

# Analysis defaults: excluded and focus genres, and the revenues at or above which a game is an outlier.
EXCLUDED_GENRES = (
    "RPG",
    "Massively Multiplayer",
    "Animation & Modeling",
    "Free to Play",
    "NaN",
    "Utilities",
)
FOCUS_GENRES = ("Indie", "Adventure", "Strategy")
TIME_STUDY_OUTLIER_THRESHOLD = 823_788_700
MEDIA_STUDY_OUTLIER_THRESHOLD = 1_236_309_900

ANALYSIS_COLUMNS = (
    "app_id",
    "title",
    "genre1",
    "genre2",
    "developer1",
    "total_ratings",
    "positivity",
    "revenue_thirdparty",
    "revenue_reviews",
    "action",
    "adventure",
    "action_and_adventure",
    "has_another_developer",
    "has_publisher",
    "owners",
    "owners_estimate",
    "revenue_owners",
    "average_playtime_forever",
    "average_playtime_2weeks",
    "median_playtime_forever",
    "current_price",
    "initial_price",
    "is_free",
    "metacritic_score",
    "total_nr_recommendations",
    "release_date",
    "tag1",
    "tag2",
    "tag3",
    "has_dlc",
    *MEDIA_COLUMNS,
)


def analysis_frame(
    games: DataFrame, studios: DataFrame, movies: DataFrame, series: DataFrame
) -> DataFrame:
    """Return one row per game with its chosen media metrics and its first studio by name."""
    enriched = with_studio_names(with_chosen_media(games, movies, series), studios)
    return enriched.selectExpr(
        *ANALYSIS_COLUMNS, "array_min(studios) AS developer_name"
    )


def top_indie_studios(
    games: DataFrame, studios: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top indie studios by total revenue and by total ratings. A game counts once per studio."""
    indie_games = with_studios(games, studios).filter("developer_type = 'indie'")
    metrics = indie_games.selectExpr(
        "developer_name", "revenue_reviews AS revenue", "total_ratings AS ratings"
    )
    totals = (
        melt(
            metrics,
            ["revenue", "ratings"],
            "decimal(21,2)",
            "measure",
            keep=["developer_name"],
        )
        .dropna()
        .groupBy("measure", "developer_name")
        .agg(
            F.sum("value").cast("decimal(30,2)").alias("total"),
            F.count("*").alias("game_count"),
        )
    )
    ranked = top_per_group(
        totals, ["measure"], [F.desc("total"), "developer_name"], top_n
    )
    return ranked.select("measure", "place", "developer_name", "total", "game_count")


def revenue_by_country_and_genre(games: DataFrame, studios: DataFrame) -> DataFrame:
    """Aggregate game count and revenue by studio country and primary genre. A game counts once per country."""
    with_country = with_studios(games, studios).dropna(subset=["country", "genre1"])
    return (
        with_country.select("app_id", "country", "genre1", "revenue_reviews")
        .distinct()
        .groupBy("country", "genre1")
        .agg(
            F.count("*").alias("game_count"),
            F.sum("revenue_reviews").alias("revenue_reviews"),
        )
    )


def revenue_by_genre(
    games: DataFrame, excluded_genres: Sequence[str] = EXCLUDED_GENRES
) -> DataFrame:
    """Compute the count, exact sum, mean and exact median of revenue per primary genre."""
    return describe(
        games.dropna(subset=["revenue_reviews"]), ["genre1"], "revenue_reviews"
    ).select(
        "genre1",
        F.col("n").alias("game_count"),
        F.col("total").cast("decimal(30,2)").alias("revenue_sum"),
        F.col("mean").alias("revenue_mean"),
        F.col("median").alias("revenue_median"),
        F.col("genre1").isin(*excluded_genres).alias("is_excluded"),
    )


def revenue_over_time(
    games: DataFrame,
    outlier_threshold: int = TIME_STUDY_OUTLIER_THRESHOLD,
    focus_genres: Sequence[str] = FOCUS_GENRES,
) -> DataFrame:
    """Return non-null (genre, release month, revenue) points with positive revenue below the outlier threshold."""
    points = games.select(
        "app_id", "genre1", "release_date", "revenue_reviews"
    ).dropna()
    revenue = F.col("revenue_reviews")
    return points.filter((revenue > 0) & (revenue < outlier_threshold)).withColumn(
        "in_focus", F.col("genre1").isin(*focus_genres)
    )


def media_study_games(
    games: DataFrame, movies: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the games where both revenue_reviews and has_successful_media are non-null."""
    return (
        with_chosen_media(games, movies, series)
        .select("app_id", "revenue_reviews", "has_successful_media")
        .dropna()
    )


def _is_nonzero_inlier(outlier_threshold: int) -> Column:
    return (F.col("revenue_reviews") != 0) & (
        F.col("revenue_reviews") < outlier_threshold
    )


def _log_revenue(outlier_threshold: int) -> Column:
    return F.when(
        _is_nonzero_inlier(outlier_threshold),
        log_of_whole_part(F.col("revenue_reviews")),
    )


def media_effect(
    study_games: DataFrame, outlier_threshold: int = MEDIA_STUDY_OUTLIER_THRESHOLD
) -> DataFrame:
    """Compare `media_study_games` revenue by has_successful_media, before and after removing zeros and outliers."""
    stage_filters = {
        "all": F.lit(True),
        "trimmed": _is_nonzero_inlier(outlier_threshold),
    }
    return compare_groups(
        study_games, "revenue_reviews", "has_successful_media", stage_filters
    )


def log_revenue_sample(
    study_games: DataFrame, outlier_threshold: int = MEDIA_STUDY_OUTLIER_THRESHOLD
) -> DataFrame:
    """Return log_revenue for `media_study_games`, excluding zero revenue and outliers.

    Log revenue is close enough to normally distributed for hypothesis testing.
    """
    return study_games.select(
        "app_id",
        "has_successful_media",
        _log_revenue(outlier_threshold).alias("log_revenue"),
    ).dropna()


def revenue_histograms(
    study_games: DataFrame, outlier_threshold: int = MEDIA_STUDY_OUTLIER_THRESHOLD
) -> DataFrame:
    """Build revenue histograms for all `media_study_games`, the `log_revenue_sample` and its two groups."""
    with_log_revenue = checkpointed(
        study_games.withColumn("log_all", _log_revenue(outlier_threshold)).drop(
            "app_id"
        )
    )
    histogram_inputs = with_log_revenue.selectExpr(
        "revenue_reviews AS revenue",
        "log_all",
        "if(has_successful_media, NULL, log_all) AS log_false",
        "if(has_successful_media, log_all, NULL) AS log_true",
    )
    return histograms(
        histogram_inputs,
        {"revenue": 50, "log_all": 50, "log_false": 10, "log_true": 10},
    )
