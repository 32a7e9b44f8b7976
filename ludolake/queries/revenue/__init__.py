"""Analyses of estimated revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.inference import qq_points, shapiro_wilk, t_test
from ludolake.operators.profiling import describe_numeric_columns, missing_profile
from ludolake.operators.ranking import number_rows, trim_top
from ludolake.plans import revenue, tables
from ludolake.plans.derived import TableSource, read_tables
from ludolake.runtime import checkpointed


def analysis_frame(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Build the denormalized analysis table: one row per game, joined to one studio and one media row."""
    return revenue.analysis_frame(
        *read_tables(
            spark,
            folder,
            tables.GAMES,
            tables.LISTED_STUDIOS,
            tables.MOVIES,
            tables.SERIES,
        )
    )


def analysis_frame_profile(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Profile the row count, column types and missing values of `analysis_frame` to show how many games are usable."""
    return missing_profile({"analysis_frame": analysis_frame(spark, folder)}).drop(
        "source"
    )


def top_indie_studios_counted_once(
    spark: SparkSession, folder: TableSource
) -> DataFrame:
    """Return the top five indie studios by revenue and by rating count, without weighting by stream observations."""
    return revenue.top_indie_studios(
        *read_tables(spark, folder, tables.GAMES, tables.LISTED_STUDIOS)
    )


def country_genre_revenue_counted_once(
    spark: SparkSession, folder: TableSource
) -> DataFrame:
    """Sum review-based revenue by studio country and primary genre, counting each game once per country."""
    return revenue.revenue_by_country_and_genre(
        *read_tables(spark, folder, tables.GAMES, tables.LISTED_STUDIOS)
    )


def _read_games_with_owner_revenue(
    spark: SparkSession, folder: TableSource
) -> DataFrame:
    [games] = read_tables(spark, folder, tables.GAMES)
    return games.select("app_id", "title", "revenue_owners", "revenue_reviews").dropna(
        subset=["revenue_owners"]
    )


def games_ranked_by_owner_revenue(
    spark: SparkSession, folder: TableSource
) -> DataFrame:
    """Rank games by non-null owner-based revenue, descending, and include review-based revenue for comparison."""
    ranked, _ = number_rows(
        _read_games_with_owner_revenue(spark, folder),
        [F.desc("revenue_owners"), "app_id"],
    )
    return ranked


def revenue_estimate_comparison(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute summary statistics of owner-based and review-based revenue for games with an owner-based estimate."""
    estimates = _read_games_with_owner_revenue(spark, folder).select(
        "revenue_owners", "revenue_reviews"
    )
    return (
        describe_numeric_columns({"games": estimates})
        .drop("source")
        .withColumnRenamed("column_name", "measure")
    )


def trim_top_revenue(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Return games with review-based revenue below the third-highest value, with that threshold in `cut`."""
    [games] = read_tables(spark, folder, tables.GAMES)
    return trim_top(
        checkpointed(games.select("app_id", "title", "revenue_reviews").dropna()),
        "revenue_reviews",
        3,
    )


def revenue_by_genre(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute the count, sum, mean and median of revenue per primary genre."""
    return revenue.revenue_by_genre(*read_tables(spark, folder, tables.GAMES))


def revenue_over_time(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Return revenue versus release month, excluding zeros and outliers."""
    return revenue.revenue_over_time(*read_tables(spark, folder, tables.GAMES))


def _read_media_study_games(spark: SparkSession, folder: TableSource) -> DataFrame:
    return revenue.media_study_games(
        *read_tables(spark, folder, tables.GAMES, tables.MOVIES, tables.SERIES)
    )


def media_effect_groups(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compare revenue with and without successful media in the release month, before and after outlier removal."""
    return revenue.media_effect(_read_media_study_games(spark, folder))


def media_effect_t_test(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Test whether log revenue differs by media success, returning the variance ratio and a pooled t-test."""
    return t_test(
        revenue.log_revenue_sample(_read_media_study_games(spark, folder)),
        "log_revenue",
        "has_successful_media",
    )


def revenue_histograms(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute histograms of revenue and log revenue, overall and by media success."""
    return revenue.revenue_histograms(_read_media_study_games(spark, folder))


def log_revenue_qq_points(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute the points of a normal Q-Q plot of log revenue."""
    sample = revenue.log_revenue_sample(_read_media_study_games(spark, folder)).select(
        "app_id", "log_revenue"
    )
    return qq_points(sample, "log_revenue", "app_id")


def log_revenue_normality(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Run the Shapiro-Wilk normality test on log revenue."""
    return shapiro_wilk(
        revenue.log_revenue_sample(_read_media_study_games(spark, folder)),
        "log_revenue",
        "app_id",
    )
