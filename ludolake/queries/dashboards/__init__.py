"""Queries that compute the warehouse views without materializing the fact table.

The fact table fans out to one row per game, studio and stream observation. Each query passes its view the
smallest input that gives the same result: joins that cannot affect the result are skipped, and rows that are
summed or averaged are pre-aggregated to one row per game.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.skew import lookup_join
from ludolake.plans import tables, views
from ludolake.plans.derived import load_cleaned_tables
from ludolake.plans.fact import game_facts
from ludolake.plans.streams import join_streams
from ludolake.plans.studios import with_studio_names, with_studios
from ludolake.sources.lake import TableProvider


def _games(provider: TableProvider) -> DataFrame:
    return game_facts(provider.read(tables.GAMES))


def _join_studios(provider: TableProvider, games: DataFrame | None = None) -> DataFrame:
    return with_studios(
        _games(provider) if games is None else games,
        provider.read(tables.LISTED_STUDIOS),
    )


def _join_audience(provider: TableProvider, agg_expr: Column) -> DataFrame:
    audience = (
        provider.read(tables.STREAMS)
        .groupBy(F.col("game_name").alias("title"))
        .agg(agg_expr)
    )
    return _games(provider).join(audience, "title", "left")


def _weight_by_observations(provider: TableProvider, measure_col: str) -> DataFrame:
    games = _join_audience(provider, F.count("*").alias("observations"))
    return _join_studios(
        provider,
        games.withColumn(
            measure_col, F.col(measure_col) * F.coalesce("observations", F.lit(1))
        ),
    )


def _aggregate_revenue(view: views.View, provider: TableProvider) -> DataFrame:
    totals = view.over(_weight_by_observations(provider, "revenue_reviews"))
    return totals.withColumn(
        "revenue_reviews", F.col("revenue_reviews").cast("decimal(30,2)")
    )


def consultant_top_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean revenue estimates, playtime, positivity and viewer count per title with review-based revenue."""
    mean_viewers = F.avg("viewer_count").alias("viewer_count")
    return views.TOP_TITLE.over(
        _join_audience(load_cleaned_tables(spark, folder), mean_viewers)
    )


def consultant_line_chart_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return review-based revenue and playtime by title, release month and studio type."""
    return views.LINE_CHART_REVIEWS.over(
        _join_studios(load_cleaned_tables(spark, folder))
    )


def consultant_line_chart_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return owner-based revenue and playtime by title, release month and studio type."""
    return views.LINE_CHART_OWNERS.over(
        _join_studios(load_cleaned_tables(spark, folder))
    )


def consultant_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct titles for dashboard filters."""
    return views.TITLES.over(_games(load_cleaned_tables(spark, folder)))


def consultant_general_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `is_free` flag and review-based revenue for each title and studio type."""
    return views.GENERAL_KPI.over(_join_studios(load_cleaned_tables(spark, folder)))


def game_artist_genres_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first two genres of each title released after January 2000."""
    return views.GENRES_BY_RELEASE.over(_games(load_cleaned_tables(spark, folder)))


def game_artist_revenue_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three revenue estimates for each title that has a genre."""
    return views.REVENUE_BY_GENRE.over(_games(load_cleaned_tables(spark, folder)))


def game_artist_revenue_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating count and revenue estimates for each title that has a tag."""
    return views.REVENUE_BY_TAG.over(_games(load_cleaned_tables(spark, folder)))


def game_artist_top_indiedeveloper_revenue(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the top five indie studios by review-based revenue, summed over fact rows."""
    return _aggregate_revenue(
        views.TOP_INDIE_REVENUE, load_cleaned_tables(spark, folder)
    )


def game_artist_top_indiedeveloper_rating(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the top five indie studios by rating count, summed over fact rows."""
    return views.TOP_INDIE_RATINGS.over(
        _weight_by_observations(
            load_cleaned_tables(spark, folder), "total_ratings_store"
        )
    )


def game_artist_revenue_country_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Sum review-based revenue over fact rows by studio country and primary genre, in descending order."""
    return _aggregate_revenue(
        views.COUNTRY_GENRE_REVENUE, load_cleaned_tables(spark, folder)
    )


def sm_developer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows with a known studio location, release month, genre and revenue, for the studio map."""
    provider = load_cleaned_tables(spark, folder)
    studio_locations = views.STUDIO_MAP.over(_join_studios(provider))
    return join_streams(
        studio_locations, provider.read(tables.STREAMS), how="left"
    ).select(studio_locations.columns)


def sm_top_viewed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Sum viewer counts over fact rows by title, streamer and language, in descending order."""
    provider = load_cleaned_tables(spark, folder)
    games_with_studios = with_studio_names(
        _games(provider), provider.read(tables.LISTED_STUDIOS)
    )
    studio_counts = games_with_studios.selectExpr(
        "title", "greatest(array_size(studios), 1) AS studio_rows"
    )
    grouped_streams = provider.read(tables.STREAMS).groupBy(
        F.col("game_name").alias("title"), "user_name", "language"
    )
    joined = lookup_join(
        grouped_streams.agg(F.sum("viewer_count").alias("viewer_count")),
        studio_counts,
        "title",
        "inner",
    )
    return views.TOP_VIEWED_GAMES.over(
        joined.withColumn("viewer_count", F.expr("viewer_count * studio_rows"))
    )
