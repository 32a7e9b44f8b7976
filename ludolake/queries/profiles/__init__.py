"""Data profiling queries on the cleaned sources, for exploratory summaries and charts."""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from ludolake.operators.binning import histograms, pair_density
from ludolake.operators.joins import reconcile
from ludolake.operators.profiling import (
    describe_numeric_columns,
    describe_text_columns,
    most_frequent_values,
    missing_profile,
)
from ludolake.operators.shape import columns_of_type, melt, union_all, union_labelled
from ludolake.operators.summaries import box_stats
from ludolake.plans import tables
from ludolake.plans.derived import TableSource, read_tables
from ludolake.plans.media import MOVIE, SERIES, with_chosen_media
from ludolake.runtime import checkpointed, concurrently
from ludolake.sources.lake import Table

_TEXT_SOURCES = (
    tables.STUDIOS,
    tables.STORE_GAMES,
    tables.GAME_DETAILS,
    tables.GAME_USAGE,
)
_SOURCES = (*_TEXT_SOURCES, tables.PLAYER_COUNTS, tables.MOVIES, tables.SERIES)
_ID_COLUMNS = (
    "seq",
    "id",
    "app_id",
    "first_app_id",
    "developer_id",
    "genre_1",
    "genre_2",
)

# Rankings show ten values. The columns below skip the most frequent one, which would dominate the chart.
_TOP_N = 10
_TOP_VALUE_EXCLUDED_COLUMNS = (
    "publishers",
    "developers",
    "languages",
    "pc_requirements_minimum",
)

# Each set of game measures forms one scatter matrix together with review-based revenue.
_GAME_MEASURE_SETS = (
    ("total_ratings", "positivity", "revenue_thirdparty", "owners_estimate"),
    ("revenue_owners", "average_playtime_forever", "average_playtime_2weeks"),
    ("median_playtime_forever", "current_price", "initial_price"),
    ("metacritic_score", "total_nr_recommendations", "media_vote_average"),
    ("media_vote_count", "media_popularity"),
)
_MEDIA_MEASURES = ("popularity", "vote_average", "vote_count")
_NUM_BINS = 10


def _read_tables_by_name(
    spark: SparkSession, folder: TableSource, *source_tables: Table
) -> dict[str, DataFrame]:
    return {
        table.name: df
        for table, df in zip(source_tables, read_tables(spark, folder, *source_tables))
    }


def _select_columns_by_type(
    data_type: type[DataType], sources: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        name: df.select(columns_of_type(df, data_type, _ID_COLUMNS))
        for name, df in sources.items()
    }


def source_missing_profile(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Profile row counts, column types and missing values for every cleaned source."""
    return missing_profile(
        _read_tables_by_name(spark, folder, *_SOURCES, tables.STREAMS)
    )


def source_numeric_summary(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute the mean, dispersion and exact quartiles of every measure in the studio, game and media sources."""
    return describe_numeric_columns(
        _select_columns_by_type(
            NumericType, _read_tables_by_name(spark, folder, *_SOURCES)
        )
    )


def source_text_summary(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute the count, distinct count and mode of every string column in the studio and game sources."""
    return describe_text_columns(
        _select_columns_by_type(
            StringType, _read_tables_by_name(spark, folder, *_TEXT_SOURCES)
        )
    ).drop("missing_count", "total_chars")


def source_top_categories(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Return the most frequent countries, cities, genres, companies, languages and system requirements."""
    studios, store, details, movies = read_tables(
        spark,
        folder,
        tables.LISTED_STUDIOS,
        tables.STORE_GAMES,
        tables.GAME_DETAILS,
        tables.MOVIES,
    )
    high_cardinality = {
        # The dimension only adds studios without a location, so the studio list gives the same counts.
        tables.STUDIOS.name: studios.select("country", "city"),
        tables.STORE_GAMES.name: store.select("genres", "publishers", "developers"),
        tables.GAME_DETAILS.name: details.select(
            "languages", "pc_requirements_minimum"
        ),
    }
    low_cardinality = {
        tables.GAME_DETAILS.name: details.select("has_dlc"),
        tables.MOVIES.name: movies.select("genre_name1"),
    }
    display_rank = F.col("place") - F.col("column_name").isin(
        *_TOP_VALUE_EXCLUDED_COLUMNS
    ).cast("int")
    top_values = most_frequent_values(high_cardinality, _TOP_N + 1).filter(
        display_rank.between(1, _TOP_N)
    )
    return union_all(top_values, most_frequent_values(low_cardinality, None))


def reconcile_review_counts(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compare scraped rating counts with store API recommendation counts for every game in either source."""
    store, details = read_tables(spark, folder, tables.STORE_GAMES, tables.GAME_DETAILS)
    counts_by_source = {
        "store": store.select("app_id", "total_ratings"),
        "details": details.select("app_id", "total_nr_recommendations"),
    }
    return reconcile(counts_by_source, "app_id")


def rating_measure_histograms(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute histograms comparing ratings with recommendations, and user positivity with the Metacritic score."""
    store, details, games = read_tables(
        spark, folder, tables.STORE_GAMES, tables.GAME_DETAILS, tables.GAMES
    )
    measures = checkpointed(
        union_all(
            store.select("total_ratings"),
            details.select("total_nr_recommendations"),
            games.select("positivity", "metacritic_score"),
        )
    )
    return histograms(measures, dict.fromkeys(measures.columns, _NUM_BINS))


def _read_media_measures(
    spark: SparkSession, folder: TableSource
) -> dict[str, DataFrame]:
    movies, series = read_tables(spark, folder, tables.MOVIES, tables.SERIES)
    return {
        MOVIE: movies.select(*_MEDIA_MEASURES),
        SERIES: series.select(*_MEDIA_MEASURES),
    }


def media_histograms(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute histograms of vote average, vote count and popularity, separately for movies and series."""
    media = _read_media_measures(spark, folder)
    bins = dict.fromkeys(_MEDIA_MEASURES, _NUM_BINS)
    binned = concurrently(
        spark, *(partial(histograms, df, bins) for df in media.values())
    )
    return union_labelled(dict(zip(media, binned)), "medium").withColumnRenamed(
        "series", "measure"
    )


def media_box_stats(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute box plot statistics for vote count and popularity, separately for movies and series."""
    media = union_labelled(_read_media_measures(spark, folder), "medium")
    unpivoted = melt(
        media, ["vote_count", "popularity"], "double", "measure", keep=["medium"]
    )
    return box_stats(unpivoted, ["medium", "measure"], "value")


def measure_pair_density(spark: SparkSession, folder: TableSource) -> DataFrame:
    """Compute scatter matrices for game and movie measures, as a 10x10 2D histogram per measure pair."""
    games, movies, series = read_tables(
        spark, folder, tables.GAMES, tables.MOVIES, tables.SERIES
    )
    pairs = [
        pair
        for names in _GAME_MEASURE_SETS
        for pair in combinations(sorted((*names, "revenue_reviews")), 2)
    ]
    measures = with_chosen_media(games, movies, series).select(
        sorted({name for pair in pairs for name in pair})
    )
    game_density, movie_density = concurrently(
        spark,
        lambda: pair_density(checkpointed(measures), pairs, _NUM_BINS),
        lambda: pair_density(movies, list(combinations(_MEDIA_MEASURES, 2)), _NUM_BINS),
    )
    return union_labelled({"games": game_density, "movies": movie_density}, "source")
