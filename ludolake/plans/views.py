"""Warehouse reporting views for consultants, game artists and social media managers.

Each view is Spark SQL with a `{fact}` placeholder, so it can be registered in a catalog or applied to a DataFrame.
Sums are computed at the fact grain and count a game once per stream observation; the dashboards depend on this.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class View:
    """A named query on the fact table."""

    name: str
    query: str

    def over(self, fact_df: DataFrame) -> DataFrame:
        """Run the query against a DataFrame that contains the required fact columns."""
        return fact_df.sparkSession.sql(self.query, fact=fact_df)


def _line_chart_sql(revenue_col: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT title, release_date, developer_type,
                   avg(double({revenue_col})) AS {revenue_col},
                   avg(average_playtime_forever) AS playtime
            FROM {{fact}}
            GROUP BY title, release_date, developer_type)
        WHERE {revenue_col} IS NOT NULL AND playtime IS NOT NULL"""


def _top_indie_studios_sql(measure_col: str) -> str:
    return f"""
        SELECT developer_name, sum({measure_col}) AS {measure_col}
        FROM {{fact}}
        WHERE developer_type = 'indie' AND developer_name IS NOT NULL AND {measure_col} IS NOT NULL
        GROUP BY developer_name
        ORDER BY 2 DESC, developer_name
        LIMIT 5"""


TOP_TITLE = View(
    "consultant_top_title",
    """
    SELECT * FROM (
        SELECT title,
               avg(double(revenue_owners)) AS revenue_owners,
               avg(double(revenue_thirdparty)) AS revenue_thirdparty,
               avg(double(revenue_reviews)) AS revenue_reviews,
               avg(average_playtime_forever) AS playtime,
               avg(positivity_store) AS positivity_store,
               avg(viewer_count) AS viewer_count
        FROM {fact}
        GROUP BY title)
    WHERE revenue_reviews IS NOT NULL""",
)

LINE_CHART_REVIEWS = View(
    "consultant_line_chart_reviews", _line_chart_sql("revenue_reviews")
)

LINE_CHART_OWNERS = View(
    "consultant_line_chart_owners", _line_chart_sql("revenue_owners")
)

TITLES = View("consultant_title", "SELECT DISTINCT title FROM {fact}")

GENERAL_KPI = View(
    "consultant_general_kpi",
    "SELECT DISTINCT title, is_free, developer_type, revenue_reviews FROM {fact}",
)

GENRES_BY_RELEASE = View(
    "game_artist_genres_by_release",
    """
    SELECT DISTINCT title, release_date, genre1, genre2
    FROM {fact}
    WHERE release_date > DATE '2000-01-01'""",
)

REVENUE_BY_GENRE = View(
    "game_artist_revenue_by_genre",
    """
    SELECT DISTINCT title, genre1, genre2, revenue_owners, revenue_thirdparty, revenue_reviews
    FROM {fact}
    WHERE genre1 != 'NULL'""",
)

REVENUE_BY_TAG = View(
    "game_artist_revenue_by_tag",
    """
    SELECT DISTINCT title, genre1, genre2, tag1, tag2, tag3, total_ratings_store,
                    revenue_owners, revenue_thirdparty, revenue_reviews
    FROM {fact}
    WHERE tag1 != 'NULL'""",
)

TOP_INDIE_REVENUE = View(
    "game_artist_top_indiedeveloper_revenue", _top_indie_studios_sql("revenue_reviews")
)

TOP_INDIE_RATINGS = View(
    "game_artist_top_indiedeveloper_rating",
    _top_indie_studios_sql("total_ratings_store"),
)

COUNTRY_GENRE_REVENUE = View(
    "game_artist_revenue_country_genre",
    """
    SELECT country, genre1, sum(revenue_reviews) AS revenue_reviews
    FROM {fact}
    WHERE country IS NOT NULL AND genre1 IS NOT NULL
    GROUP BY country, genre1
    ORDER BY 3 DESC NULLS LAST, country, genre1""",
)

STUDIO_MAP = View(
    "sm_developer_country",
    """
    SELECT developer_name, title, city, country, release_date, revenue_reviews, genre1
    FROM {fact}
    WHERE city IS NOT NULL AND country IS NOT NULL AND release_date IS NOT NULL
      AND revenue_reviews IS NOT NULL AND genre1 IS NOT NULL""",
)

TOP_VIEWED_GAMES = View(
    "sm_top_viewed_games",
    """
    SELECT title, user_name, language, sum(viewer_count) AS viewer_count
    FROM {fact}
    WHERE viewer_count IS NOT NULL
    GROUP BY title, user_name, language
    ORDER BY 4 DESC, title, user_name, language""",
)

VIEWS = (
    TOP_TITLE,
    LINE_CHART_REVIEWS,
    LINE_CHART_OWNERS,
    TITLES,
    GENERAL_KPI,
    GENRES_BY_RELEASE,
    REVENUE_BY_GENRE,
    REVENUE_BY_TAG,
    TOP_INDIE_REVENUE,
    TOP_INDIE_RATINGS,
    COUNTRY_GENRE_REVENUE,
    STUDIO_MAP,
    TOP_VIEWED_GAMES,
)
