"""The game master table: the four cleaned sources merged into one row per game, with revenue estimates."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.estimates import (
    estimate_revenue_from_owners,
    estimate_revenue_from_reviews,
)
from ludolake.operators.dedupe import keep_best
from ludolake.operators.joins import join_first_match, enrich
from ludolake.operators.shape import conform_to_schema, union_distinct
from ludolake.operators.skew import lookup_join
from ludolake.plans import tables
from ludolake.runtime import checkpointed

MERGED_SOURCES = (
    tables.GAME_USAGE,
    tables.STORE_GAMES,
    tables.GAME_DETAILS,
    tables.PLAYER_COUNTS,
)

_STORE_COLUMNS = ("total_ratings", "positivity", "revenue_thirdparty")
_DETAILS_COLUMNS = (
    "required_age",
    "is_free",
    "dlc",
    "has_dlc",
    "metacritic_score",
    "total_nr_recommendations",
    "release_date",
    "tag1",
    "tag2",
    "tag3",
)
_LONG_TEXT_COLUMNS = ("detailed_description", "pc_requirements_minimum")
_PLAYER_COUNT_COLUMNS = ("owners_estimate",)


@cache
def _rating_and_revenue_columns() -> dict[str, Column]:
    ratings = F.coalesce("total_ratings", "total_nr_recommendations")
    return {
        "total_ratings": ratings,
        "revenue_reviews": estimate_revenue_from_reviews(
            F.col("initial_price"), ratings
        ),
        "revenue_owners": estimate_revenue_from_owners(
            F.col("initial_price"), F.col("owners_estimate")
        ),
    }


def game_master(
    usage: DataFrame, store: DataFrame, details: DataFrame, player_counts: DataFrame
) -> DataFrame:
    """Merge the sources into one row per game, unique by app_id and by title.

    The usage API is the primary source: its games are enriched from the others, with one source per column. Games
    in the store scrape but not the usage API keep only their store data. Deduplication by title prefers enriched
    games, then the lowest app_id. The long text columns are joined last to avoid shuffling them.
    """
    shared_columns = [
        name for name in usage.columns if name in store.columns and name != "app_id"
    ]
    enriched = enrich(
        usage.selectExpr("*", "true AS in_usage"),
        "app_id",
        details.select("app_id", *_DETAILS_COLUMNS),
        player_counts.select("app_id", *_PLAYER_COUNT_COLUMNS),
    )
    prefixed_store = store.selectExpr(
        "app_id",
        *_STORE_COLUMNS,
        *(f"{name} AS store_{name}" for name in shared_columns),
    )
    candidates = enriched.join(prefixed_store, "app_id", "full").selectExpr(
        *_STORE_COLUMNS,
        *(
            (
                f"if(in_usage, {name}, store_{name}) AS {name}"
                if name in shared_columns
                else name
            )
            for name in enriched.columns
        ),
    )
    deduped = keep_best(candidates, ["title"], "in_usage DESC NULLS LAST, app_id")
    games_with_text = enrich(
        deduped, "app_id", details.select("app_id", *_LONG_TEXT_COLUMNS)
    )
    text_columns = {
        name: F.when(F.col("in_usage"), F.col(name)) for name in _LONG_TEXT_COLUMNS
    }
    return conform_to_schema(
        games_with_text,
        tables.GAMES.schema,
        **text_columns,
        **_rating_and_revenue_columns(),
    )


def reconcile_game_keys(
    usage: DataFrame, store: DataFrame, details: DataFrame, player_counts: DataFrame
) -> DataFrame:
    """Return each distinct (app_id, title) pair across the four sources, with counts that reveal key conflicts.

    titles_of_id and ids_of_title count the pairs with the same id and the same title, respectively. in_master
    indicates whether `game_master` contains that exact pair.
    """
    sources = (usage, store, details, player_counts)
    key_columns = ["app_id", "title"]
    distinct_keys = checkpointed(
        union_distinct(*(source.select(key_columns) for source in sources))
    )
    with_id_counts = lookup_join(
        distinct_keys,
        distinct_keys.groupBy("title").agg(F.count("*").alias("ids_of_title")),
        "title",
    )
    master_keys = game_master(*sources).select(
        *key_columns, F.lit(True).alias("in_master")
    )
    # Ids are unique within each source, so each window partition holds at most four rows.
    return with_id_counts.join(master_keys, key_columns, "left").selectExpr(
        *key_columns,
        "count(*) OVER (PARTITION BY app_id) AS titles_of_id",
        "ids_of_title",
        "isnotnull(in_master) AS in_master",
    )


def with_foreign_keys(
    games: DataFrame, studio_bridge: DataFrame, media_affinity: DataFrame
) -> DataFrame:
    """Add one studio bridge key and one media affinity key per game, for tools without one-to-many support.

    The keys reference the game's first studio by name and its chosen medium, and are null if there is no match.
    """
    studio_links = studio_bridge.select(
        "app_id", "developed_games_id", "developer_name"
    )
    chosen_media = media_affinity.filter("is_chosen").select(
        "app_id", "media_affinity_id", "medium"
    )
    return enrich(
        join_first_match(games, studio_links, "app_id", "developer_name"),
        "app_id",
        chosen_media,
    )
