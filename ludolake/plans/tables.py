"""Table schemas and constraints for the cleaned zone and the warehouse."""

from ludolake.operators.integrity import key, not_null, unique
from ludolake.sources.lake import Table

_SLOT_FIELDS = """
    genre1 string, genre2 string, genre3 string, developer1 string, developer2 string, developer3 string,
    publisher1 string, publisher2 string, publisher3 string"""

_FLAG_FIELDS = """
    action boolean, adventure boolean, action_and_adventure boolean, has_another_developer boolean,
    has_publisher boolean"""

_USAGE_FIELDS = """
    owners string, average_playtime_forever int, average_playtime_2weeks int, median_playtime_forever int,
    median_playtime_2weeks int, current_price decimal(20,2), initial_price decimal(20,2), discount int, ccu int,
    languages string"""

_MEDIA_FIELDS = """
    seq bigint, id bigint, title string, original_title string, original_language string, overview string,
    backdrop_path string, poster_path string, popularity double, vote_average double, vote_count bigint,
    release_date date, release_year int, genre_1 bigint, genre_2 bigint, genre_name1 string, genre_name2 string,
    genre_accumulated string"""

_GAME_KEY_RULES = (*key("app_id"), *key("title"))

LISTED_STUDIOS = Table(
    "clean_studios",
    """developer_id bigint, developer_name string, city string, administrative_division string, country string,
    established_since int, notable_games string, notes string, developer_type string""",
    (*key("developer_id"), *key("developer_name")),
)

PLAYER_COUNTS = Table(
    "clean_player_counts",
    "app_id bigint, title string, owners_estimate bigint",
    _GAME_KEY_RULES,
    bucketed_by="app_id",
)

STORE_GAMES = Table(
    "clean_store_games",
    f"""app_id bigint, title string, link string, link_gamestat string, genres string, developers string,
    publishers string, total_ratings bigint, estimated_units bigint, positivity double,
    revenue_thirdparty decimal(20,2), franchise1 string, franchise2 string, franchise3 string, {_SLOT_FIELDS}, {_FLAG_FIELDS}""",
    key("app_id"),
    bucketed_by="app_id",
)

GAME_DETAILS = Table(
    "clean_game_details",
    f"""app_id bigint, title string, game_type string, required_age int, is_free boolean,
    initial_price decimal(20,2), current_price decimal(20,2), discount int, metacritic_score int,
    total_nr_recommendations bigint, release_date date, detailed_description string, languages string,
    pc_requirements_minimum string, dlc array<bigint>, has_dlc boolean, tag1 string, tag2 string, tag3 string,
    {_SLOT_FIELDS}, {_FLAG_FIELDS}""",
    _GAME_KEY_RULES,
    bucketed_by="app_id",
)

GAME_USAGE = Table(
    "clean_game_usage",
    f"""app_id bigint, title string, score_rank double, positive bigint, negative bigint, userscore int,
    {_USAGE_FIELDS}, {_SLOT_FIELDS}, {_FLAG_FIELDS}""",
    _GAME_KEY_RULES,
    bucketed_by="app_id",
)

GAMES = Table(
    "game_master",
    f"""app_id bigint, title string, {_SLOT_FIELDS}, {_FLAG_FIELDS}, {_USAGE_FIELDS}, owners_estimate bigint,
    total_ratings bigint, positivity double, required_age int, is_free boolean, dlc array<bigint>, has_dlc boolean,
    metacritic_score int, total_nr_recommendations bigint, release_date date, tag1 string, tag2 string, tag3 string,
    detailed_description string, pc_requirements_minimum string, revenue_thirdparty decimal(20,2),
    revenue_reviews decimal(20,2), revenue_owners decimal(20,2)""",
    _GAME_KEY_RULES,
)

STUDIOS = Table(
    "studio_dimension",
    f"{LISTED_STUDIOS.schema}, is_listed boolean, first_app_id bigint",
    LISTED_STUDIOS.rules,
)

STUDIO_BRIDGE = Table(
    "studio_bridge",
    """developed_games_id bigint, app_id bigint, title string, developer_name string, developer_id bigint,
    is_game_pointer boolean, is_studio_pointer boolean""",
    (*key("developed_games_id"), not_null("app_id"), not_null("developer_id")),
    (("app_id", GAMES), ("developer_id", STUDIOS)),
)

MOVIES = Table(
    "clean_movies",
    f"{_MEDIA_FIELDS}, adult boolean, video boolean, action boolean, adventure boolean, action_and_adventure boolean",
)

SERIES = Table("clean_series", f"{_MEDIA_FIELDS}, action_and_adventure boolean")

MEDIA_AFFINITY = Table(
    "media_affinity",
    """media_affinity_id bigint, app_id bigint, title string, medium string, media_vote_average double,
    media_vote_count bigint, media_popularity double, has_successful_media boolean, is_chosen boolean""",
    (*key("media_affinity_id"), not_null("app_id")),
    (("app_id", GAMES),),
)

STREAMS = Table(
    "clean_streams",
    """id bigint, user_id bigint, user_login string, user_name string, game_id bigint, game_name string,
    title string, viewer_count bigint, started_at timestamp, language string, is_mature boolean,
    snapshot_ts timestamp""",
    (not_null("id"),),
)

STREAMED_GAMES = Table(
    "streamed_games",
    """streamed_games_id bigint, stream_id bigint, snapshot_ts timestamp, app_id bigint, title string,
    user_name string, language string, viewer_count bigint""",
    (
        not_null("streamed_games_id"),
        unique("streamed_games_id", by_construction=True),
        not_null("app_id"),
    ),
    (("app_id", GAMES),),
)

FACT_SHEET = Table(
    "fact_sheet",
    """title string, release_date date, country string, city string, genre1 string, genre2 string, genre3 string,
    tag1 string, tag2 string, tag3 string, is_free boolean, required_age int, has_publisher boolean,
    has_another_developer boolean, developer_name string, developer_type string, has_dlc boolean,
    initial_price decimal(20,2), discount int, revenue_owners decimal(20,2), revenue_thirdparty decimal(20,2),
    revenue_reviews decimal(20,2), total_ratings_store bigint, positivity_store double,
    average_playtime_forever int, median_playtime_forever int, user_name string, language string,
    viewer_count bigint, has_successful_media boolean""",
    (not_null("title"),),
)

GAME_SOURCES = (LISTED_STUDIOS, PLAYER_COUNTS, STORE_GAMES, GAME_DETAILS, GAME_USAGE)
CLEANED_ZONE = (
    *GAME_SOURCES,
    GAMES,
    STUDIOS,
    STUDIO_BRIDGE,
    MOVIES,
    SERIES,
    MEDIA_AFFINITY,
    STREAMS,
    STREAMED_GAMES,
)
