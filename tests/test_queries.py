"""Compare each query with its reference SQL or a brute-force result on generated, edge-case and empty inputs."""

import json
from collections import Counter

import numpy as np
import pyarrow
import pytest
from ludolake.queries import get_all_queries
from ludolake.queries.statements import load_sql_definitions

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in load_sql_definitions()]

# Columns whose values the reference SQL cannot reproduce.
UNCOMPARED_COLUMNS = {
    "clean_studios": ["developer_id"],
    "studio_dimension": ["developer_id"],
    "studio_bridge": ["developed_games_id", "developer_id"],
    "streamed_games": ["streamed_games_id"],
    "game_pointers": ["developed_games_id", "media_affinity_id"],
    "rejected_raw_rows": ["reason"],
}

STUDY_LABELS = {
    "genre": "genre1",
    "year": "release_year",
    "media": "has_successful_media",
}


def test_rejection_reasons_are_reported_for_every_source(spark, odd_folder):
    rejected = QUERIES["rejected_raw_rows"](spark, odd_folder).select(
        "table_name", "reason"
    )
    assert Counter(map(tuple, rejected.collect())) == {
        ("clean_studios", "no name"): 4,
        ("clean_player_counts", "no title"): 2,
        ("clean_player_counts", "no number of owners"): 4,
        ("clean_player_counts", "no app id"): 1,
        ("clean_store_games", "no app id"): 3,
        ("clean_store_games", "no title"): 1,
        ("clean_game_details", "no app id"): 1,
        ("clean_game_details", "no title"): 1,
        ("clean_game_usage", "no app id"): 1,
        ("clean_game_usage", "no title"): 2,
        ("clean_movies", "no genre"): 4,
        ("clean_series", "no genre"): 1,
        ("clean_series", "no date"): 1,
    }
