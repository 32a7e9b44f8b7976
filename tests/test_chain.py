"""Test that the chained stages match the reference SQL when its inputs are replaced with the raw zone files."""

import pyarrow
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.jobs.chain import landed_to_views
from ludolake.operators.shape import as_struct
from ludolake.plans.scraped import STORE_CATALOG_SCHEMA, STUDIO_LIST_SCHEMA
from ludolake.queries.lake import landed_to_game_master
from ludolake.queries.warehouse import landed_to_warehouse
from tests import brute_pages
from tests.expected import Stated, to_row_dicts, assert_same_rows

# Map the raw zone files to input tables. Negative seq values sort these rows before the flat-file rows.
LANDED_INPUT_QUERIES = {
    "usage_stats": "SELECT response_id - 1e9::INT AS seq, * FROM usage_raw_zone WHERE is_latest",
    "store_details": """
        SELECT response_id - 1e9::INT AS seq, * EXCLUDE (pc_requirements_minimum),
               {minimum: pc_requirements_minimum} AS pc_requirements,
               {initial: price_overview_initial, final: price_overview_final,
                discount_percent: price_overview_discount_percent} AS price_overview,
               {score: metacritic_score} AS metacritic, {total: recommendations_total} AS recommendations,
               {date: release_date_date} AS release_date
        FROM details_raw_zone WHERE is_latest""",
    "store_scrape": "SELECT -row_number() OVER (ORDER BY page_id DESC, pos DESC) AS seq, * FROM store_catalog",
    "studio_rows": """
        SELECT -row_number() OVER (ORDER BY page_id DESC, row_no DESC) AS seq, * EXCLUDE (page_id, row_no)
        FROM studio_list""",
    "movie_rows": "SELECT * REPLACE (genre_ids::VARCHAR AS genre_ids) FROM media_raw_zone WHERE medium = 'movie'",
    "series_rows": """
        SELECT genre_ids::VARCHAR AS genre_ids, release_date AS first_air_date, popularity, vote_average, vote_count
        FROM media_raw_zone WHERE medium = 'series'""",
    "stream_polls": "SELECT * EXCLUDE (tag_ids) FROM stream_raw_zone",
}
GAME_INPUTS = ("usage_stats", "store_details", "store_scrape")


@pytest.fixture(params=["generated", "odd"])
def folder(request, data_dir, odd_folder) -> str:
    return odd_folder if request.param == "odd" else str(data_dir / "sf0.01")


def build_landed_inputs(folder: str) -> dict[str, pyarrow.Table]:
    oracle = Stated(folder)
    for name in (
        "usage_raw_zone",
        "details_raw_zone",
        "media_raw_zone",
        "stream_raw_zone",
    ):
        oracle.rows(name)
    pages = to_row_dicts(oracle.rows("scraped_pages"))
    for parser, schema in (
        (brute_pages.store_catalog, STORE_CATALOG_SCHEMA),
        (brute_pages.studio_list, STUDIO_LIST_SCHEMA),
    ):
        extracted = pyarrow.Table.from_pylist(
            list(parser(pages)), to_arrow_schema(as_struct(schema))
        )
        oracle.replace_input(parser.__name__, extracted)
    return {
        name: oracle.database.sql(query).to_arrow_table()
        for name, query in LANDED_INPUT_QUERIES.items()
    }


def test_game_master_from_latest_raw_files_matches_oracle(spark, folder):
    landed_inputs = build_landed_inputs(folder)
    oracle = Stated(folder)
    for name in GAME_INPUTS:
        oracle.replace_input(name, landed_inputs[name])
    games = landed_to_game_master(spark, folder)
    assert_same_rows(games, oracle.rows("game_master").select(games.columns))


def test_empty_inputs_produce_empty_warehouse(spark, empty_folder, tmp_path):
    assert [
        row.row_count
        for row in landed_to_views(spark, empty_folder, str(tmp_path)).collect()
    ] == [0] * 14
