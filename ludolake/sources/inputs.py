"""The raw inputs and their declared schemas. `seq` is a row's place in its file and decides among duplicates."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from ludolake.functions.literals import parse_list_literal
from ludolake.functions.numbers import parse_grouped_number
from ludolake.functions.payloads import flatten_schema, unflatten_fields
from ludolake.operators.ranking import number_rows
from ludolake.operators.shape import as_struct
from ludolake.operators.skew import join_to_many
from ludolake.sources.filesystem import exists
from ludolake.sources.formats import PARQUET
from ludolake.sources.large_files import read_records

USAGE_RECORD_SCHEMA = """
    appid bigint, name string, developer string, publisher string, score_rank double, positive bigint,
    negative bigint, userscore int, owners string, average_forever int, average_2weeks int, median_forever int,
    median_2weeks int, price bigint, initialprice bigint, discount int, ccu int, languages string, genre string"""

DETAILS_RECORD_SCHEMA = """
    steam_appid bigint, type string, name string, required_age int, is_free boolean, detailed_description string,
    supported_languages string, developers array<string>, publishers array<string>, dlc array<bigint>,
    categories array<struct<id: string, description: string>>,
    genres array<struct<id: string, description: string>>,
    pc_requirements struct<minimum: string>,
    price_overview struct<currency: string, initial: bigint, final: bigint, discount_percent: int>,
    metacritic struct<score: int>,
    recommendations struct<total: bigint>,
    release_date struct<coming_soon: boolean, date: string>"""

STUDIO_RECORD_SCHEMA = """
    developer_name string, city string, administrative_division string, country string, established_since string,
    notable_games string, notes string, developer_type string"""

STREAM_RECORD_SCHEMA = """
    id bigint, user_id bigint, user_login string, user_name string, game_id bigint, game_name string, type string,
    title string, viewer_count bigint, started_at string, language string, thumbnail_url string, tag_ids string,
    is_mature boolean"""

_FETCHED_PAGE_SCHEMA = (
    "page_id bigint, kind string, url string, html string, fetched_at timestamp"
)

SCHEMAS = {
    "api_responses": """
        response_id bigint, source string, request_key string, page int, payload string, snapshot_ts timestamp""",
    "scraped_pages": _FETCHED_PAGE_SCHEMA,
    "studio_pages": _FETCHED_PAGE_SCHEMA,
    "game_files": "file_id bigint, source string, exported_at timestamp, file_name string, content string",
    "poll_files": "file_id bigint, file_name string, content string",
    "studio_rows": f"seq bigint, {STUDIO_RECORD_SCHEMA}",
    "player_counts": "seq bigint, title string, players_estimate string, steam_app_id string",
    "store_scrape": """
        seq bigint, title1 string, link string, title string, genres string, developer string, publisher string,
        franchise string, tot_ratings double, pos_ratings double, neg_ratings double, pos_ratings_perc double,
        link_gamestat string, revenue double""",
    "store_details": f"seq bigint, {DETAILS_RECORD_SCHEMA}",
    "usage_stats": f"seq bigint, {USAGE_RECORD_SCHEMA}",
    "movie_rows": """
        seq bigint, adult boolean, backdrop_path string, genre_ids string, id bigint, original_language string,
        original_title string, overview string, popularity double, poster_path string, release_date string,
        title string, video boolean, vote_average double, vote_count bigint""",
    "series_rows": """
        seq bigint, backdrop_path string, first_air_date string, genre_ids string, id bigint, name string,
        origin_country string, original_language string, original_name string, overview string, popularity double,
        poster_path string, vote_average double, vote_count bigint""",
    "stream_polls": f"{STREAM_RECORD_SCHEMA}, snapshot_ts timestamp",
    "media_genres": "id bigint, medium string, name string",
    "fix_rules": "rule_no bigint, kind string, pattern string, replacement string",
}

# Number of low bits in a generated seq that hold the record number within a file.
_POSITION_BITS = 40


class InputProvider(Protocol):
    """Interface for reading raw inputs by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the named input, with the columns declared in `SCHEMAS`."""


class InputFolder:
    """A directory that stores each raw input as a file or subdirectory named `<name>.parquet` or `<name>.csv`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the named input exists in the directory."""
        return any(exists(self.spark, path) for path in self._paths(name))

    def read(self, name: str) -> DataFrame:
        """The input of that name, read by column name with its declared schema."""
        parquet_path, csv_path = self._paths(name)
        if exists(self.spark, parquet_path) or not exists(self.spark, csv_path):
            return PARQUET.read(self.spark, [parquet_path], SCHEMAS[name])
        return _read_exported_csv(self.spark, csv_path, as_struct(SCHEMAS[name]))

    def _paths(self, name: str) -> tuple[str, str]:
        return f"{self.folder}/{name}.parquet", f"{self.folder}/{name}.csv"


class OverriddenInputs:
    """Wraps an input provider, overriding some of its inputs with DataFrames from an upstream stage."""

    def __init__(self, fallback: InputProvider, replacements: Mapping[str, DataFrame]):
        self.spark = fallback.spark
        self.others = fallback
        self.replacements = replacements

    def read(self, name: str) -> DataFrame:
        """Return the override for the named input, or read it from the wrapped provider."""
        return (
            self.replacements[name]
            if name in self.replacements
            else self.others.read(name)
        )


def _parse_cell(cell: Column, data_type: DataType) -> Column:
    match data_type:
        case NumericType():
            return parse_grouped_number(cell, data_type.simpleString())
        case ArrayType():
            return parse_list_literal(cell, data_type.elementType)
    return cell.try_cast(data_type)


def _read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV exported by DataFrame libraries: dotted headers for nested fields, list literals, and 7.0 for 7.

    If seq is missing, it is generated in order of file name and then position within the file.
    """
    flat_schema = flatten_schema(schema)
    raw_df = read_records(
        spark, path, ", ".join(f"{name} string" for name in flat_schema.names)
    )
    typed_columns = {
        field.name: _parse_cell(F.col(field.name), field.dataType)
        for field in flat_schema
    }
    if "seq" in typed_columns:
        listing_df = spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
        files_df, _ = number_rows(
            listing_df.selectExpr("_metadata.file_path AS file"), ["file"]
        )
        raw_df = join_to_many(files_df, raw_df, "file", ["record_no"])
        typed_columns["seq"] = F.coalesce(
            typed_columns["seq"],
            F.shiftleft("place", _POSITION_BITS) + F.col("record_no"),
        )
    return raw_df.withColumns(typed_columns).select(unflatten_fields(schema))
