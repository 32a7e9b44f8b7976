"""Pipelines that connect the landing zone, raw zone, lake and warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.payloads import flatten_schema, unflatten_fields
from ludolake.jobs import raw_zone, scraping, uploads
from ludolake.jobs.admission import read_validated_inputs
from ludolake.jobs.cleaned_zone import LakeLoader
from ludolake.jobs.warehouse import refresh_warehouse
from ludolake.operators.dedupe import keep_best
from ludolake.operators.shape import (
    as_struct,
    conform_to_schema,
    union_all,
    union_labelled,
)
from ludolake.plans import landed, scraped, tables
from ludolake.plans.derived import DerivedTables
from ludolake.plans.media import MOVIE, SERIES
from ludolake.runtime import concurrently
from ludolake.sources.formats import CSV, TSV, encode_nested_as_json
from ludolake.sources.inputs import (
    DETAILS_RECORD_SCHEMA,
    SCHEMAS,
    USAGE_RECORD_SCHEMA,
    InputFolder,
)
from ludolake.sources.lake import Lake
from ludolake.sources.zone import Zone
from ludolake.streaming import append

_GAME_JOBS = (
    raw_zone.publish_usage,
    raw_zone.publish_details,
    scraping.publish_store_catalog,
)
_OTHER_JOBS = (
    scraping.publish_studio_list,
    raw_zone.publish_media,
    raw_zone.publish_streams,
)

_STORE_RESPONSE_SCHEMA = f"response_id bigint, {DETAILS_RECORD_SCHEMA}"
_FLAT_FILE_ONLY_INPUTS = ("player_counts", "fix_rules")
_DEDUPLICATED_INPUTS = ("usage_stats", "store_details", "store_scrape", "studio_rows")


class RawZoneInputs:
    """Exposes the latest raw zone files as raw inputs, using `flat_files` for inputs the zone never stores.

    Where row order matters, `seq` is derived from the row's position in the responses or pages.
    """

    def __init__(self, zone: Zone, flat_files: InputFolder):
        self.spark = zone.spark
        self.zone = zone
        self.flat_files = flat_files

    def read(self, name: str) -> DataFrame:
        """Read an input by name."""
        zone = self.zone
        match name:
            case "usage_stats":
                records_df = raw_zone.USAGE_RECORDS.read_latest(
                    zone, f"response_id bigint, {USAGE_RECORD_SCHEMA}"
                )
                return records_df.withColumnRenamed("response_id", "seq")
            case "store_details":
                records_df = raw_zone.STORE_RECORDS.read_latest(
                    zone, flatten_schema(as_struct(_STORE_RESPONSE_SCHEMA))
                )
                return _as_store_details(records_df)
            case "store_scrape":
                return _add_sequence_column(
                    zone.read(
                        scraping.STORE_CATALOG, scraped.STORE_CATALOG_SCHEMA, TSV
                    ),
                    "page_id",
                    "pos",
                )
            case "studio_rows":
                return _add_sequence_column(
                    zone.read(
                        scraping.MERGED_STUDIO_LIST, scraped.STUDIO_LIST_SCHEMA, CSV
                    ),
                    "page_id",
                    "row_no",
                )
            case "movie_rows" | "series_rows":
                titles_df = self._media_file(
                    "movies" if name == "movie_rows" else "series"
                )
                return conform_to_schema(
                    encode_nested_as_json(titles_df), SCHEMAS[name]
                )
            case "media_genres":
                genres_by_medium = {
                    medium: self._media_file(f"{medium}_genres")
                    for medium in (MOVIE, SERIES)
                }
                return keep_best(
                    union_labelled(genres_by_medium, "medium").dropna(),
                    ["medium", "id"],
                    "name",
                )
            case "stream_polls":
                return _read_stream_master(zone)
        return self.flat_files.read(name)

    def _media_file(self, name: str) -> DataFrame:
        _, schema = landed.MEDIA_RECORDS[name]
        return self.zone.read(name, schema, CSV)


class CombinedInputs(RawZoneInputs):
    """Unions the latest raw zone files with any flat files for the same input.

    The raw zone is the newer source, so its rows take precedence when a game, studio or genre appears in both.
    """

    def read(self, name: str) -> DataFrame:
        raw_zone_df = super().read(name)
        if name in _FLAT_FILE_ONLY_INPUTS or not self.flat_files.has(name):
            return raw_zone_df
        flat_file_df = self.flat_files.read(name)
        if name == "media_genres":
            return union_all(
                raw_zone_df, flat_file_df.join(raw_zone_df, ["medium", "id"], "anti")
            )
        if name in _DEDUPLICATED_INPUTS:
            raw_zone_df = raw_zone_df.withColumn(
                "seq", F.expr("struct(1 AS turn, seq AS in_raw_zone)")
            )
            flat_file_df = flat_file_df.withColumn(
                "seq", F.expr("struct(2 AS turn, seq AS in_flat_file)")
            )
        return union_all(raw_zone_df, flat_file_df)


def _as_store_details(flattened_df: DataFrame) -> DataFrame:
    return flattened_df.select(
        unflatten_fields(as_struct(_STORE_RESPONSE_SCHEMA))
    ).withColumnRenamed("response_id", "seq")


def _read_stream_master(zone: Zone) -> DataFrame:
    """Read the stream master. `tag_ids` is stored as an array (from API responses) or a string (from poll files)."""
    stored_types = dict(
        zone.spark.read.parquet(zone.location(raw_zone.STREAM_MASTER)).dtypes
    )
    schema = (
        SCHEMAS["stream_polls"]
        if stored_types["tag_ids"] == "string"
        else landed.POLLED_STREAM_SCHEMA
    )
    return encode_nested_as_json(zone.read(raw_zone.STREAM_MASTER, schema))


def _add_sequence_column(df: DataFrame, *order_columns: str) -> DataFrame:
    return df.withColumn("seq", F.struct(*order_columns)).drop(*order_columns)


def _populate_raw_zone(
    spark: SparkSession, source: str, target: str, *jobs: Callable[..., DataFrame]
) -> Zone:
    concurrently(spark, *(partial(job, spark, source, target) for job in jobs))
    return Zone(spark, target)


def landed_to_games(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish raw game files to target/raw, then build the game master in target/lake from only the latest versions."""
    inputs = RawZoneInputs(
        _populate_raw_zone(spark, source, f"{target}/raw", *_GAME_JOBS),
        InputFolder(spark, source),
    )
    return LakeLoader(
        DerivedTables(inputs), Lake(spark, f"{target}/lake")
    ).load_game_master()


def landed_to_views(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load all responses, pages and flat files through target/raw and target/lake into target/warehouse.

    Returns the row counts of the fact table and its views.
    """
    zone = _populate_raw_zone(spark, source, f"{target}/raw", *_GAME_JOBS, *_OTHER_JOBS)
    LakeLoader(
        DerivedTables(CombinedInputs(zone, InputFolder(spark, source))),
        Lake(spark, f"{target}/lake"),
    ).load_everything()
    return refresh_warehouse(spark, f"{target}/lake", f"{target}/warehouse")


def clean_uploads(spark: SparkSession, source: str, raw: str, target: str) -> DataFrame:
    """Rebuild the lake's eight game and studio tables from the latest uploads in `raw`.

    Correction rules and any inputs that were never uploaded are read from `source`.
    """
    return LakeLoader.between(
        spark, source, target, **uploads.read_uploaded_inputs(Zone(spark, raw))
    ).load_games()


def deliveries_to_games(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upload the delivered game files to target/raw, then clean and load their latest versions into target/lake."""
    uploads.upload_deliveries(spark, source, f"{target}/raw")
    return clean_uploads(spark, source, f"{target}/raw", f"{target}/lake")


def clean_admitted(
    spark: SparkSession, source: str, gate: str, target: str
) -> DataFrame:
    """Rebuild every lake table from the latest validated inputs in `gate`.

    Only inputs without validation rules are read from `source`.
    """
    return LakeLoader.between(
        spark, source, target, **read_validated_inputs(spark, gate)
    ).load_everything()


def clean_stream_master(
    spark: SparkSession, source: str, master: str, target: str
) -> DataFrame:
    """Rebuild the lake's stream observations and their game matches from a stored stream master.

    `master` is either a raw zone containing a rebuilt stream master or the output folder of incremental ingestion.
    """
    zone = Zone(spark, master)
    polls_df = (
        _read_stream_master(zone)
        if zone.has(raw_zone.STREAM_MASTER)
        else append.read_ingested_polls(spark, master)
    )
    return LakeLoader.between(
        spark, source, target, stream_polls=polls_df
    ).load_streamed_games()


def polls_to_streamed_games(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build the stream master in target/raw from the landed poll files, then clean and load it into target/lake."""
    raw_zone.publish_poll_files(spark, source, f"{target}/raw")
    return clean_stream_master(spark, source, f"{target}/raw", f"{target}/lake")


def clean_ingested_details(
    spark: SparkSession, source: str, ingested: str, target: str
) -> DataFrame:
    """Rebuild the lake's game details from the ingested store records, keeping the earliest record per game.

    Correction rules are read from `source`.
    """
    records_df = _as_store_details(append.read_ingested_details(spark, ingested))
    return LakeLoader.between(
        spark, source, target, store_details=records_df
    ).load_source(tables.GAME_DETAILS)
