"""Publish landed API responses as flat files in the raw zone.

Jobs that snapshot every run accept `since`, a timestamp such as '2022-12-05T00:00:00Z'. Earlier runs are then
skipped, and their published snapshots and reports are left unchanged.
"""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.leaves import to_wide_csv_lines
from ludolake.operators.responses import FAILED, OK
from ludolake.operators.shape import union_labelled
from ludolake.plans import landed
from ludolake.plans.media import MOVIE, SERIES
from ludolake.runtime import checkpointed, concurrently, materialize_as_parquet
from ludolake.sources.formats import CSV, JSON_LINES, TEXT
from ludolake.sources.inputs import SCHEMAS, STREAM_RECORD_SCHEMA, InputFolder
from ludolake.sources.large_files import read_records
from ludolake.sources.polls import POLL_PREFIX, parse_poll_records, read_polls
from ludolake.sources.snapshots import (
    Snapshots,
    format_run_label,
    format_source_run_label,
)
from ludolake.sources.zone import PART, Zone

USAGE_RECORDS = Snapshots("usage_details", (JSON_LINES, CSV))
STORE_RECORDS = Snapshots("store_details", (JSON_LINES,))
POLLED_STREAMS = Snapshots("streams", (JSON_LINES, CSV))
POLLED_TOP_GAMES = Snapshots("top_games", (JSON_LINES, CSV))
STREAM_MASTER = "stream_master"
RECORD_LEAVES = "record_leaves"
WIDE_RECORDS = "wide_records"


def _load_responses(
    spark: SparkSession, source: str, since: str | None = None
) -> DataFrame:
    responses_df = InputFolder(spark, source).read("api_responses")
    return (
        responses_df.filter(F.col("snapshot_ts") >= F.lit(since).cast("timestamp"))
        if since
        else responses_df
    )


def get_report_snapshots(
    snapshots: Snapshots, report_type: Literal["failed", "outcomes"]
) -> Snapshots:
    """Return the per-run snapshots of failed IDs or outcome counts stored alongside the records."""
    return Snapshots(f"{snapshots.name}/{report_type}", (CSV,))


def _publish_records(
    zone: Zone, snapshots: Snapshots, parsed_df: DataFrame
) -> DataFrame:
    parsed_df, run_ts = checkpointed(parsed_df), F.col("snapshot_ts")
    records_df = parsed_df.filter(F.col("outcome") == OK).drop("request_key", "outcome")

    def report_failures() -> None:
        failed_df = parsed_df.filter(F.col("outcome") == FAILED).selectExpr(
            "snapshot_ts", "request_key AS app_id"
        )
        run_labels = [
            label
            for label, in parsed_df.select(run_ts)
            .distinct()
            .select(format_run_label(run_ts))
            .collect()
        ]
        get_report_snapshots(snapshots, "failed").keep_runs(
            zone, failed_df, run_ts, run_labels
        )

    concurrently(
        zone.spark,
        lambda: snapshots.publish(zone, records_df, run_ts),
        lambda: get_report_snapshots(snapshots, "outcomes").keep_runs(
            zone, landed.count_outcomes(parsed_df, "snapshot_ts"), run_ts
        ),
        report_failures,
    )
    is_latest = (F.col("snapshot_ts") == snapshots.latest_run(zone)).alias("is_latest")
    response_id, snapshot_ts, *fields = records_df.columns
    return snapshots.read_runs(zone, records_df.schema).select(
        response_id, snapshot_ts, is_latest, *fields
    )


def publish_usage(
    spark: SparkSession, source: str, target: str, since: str | None = None
) -> DataFrame:
    """Publish per-run and latest snapshots of the usage API records, with failed IDs and outcome counts.

    Returns the records of all published runs; is_latest flags those from the most recent run.
    """
    parsed_df = landed.parse_usage_responses(_load_responses(spark, source, since))
    return _publish_records(Zone(spark, target), USAGE_RECORDS, parsed_df)


def publish_details(
    spark: SparkSession, source: str, target: str, since: str | None = None
) -> DataFrame:
    """Publish the store API records as in `publish_usage`, flattening nested fields to one column per leaf."""
    parsed_df = landed.details_answers(_load_responses(spark, source, since))
    return _publish_records(Zone(spark, target), STORE_RECORDS, parsed_df)


def publish_whole_records(
    spark: SparkSession, source: str, target: str, since: str | None = None
) -> DataFrame:
    """Publish the usage and store records as wide CSV per run, including fields outside the known schema.

    The leaf fields are also stored in long format, and that table is returned for all published runs. Each row has
    the leaf's column_name, its kind, and its value as text, a number or a JSON list.
    """
    zone = Zone(spark, target)
    leaves_df = materialize_as_parquet(
        landed.record_leaves(_load_responses(spark, source, since)), "leaves"
    )
    typed_df = leaves_df.dropna(subset=["column_name"]).selectExpr(
        *leaves_df.drop("cell").columns,
        "if(kind IN ('text', 'boolean'), cell, NULL) AS text_value",
        "double(if(kind = 'number', cell, NULL)) AS number_value",
        "if(kind = 'list', cell, NULL) AS list_value",
    )

    def publish_wide() -> None:
        lines_df = to_wide_csv_lines(
            leaves_df.withColumn(PART, format_source_run_label()), PART, "response_id"
        )
        zone.replace_parts(WIDE_RECORDS, lines_df, F.col(PART), TEXT)

    concurrently(
        spark,
        publish_wide,
        lambda: zone.replace_parts(RECORD_LEAVES, typed_df, format_source_run_label()),
    )
    return zone.read_parts(RECORD_LEAVES, typed_df.schema)


def publish_app_lists(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite both game lists, the usage index (sorted by app ID) and the app list, and return their union."""
    zone = Zone(spark, target)
    responses_df = _load_responses(spark, source)
    usage_index_df = landed.usage_index(responses_df)
    published_index_df, app_list_df = concurrently(
        spark,
        lambda: zone.replace(
            "usage_index",
            checkpointed(usage_index_df).orderBy("app_id", "snapshot_ts", "name"),
            CSV,
        ),
        lambda: zone.replace("app_list", landed.app_list(responses_df), CSV),
    )
    return union_labelled(
        {"usage_index": published_index_df, "app_list": app_list_df}, "source"
    )


def publish_media(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite the movie, series and genre files, each from its latest run with at least one valid page.

    Returns the union of movies and series, using the movie column names.
    """
    zone = Zone(spark, target)
    responses_df = _load_responses(spark, source).filter(
        F.col("source").isin(*landed.MEDIA_RECORDS)
    )
    valid_runs_df = landed.response_outcomes(responses_df).filter(F.col(OK) > 0)
    latest_run_by_source = dict(
        valid_runs_df.groupBy("source")
        .agg(F.unix_micros(F.max("snapshot_ts")))
        .collect()
    )

    def replace_file(name: str) -> DataFrame:
        latest_run_ts = F.timestamp_micros(
            F.lit(latest_run_by_source.get(name)).cast("bigint")
        )
        return zone.replace(
            name,
            landed.media_records(
                responses_df.filter(F.col("snapshot_ts") == latest_run_ts), name
            ),
            CSV,
        )

    published_dfs = concurrently(
        spark, *(partial(replace_file, name) for name in landed.MEDIA_RECORDS)
    )
    dfs_by_source = dict(zip(landed.MEDIA_RECORDS, published_dfs))
    series_to_movie_cols = {
        "name": "title",
        "original_name": "original_title",
        "first_air_date": "release_date",
    }
    media_df = union_labelled(
        {
            MOVIE: dfs_by_source["movies"],
            SERIES: dfs_by_source["series"].withColumnsRenamed(series_to_movie_cols),
        },
        "medium",
    )
    return media_df.select(
        "medium",
        "response_id",
        "page",
        "pos",
        "id",
        "title",
        "original_title",
        "original_language",
        "release_date",
        "genre_ids",
        "overview",
        "popularity",
        "vote_average",
        "vote_count",
    )


def publish_streams(
    spark: SparkSession, source: str, target: str, since: str | None = None
) -> DataFrame:
    """Snapshot each poll's streams and top games by timestamp, then rebuild the stream master from all polls."""
    zone = Zone(spark, target)
    responses_df = _load_responses(spark, source, since)
    streams_df = landed.polled_streams(responses_df)
    concurrently(
        spark,
        lambda: POLLED_STREAMS.keep_runs(
            zone, checkpointed(streams_df), F.col("snapshot_ts")
        ),
        lambda: POLLED_TOP_GAMES.keep_runs(
            zone, checkpointed(landed.top_games(responses_df)), F.col("snapshot_ts")
        ),
    )
    return zone.replace(
        STREAM_MASTER, POLLED_STREAMS.read_runs(zone, streams_df.schema)
    )


def rebuild_stream_master(
    spark: SparkSession, source: str, target: str, prefix: str = POLL_PREFIX
) -> DataFrame:
    """Rebuild the stream master from all CSV files in `source` named with `prefix` and a poll timestamp."""
    return Zone(spark, target).replace(
        STREAM_MASTER, read_polls(spark, source, prefix, STREAM_RECORD_SCHEMA)
    )


def import_stream_master(spark: SparkSession, file: str, target: str) -> DataFrame:
    """Overwrite the stream master from a single CSV file of any size. record_no preserves the record order."""
    return Zone(spark, target).replace(
        STREAM_MASTER, read_records(spark, file, SCHEMAS["stream_polls"]).drop("file")
    )


def publish_poll_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite the stream master with the records of all files landed as rows of the poll_files input."""
    records_df = parse_poll_records(
        InputFolder(spark, source).read("poll_files"), STREAM_RECORD_SCHEMA
    )
    return Zone(spark, target).replace(STREAM_MASTER, records_df)
