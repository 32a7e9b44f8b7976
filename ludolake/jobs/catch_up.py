"""Scheduled incremental runs of the streaming jobs. Each ingests data added since its last run and returns its table.

`form` sets the poll input format: "csv" (poller output), "landed" (those files as Parquet rows) or "rows".
"""

from pyspark.sql import DataFrame, SparkSession

from ludolake.plans import landed, tables
from ludolake.sources.formats import CSV
from ludolake.sources.lake import Lake
from ludolake.sources.zone import Zone
from ludolake.streaming import append, audience


def catch_up_polls(
    spark: SparkSession, arrivals: str, target: str, form: str = "rows"
) -> DataFrame:
    """Append new poll files to the stream master with exactly-once semantics."""
    append.ingest_polls(spark, arrivals, target, form=form).awaitTermination()
    return append.read_ingested_polls(spark, target)


def catch_up_usage(spark: SparkSession, arrivals: str, target: str) -> DataFrame:
    """Ingest new usage API responses as complete records, including tag votes."""
    append.ingest_usage(spark, arrivals, target).awaitTermination()
    return append.read_ingested_usage(spark, target)


def catch_up_details(
    spark: SparkSession, arrivals: str, target: str, raw_zone: str
) -> DataFrame:
    """Ingest new store API responses. Failures become stub records with names from the raw zone's usage index."""
    index_df = Zone(spark, raw_zone).read(
        "usage_index", "snapshot_ts timestamp, app_id bigint, name string", CSV
    )
    names_df = Zone(spark, target).replace("names", landed.indexed_names(index_df))
    append.ingest_details(spark, arrivals, target, names_df).awaitTermination()
    return append.read_ingested_details(spark, target)


def catch_up_audience(
    spark: SparkSession, arrivals: str, target: str, lake: str, form: str = "rows"
) -> DataFrame:
    """Update viewer totals for the lake's games from new poll files."""
    games_df = Lake(spark, lake).read(tables.GAMES)
    audience.update_audience(
        spark, arrivals, target, games_df, form=form
    ).awaitTermination()
    return audience.read_audience(spark, target)
