"""Append incoming files to a table with exactly-once semantics.

Each micro-batch is limited by size in bytes or by file count, and is committed atomically. A batch that was written
but not yet checkpointed when the job stopped is detected on restart, so rows are neither lost nor duplicated. Small
batches are compacted as they accumulate. No watermark is used, so late-arriving polls are never dropped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludolake.functions.payloads import flatten_schema
from ludolake.operators.shape import as_struct
from ludolake.plans import landed
from ludolake.runtime import checkpointed
from ludolake.sources import polls
from ludolake.sources.batches import BatchTable
from ludolake.sources.formats import BYTES_PER_BATCH, PARQUET
from ludolake.sources.inputs import (
    DETAILS_RECORD_SCHEMA,
    SCHEMAS,
    STREAM_RECORD_SCHEMA,
    USAGE_RECORD_SCHEMA,
)
from ludolake.sources.paging import LINE_SCHEMA, create_no_split_session
from ludolake.sources.zone import Zone

INGESTED_DETAILS_SCHEMA = f"response_id bigint, snapshot_ts timestamp, is_stub boolean, {DETAILS_RECORD_SCHEMA}"
INGESTED_USAGE_SCHEMA = f"""
    response_id bigint, snapshot_ts timestamp, {USAGE_RECORD_SCHEMA}, tags array<struct<name: string, votes: bigint>>"""


def _get_target_table(spark: SparkSession, target_dir: str) -> BatchTable:
    return BatchTable(Zone(spark, target_dir), "rows")


def _start_append_stream(
    stream_df: DataFrame,
    target_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    table = _get_target_table(stream_df.sparkSession, target_dir)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.append(transform(batch_df), batch_id)
    )
    return writer.trigger(availableNow=True).start(
        checkpointLocation=f"{target_dir}/progress"
    )


def read_observation_stream(
    spark: SparkSession,
    input_dir: str,
    form: str,
    files_per_batch: int | None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the stream observations in `input_dir` as a streaming DataFrame. `form` selects the input format.

    `csv`: raw poller files, with the poll timestamp in their names. `landed`: the same files stored as Parquet rows of
    `file_name` and `content`. `rows`: Parquet records that already have `snapshot_ts`.
    """
    batch_limits = files_per_batch, bytes_per_batch
    match form:
        case "csv":
            lines = polls.POLL_LINE_FORMAT.read_stream(
                create_no_split_session(spark), input_dir, LINE_SCHEMA, *batch_limits
            )
            return polls.parse_poll_stream(lines, STREAM_RECORD_SCHEMA)
        case "landed":
            files = PARQUET.read_stream(
                spark, input_dir, SCHEMAS["poll_files"], *batch_limits
            )
            return polls.parse_poll_records(files, STREAM_RECORD_SCHEMA)
        case "rows":
            return PARQUET.read_stream(
                spark, input_dir, SCHEMAS["stream_polls"], *batch_limits
            )
    raise ValueError(f"Polls arrive as csv, landed or rows, not as {form}.")


def ingest_polls(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
    form: str = "rows",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Append new observations from `input_dir` to the master table in `target_dir`, then stop.

    See `read_observation_stream` for the input formats. CSV files may be of any size and are split across tasks.
    """
    batch_limits = files_per_batch, bytes_per_batch
    if form != "csv":
        return _start_append_stream(
            read_observation_stream(spark, input_dir, form, *batch_limits), target_dir
        )
    blocks = polls.build_poll_blocks(
        polls.POLL_LINE_FORMAT.read_stream(spark, input_dir, LINE_SCHEMA, *batch_limits)
    )
    return _start_append_stream(
        blocks,
        target_dir,
        partial(polls.records_in_blocks, schema=STREAM_RECORD_SCHEMA),
    )


def read_ingested_polls(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the master table written by `ingest_polls`."""
    return _get_target_table(spark, target_dir).read(SCHEMAS["stream_polls"])


def ingest_usage(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the full records from new usage API responses in `input_dir` to `target_dir`, then stop."""
    responses = PARQUET.read_stream(
        spark, input_dir, SCHEMAS["api_responses"], files_per_batch
    )
    return _start_append_stream(landed.usage_with_tags(responses), target_dir)


def read_ingested_usage(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the table written by `ingest_usage`."""
    return _get_target_table(spark, target_dir).read(INGESTED_USAGE_SCHEMA)


def ingest_details(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    name_lookup: DataFrame,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the full records from new store API responses in `input_dir` to `target_dir`, then stop.

    Failed responses become stub records whose names come from `name_lookup`, a persisted `indexed_names` table.
    """
    records = landed.details_or_stubs(
        PARQUET.read_stream(spark, input_dir, SCHEMAS["api_responses"], files_per_batch)
    )
    return _start_append_stream(
        records,
        target_dir,
        lambda batch_df: landed.with_stub_names(checkpointed(batch_df), name_lookup),
    )


def read_ingested_details(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the table written by `ingest_details`, with nested fields flattened to one column per leaf."""
    return _get_target_table(spark, target_dir).read(
        flatten_schema(as_struct(INGESTED_DETAILS_SCHEMA))
    )
