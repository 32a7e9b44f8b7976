"""Readers for CSV poll files. The poll timestamp appears only in the file name, and columns vary between files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.dates import parse_utc_timestamp
from ludolake.functions.text import quoted
from ludolake.operators.delimited import parse_files
from ludolake.operators.shape import Schema, as_struct
from ludolake.sources.cutters import CsvRecordSplitter
from ludolake.sources.paging import (
    LINE_SCHEMA,
    build_blocks,
    build_streaming_pages,
    build_pages,
    build_line_format,
)

POLL_PREFIX = "streams"
POLL_TIMESTAMP_FORMAT = "MMddyyyyHHmmss"

_CSV_SPLITTER = CsvRecordSplitter(",")
_TIMESTAMP_PATTERN = f"([0-9]{{{len(POLL_TIMESTAMP_FORMAT)}}})"

POLL_LINE_FORMAT = build_line_format(_CSV_SPLITTER)


def _parse_records(files: DataFrame, polled_at: Column, schema: Schema) -> DataFrame:
    poll_files = files.withColumn("snapshot_ts", polled_at).filter(
        "snapshot_ts IS NOT NULL"
    )
    return parse_files(poll_files, schema, ["snapshot_ts"], missing=[""]).select(
        *as_struct(schema).names, "snapshot_ts"
    )


def _extract_poll_timestamp(path: str, prefix: str) -> Column:
    """Parse the timestamp from a file or parent directory name that starts with the prefix and a timestamp."""
    dir_and_file = F.substring_index(path, "/", -2)
    timestamp_str = F.regexp_extract(
        dir_and_file, rf"(?:\A|/){quoted(prefix)}[_=-]?{_TIMESTAMP_PATTERN}", 1
    )
    return parse_utc_timestamp(timestamp_str, POLL_TIMESTAMP_FORMAT)


def _filter_poll_lines(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.filter(
        _extract_poll_timestamp("_metadata.file_path", prefix).isNotNull()
    )


def parse_poll_records(
    files: DataFrame, schema: Schema, prefix: str = POLL_PREFIX
) -> DataFrame:
    """Parse records from the `(file_name, content)` rows whose name starts with the prefix and a valid UTC timestamp.

    The timestamp is added as `snapshot_ts`. Only cells that are empty or invalid for their type become null.
    """
    timestamp_str = F.regexp_extract(
        "file_name", rf"\A{quoted(prefix)}{_TIMESTAMP_PATTERN}", 1
    )
    return _parse_records(
        files, parse_utc_timestamp(timestamp_str, POLL_TIMESTAMP_FORMAT), schema
    )


def build_poll_blocks(lines: DataFrame, prefix: str = POLL_PREFIX) -> DataFrame:
    """Build blocks from the poll files in input read with `POLL_LINE_FORMAT`. Other files are not opened."""
    return build_blocks(_filter_poll_lines(lines, prefix), _CSV_SPLITTER)


def records_in_blocks(
    blocks: DataFrame, schema: Schema, prefix: str = POLL_PREFIX
) -> DataFrame:
    """Like `parse_poll_records`, but for a batch of blocks from `build_poll_blocks`."""
    return _parse_records(
        build_pages(blocks, _CSV_SPLITTER),
        _extract_poll_timestamp("file", prefix),
        schema,
    )


def parse_poll_stream(
    lines: DataFrame, schema: Schema, prefix: str = POLL_PREFIX
) -> DataFrame:
    """Like `parse_poll_records`, but for a `POLL_LINE_FORMAT` stream read using `create_no_split_session`."""
    return _parse_records(
        build_streaming_pages(_filter_poll_lines(lines, prefix), _CSV_SPLITTER),
        _extract_poll_timestamp("file", prefix),
        schema,
    )


def read_polls(
    spark: SparkSession, input_dir: str, prefix: str, schema: Schema
) -> DataFrame:
    """Like `parse_poll_records`, but for the files in a directory. Files may be of any size and may be compressed."""
    return records_in_blocks(
        build_poll_blocks(
            POLL_LINE_FORMAT.read(spark, [input_dir], LINE_SCHEMA), prefix
        ),
        schema,
        prefix,
    )
