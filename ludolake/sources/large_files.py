"""Parallel readers for CSV files and JSON documents too large for one task, keeping track of record order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.dedupe import keep_best
from ludolake.operators.delimited import loose_name, parse_files
from ludolake.operators.responses import OK, keyed_rows, page_rows, route_responses
from ludolake.operators.shape import Schema, as_struct
from ludolake.sources.cutters import PageSplitter, JsonEntrySplitter, CsvRecordSplitter
from ludolake.sources.paging import (
    BLOCK_BYTES,
    LINE_SCHEMA,
    build_blocks,
    build_pages,
    build_line_format,
)


def _read_pages(
    spark: SparkSession,
    path: str,
    splitter: PageSplitter,
    block_bytes: int,
    file_filter: Column | None,
) -> DataFrame:
    lines_df = build_line_format(splitter).read(spark, [path], LINE_SCHEMA)
    return build_pages(
        build_blocks(
            lines_df if file_filter is None else lines_df.filter(file_filter),
            splitter,
            block_bytes,
        ),
        splitter,
    )


def read_records(
    spark: SparkSession,
    path: str,
    schema: Schema,
    separator: str = ",",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read a delimited file or a directory of them, returning `file`, a 1-based `record_no` and the schema's columns.

    Files must be UTF-8 with a header and LF or CRLF line endings. Empty lines are skipped. Quoted fields may contain
    separators, line breaks and doubled quotes. Columns are matched by each file's own header, ignoring case and
    padding. Missing, empty or uncastable values become null, and all other text is unchanged. Records and their
    numbers do not depend on how a file is split.
    """
    target_schema = as_struct(schema)
    pages_df = _read_pages(spark, path, CsvRecordSplitter(separator), block_bytes, None)
    keyed_pages_df = pages_df.select(
        F.struct("file", "records_before").alias("_page"), "content"
    )
    string_schema = ", ".join(f"`{name}` string" for name in target_schema.names)
    return parse_files(
        keyed_pages_df, string_schema, ["_page"], separator, [""], loose_name
    ).select(
        "_page.file",
        (F.col("_page.records_before") + F.col("pos")).alias("record_no"),
        *(
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in target_schema
        ),
    )


def _read_json_pages(
    spark: SparkSession,
    path: str,
    depth: int,
    block_bytes: int,
    file_filter: Column | None,
) -> DataFrame:
    pages_df = _read_pages(
        spark, path, JsonEntrySplitter(depth), block_bytes, file_filter
    )
    routed_df = route_responses(
        pages_df.selectExpr("file", "page", "content AS payload"), {}
    )
    error_message = F.concat("file", F.lit(" is not one complete, valid JSON object."))
    return routed_df.filter(
        F.assert_true(F.col("outcome") == OK, error_message).isNull()
    )


def read_json_array_elements(
    spark: SparkSession,
    path: str,
    key_path: Sequence[str],
    schema: Schema,
    file_filter: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the array at `key_path` in each JSON file as rows of `file`, `page`, `pos` and the schema's fields.

    Each file must be one object of any size, in which these keys do not repeat. `page` and `pos` give the array order.
    `file_filter` can select files by their `_metadata`. A truncated or malformed file raises an error.
    """
    pages_df = _read_json_pages(
        spark, path, len(key_path) + 1, block_bytes, file_filter
    )
    return page_rows(pages_df, ".".join(["$", *key_path]), schema, ["file", "page"])


def read_json_object_entries(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_filter: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read {key: record} files like `read_json_array_elements`, returning `file`, `key` and each key's last record."""
    entries_df = keyed_rows(
        _read_json_pages(spark, path, 1, block_bytes, file_filter),
        schema,
        ["file", "page"],
    )
    return keep_best(entries_df, ["file", "key"], "page DESC").drop("page")
