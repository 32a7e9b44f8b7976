"""Flatten JSON records with an unknown schema and format them as wide CSV.

Records can be arbitrarily nested and have thousands of distinct fields, some differing only in case. Fields are
therefore stored as rows rather than Spark columns, and the wide CSV lines are built as strings.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.delimited import format_cell
from ludolake.operators.ranking import number_rows_per_key
from ludolake.operators.shape import union_all
from ludolake.operators.skew import join_to_many, lookup_join
from ludolake.runtime import (
    checkpointed,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

TARGET_FILE_BYTES = 128 * 2**20

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s,:\[\]{}]++')
_KIND_BY_FIRST_CHAR = {
    '"': "text",
    "[": "list",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_LEAVES_PER_BATCH = 10_000


def _decode_string(text: str) -> str:
    """Decode a JSON string literal. Unpaired surrogates become question marks, matching Spark's parser."""
    return (
        json.loads(text).encode(errors="replace").decode()
        if "\\" in text
        else text[1:-1]
    )


def _parse_object(text: str) -> dict:
    """Parse a valid JSON object into nested dicts with raw text leaves. Unlike `json`, this has no depth limit."""
    tokens = _TOKEN.finditer(text, text.index("{") + 1)
    root = {}
    stack = [root]
    for key in tokens:
        if key[0] == "}":
            stack.pop()
            continue
        first = last = next(tokens)
        array_depth = int(first[0] == "[")
        while array_depth:
            last = next(tokens)
            array_depth += (last[0] == "[") - (last[0] == "]")
        value = stack[-1][_decode_string(key[0])] = (
            {} if first[0] == "{" else text[first.start() : last.end()]
        )
        if first[0] == "{":
            stack.append(value)
    return root


def _iter_leaves(
    text: str, under: Sequence[str]
) -> Iterator[tuple[str, str, str | None]]:
    record = _parse_object(text)
    for key in under:
        record = record[key]
    path, stack = [None], [iter(record.items())]
    while stack:
        path[-1], value = next(stack[-1], (None, None))
        if value is None:
            del path[-1], stack[-1]
        elif isinstance(value, dict):
            path.append(None)
            stack.append(iter(value.items()))
        else:
            kind = _KIND_BY_FIRST_CHAR.get(value[0], "number")
            yield ".".join(path), kind, (
                _decode_string(value)
                if kind == "text"
                else None if kind == "null" else value
            )


def json_leaves(
    records: DataFrame, text: str, under: Sequence[Column], keep: Sequence[str]
) -> DataFrame:
    """Flatten the JSON object at key path `under` into one row per leaf: `keep`, column_name, kind and cell.

    The `text` column must hold valid JSON. A leaf is a text, number, boolean, list or null value reached through
    objects only. column_name is its dot-separated key path, with keys unchanged. cell is the decoded string for text,
    null for null, and the raw JSON otherwise. For duplicate keys or leaf names, the last occurrence is kept. A record
    with no leaves produces one row of nulls.
    """

    def iter_leaf_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_index, (json_text, path) in enumerate(
            zip(batch["text"], batch["under"])
        ):
            leaves_by_name = {
                leaf[0]: leaf for leaf in _iter_leaves(json_text.as_py(), path.as_py())
            }
            yield from (
                (row_index, *leaf)
                for leaf in leaves_by_name.values() or [(None, None, None)]
            )

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(iter_leaf_rows(batch), _LEAVES_PER_BATCH):
                row_indices, *leaf_columns = zip(*rows)
                columns = [
                    batch["kept"].take(list(row_indices)),
                    *(pa.array(col, pa.string()) for col in leaf_columns),
                ]
                yield pa.record_batch(columns, ["kept", "column_name", "kind", "cell"])

    root_path = F.array(*under).cast("array<string>").alias("under")
    input_df = records.select(
        F.struct(*keep).alias("kept"), F.make_valid_utf8(text).alias("text"), root_path
    )
    schema = f"kept {input_df.schema['kept'].dataType.simpleString()}, column_name string, kind string, cell string"
    return input_df.mapInArrow(flatten_batches, schema).select(
        "kept.*", "column_name", "kind", "cell"
    )


def _line(cells: Column, num_columns: Column) -> Column:
    """Build a CSV line from sorted `(place, cell)` pairs, padding missing columns with commas."""

    def prepend_commas(entry: Column, index: Column) -> Column:
        previous_position = F.coalesce(F.get(cells, index - 1).place, F.lit(1))
        return F.concat(
            F.repeat(F.lit(","), entry.place - previous_position), entry.cell
        )

    last_position = F.coalesce(F.try_element_at(cells, F.lit(-1)).place, F.lit(1))
    line = F.concat(
        F.array_join(F.transform(cells, prepend_commas), ""),
        F.repeat(F.lit(","), num_columns - last_position),
    )
    # Quote an empty line so that it still counts as a record.
    return F.regexp_replace(line, r"\A\z", '""')


def to_wide_csv_lines(
    leaves: DataFrame,
    table_col: str,
    record_col: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Format `json_leaves` output as CSV: `table_col` and `line`, partitioned and sorted for a text write by table.

    Each table has one column per distinct column_name, in code point order, and one line per `record_col` value. It is
    split into files of about `file_bytes`, each starting with the header. Missing and null cells are empty.
    """

    def collect_sorted_cells(text: str) -> Column:
        entry = F.struct(
            F.col("place").cast("int").alias("place"),
            format_cell(F.col(text)).alias("cell"),
        )
        return F.sort_array(
            F.collect_list(F.when(F.isnotnull("column_name"), entry))
        ).alias("cells")

    num_partitions = get_shuffle_partitions(leaves.sparkSession)
    column_key = F.struct(table_col, "column_name").alias("column")
    column_stats = leaves.groupBy(table_col, "column_name").agg(
        F.count("*").alias("uses"),
        F.sum(F.coalesce(F.octet_length("cell"), F.lit(0)) + 1).alias("bytes"),
    )
    columns = number_rows_per_key(
        column_stats, table_col, [F.asc_nulls_last("column_name")]
    )
    num_files = F.least(
        F.ceil(F.sum("bytes") / file_bytes), F.lit(num_partitions)
    ).alias("files")
    num_columns = F.count("column_name").cast("int").alias("width")
    headers = checkpointed(
        columns.groupBy(table_col).agg(
            num_columns, num_files, collect_sorted_cells("column_name")
        )
    )

    layout = lookup_join(columns, headers.drop("cells"), table_col).select(
        column_key, "place", "uses", "width", "files"
    )
    cells = join_to_many(
        layout,
        leaves.select(column_key, record_col, "cell"),
        "column",
        [record_col],
        counted_in="uses",
    )
    records = (
        cells.select("*", "column.*")
        .groupBy(table_col, record_col, "width", "files")
        .agg(collect_sorted_cells("cell"))
    )
    file_rows = union_all(
        headers.withColumn("file", F.explode(F.sequence(F.lit(0), F.col("files") - 1))),
        records.withColumn("file", F.pmod(F.xxhash64(record_col), F.col("files"))),
    )
    partition_id = (
        F.pmod(F.hash(table_col) + F.col("file"), F.lit(num_partitions))
        .cast("int")
        .alias("task")
    )
    lines = file_rows.select(
        table_col,
        record_col,
        partition_id,
        _line(F.col("cells"), F.col("width")).alias("line"),
    )
    return (
        lines.repartitionById(num_partitions, "task")
        .sortWithinPartitions(table_col, record_col)
        .select(table_col, "line")
    )
