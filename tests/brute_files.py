"""Reference implementations that parse delivered files and poll files with Python's built-in CSV and literal parsers."""

import ast
import csv
import io
import json
import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from ludolake.functions.payloads import flatten_schema
from ludolake.operators.shape import as_struct
from ludolake.sources.inputs import SCHEMAS, STREAM_RECORD_SCHEMA

csv.field_size_limit(2**30)


def _cast_element(value, data_type: DataType):
    if value is not None and type(value) is not {StructType: dict, StringType: str}.get(
        type(data_type), int
    ):
        raise ValueError(value)
    if isinstance(value, dict):
        if any(
            type(value.get(name)) not in (str, int, type(None))
            for name in data_type.names
        ):
            raise ValueError(value)
        return {
            name: None if value.get(name) is None else str(value[name])
            for name in data_type.names
        }
    return value


def _parse_cell(cell: str, data_type: DataType):
    try:
        match data_type:
            case StringType():
                return cell
            case BooleanType():
                return {"True": True, "False": False}.get(cell)
            case DoubleType():
                return float(cell)
            case ArrayType():
                parsed = ast.literal_eval(cell)
                return (
                    [_cast_element(item, data_type.elementType) for item in parsed]
                    if isinstance(parsed, list)
                    else None
                )
        number = int(cell.removesuffix(".0"))
        bits = 31 if data_type == IntegerType() else 63
        return number if abs(number) < 2**bits and cell == cell.strip() else None
    except (ValueError, SyntaxError):
        return None


def _parse_records(
    content: str | None, schema: StructType, delimiter: str, null_values: Sequence[str]
) -> Iterator[dict]:
    rows = list(
        filter(
            None,
            csv.reader(io.StringIO(content or "", newline=""), delimiter=delimiter),
        )
    )
    for row in rows[1:]:
        cells = {
            name.replace(".", "_"): cell
            for name, cell in zip(rows[0], row)
            if cell not in null_values
        }
        yield {
            field.name: (
                _parse_cell(cells[field.name], field.dataType)
                if field.name in cells
                else None
            )
            for field in schema
        }


def parse_delivered_records(files: list[dict], source: str) -> Iterator[dict]:
    """Yield the flattened records of a source's files, ordered by file name, file ID and position."""
    schema = StructType(
        [
            field
            for field in flatten_schema(as_struct(SCHEMAS[source]))
            if field.name != "seq"
        ]
    )
    delimiter = "\t" if source == "store_scrape" else ","
    for file in sorted(files, key=lambda row: (row["file_name"], row["file_id"])):
        if file["source"] == source:
            for pos, record in enumerate(
                _parse_records(file["content"], schema, delimiter, ["", "NA", "NaN"]),
                start=1,
            ):
                yield {"file_id": file["file_id"], "pos": pos, **record}


def get_latest_delivery(files: list[dict], source: str) -> list[dict]:
    """Return the records of a source's latest delivery, nested to match its raw input schema."""

    def add_struct_fields(record: dict) -> dict:
        return record | {
            field.name: {
                leaf: record[f"{field.name}_{leaf}"] for leaf in field.dataType.names
            }
            for field in as_struct(SCHEMAS[source])
            if isinstance(field.dataType, StructType)
        }

    latest_export_ts = max(
        (file["exported_at"] for file in files if file["source"] == source),
        default=None,
    )
    records = parse_delivered_records(
        [file for file in files if file["exported_at"] == latest_export_ts], source
    )
    return [
        {"seq": seq, **add_struct_fields(record)} for seq, record in enumerate(records)
    ]


def parse_poll_records(files: list[dict]) -> Iterator[dict]:
    """Yield the records of files whose name starts with the poll prefix and a valid timestamp."""
    for file in files:
        ts_match = re.match("streams([0-9]{14})", file["file_name"])
        try:
            snapshot_ts = datetime.strptime(
                ts_match[1] if ts_match else "", "%m%d%Y%H%M%S"
            ).replace(tzinfo=UTC)
        except ValueError:
            continue
        for record in _parse_records(
            file["content"], as_struct(STREAM_RECORD_SCHEMA), ",", [""]
        ):
            yield record | {"snapshot_ts": snapshot_ts}


def leaves(classified_responses: list[dict]) -> Iterator[dict]:
    """Yield one row per JSON leaf field of the successful usage and store records, with lists decoded."""

    def flatten(value, key_path: tuple[str, ...]) -> Iterator[tuple[str, object]]:
        if isinstance(value, dict):
            for key, child in value.items():
                yield from flatten(child, (*key_path, key))
        else:
            yield ".".join(key_path), value

    kind_by_type = {
        str: "text",
        bool: "boolean",
        int: "number",
        float: "number",
        list: "list",
        type(None): "null",
    }
    for row in classified_responses:
        if (
            row["source"] in ("usage_details", "store_details")
            and row["is_last"]
            and row["outcome"] == "ok"
        ):
            for name, value in dict(flatten(json.loads(row["document"]), ())).items():
                kind = kind_by_type[type(value)]
                yield {
                    key: row[key] for key in ("response_id", "source", "snapshot_ts")
                } | {
                    "column_name": name,
                    "kind": kind,
                    "text_value": {"text": value, "boolean": str(value).lower()}.get(
                        kind
                    ),
                    "number_value": float(value) if kind == "number" else None,
                    "list_value": value if kind == "list" else None,
                }
