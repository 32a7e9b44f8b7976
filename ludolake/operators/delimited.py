"""Parse delimited files stored as DataFrame rows, using each file's own header, in batch or streaming queries.

Spark's CSV source applies one schema to every file in a scan. Here, columns and their order can vary by file, and
headers do not need to be read up front. Each row must fit in a task's memory, so large files must be split into pages.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.literals import decode_cell
from ludolake.functions.text import NULL_MARKERS, SPACE, null_if_missing, quoted
from ludolake.operators.shape import Schema, as_struct, with_pushdown_barrier


def _unquote_cell(cell: Column) -> Column:
    """Unquote a cell. As in Python's `csv`, any text after the closing quote is kept as part of the cell."""
    quoted_text, suffix = (
        F.regexp_extract(cell, r'(?s)\A"((?:[^"]++|"")*+)"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def exact_name(header_cell: Column) -> Column:
    """Convert a header cell to a column name, replacing dots with underscores."""
    return F.translate(header_cell, ".", "_")


def loose_name(header_cell: Column) -> Column:
    """Normalize case, whitespace and dots in a hand-written header: ' Players Estimate ' becomes players_estimate."""
    return F.array_join(
        F.regexp_extract_all(F.lower(header_cell), F.lit(f"[^.{SPACE}]++"), 0), "_"
    )


def format_cell(text: Column, separator: str = ",") -> Column:
    """Format text as a cell, quoted only if it contains the separator, a quote or a line break. Null becomes empty."""
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike(rf'[{quoted(separator)}"\r\n]'), quoted_text).otherwise(
        F.coalesce(text, F.lit(""))
    )


def parse_files(
    files: DataFrame,
    schema: Schema,
    keep_columns: Sequence[str],
    separator: str = ",",
    missing: Sequence[str] = NULL_MARKERS,
    normalize_header: Callable[[Column], Column] = exact_name,
) -> DataFrame:
    """Parse each file's `content` into one row per record, with `keep_columns`, a 1-based `pos` and the schema columns.

    Lines end in LF or CRLF, and empty lines are skipped. Quoted cells may contain separators, line breaks and doubled
    quotes. Headers are mapped to column names with `normalize_header`, and columns not in the schema are dropped.
    A cell becomes null if it is absent, matches a `missing` marker or cannot be parsed as its type.
    """
    struct_type = as_struct(schema)
    escaped_separator = quoted(separator)
    cell_pattern = (
        rf'(?:"(?:[^"]++|"")*+")?+(?:[^{escaped_separator}\r\n]++|\r(?!\n))*+'
    )
    line_pattern = (
        rf"(?!\r?\n|\z|\A\uFEFF){cell_pattern}(?:{escaped_separator}{cell_pattern})*+"
    )

    def split_cells(text: Column) -> Column:
        return F.regexp_extract_all(
            F.concat(F.lit(separator), text),
            F.lit(f"{escaped_separator}({cell_pattern})"),
        )

    header = F.transform(
        split_cells(F.regexp_extract("content", line_pattern, 0)),
        lambda cell: normalize_header(_unquote_cell(cell)),
    )
    column_indices = F.array(
        *(
            F.array_position("_header", name).cast("int") - 1
            for name in struct_type.names
        )
    )
    indexed_df = with_pushdown_barrier(
        files.withColumn("_header", header), ["_header"]
    ).withColumn("_columns", column_indices)
    lines = F.posexplode(F.regexp_extract_all("content", F.lit(line_pattern), 0)).alias(
        "pos", "_line"
    )
    records_df = (
        indexed_df.select(*keep_columns, "_columns", lines)
        .filter("pos > 0")
        .withColumn("_cells", split_cells(F.col("_line")))
    )
    raw_cells = (
        F.get("_cells", F.col("_columns")[index]) for index in range(len(struct_type))
    )
    unquoted_df = records_df.select(
        *keep_columns,
        "pos",
        *(
            _unquote_cell(cell).alias(name)
            for cell, name in zip(raw_cells, struct_type.names)
        ),
    )
    return unquoted_df.withColumns(
        {
            field.name: decode_cell(
                null_if_missing(F.col(field.name), missing), field.dataType
            )
            for field in struct_type
        }
    )
