"""Helpers for computing expected results from the SQL statements and comparing tables regardless of row order."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.operators.shape import as_struct
from ludolake.queries.statements import load_sql_definitions, resolve_dependencies
from ludolake.sources.inputs import SCHEMAS


class Stated:
    """Evaluates the relations in the `.sql` files with DuckDB over one input folder, materializing each once."""

    def __init__(self, folder: str | Path, *extra_sql_folders: Path):
        self.defined = load_sql_definitions(*extra_sql_folders)
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self.database.execute(
                f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'"
            )

    def rows(self, name: str) -> pyarrow.Table:
        """Return the rows of a relation or input table."""
        for relation in (
            resolve_dependencies(name, self.defined) if name in self.defined else ()
        ):
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {relation} AS\n{self.defined[relation]}"
            )
        return self.database.sql(f"FROM {name}").to_arrow_table()

    def replace_input(
        self, name: str, rows: pyarrow.Table | list[dict], keep_old_rows: bool = False
    ) -> None:
        """Overwrite an input table with `rows`, or append them if `keep_old_rows` is set."""
        if isinstance(rows, list):
            rows = pyarrow.Table.from_pylist(
                rows, to_arrow_schema(as_struct(SCHEMAS[name]))
            )
        self.database.register("replacement", rows)
        union_clause = f"FROM {name} UNION ALL BY NAME" if keep_old_rows else ""
        self.database.execute(
            f"CREATE OR REPLACE TABLE {name} AS {union_clause} FROM replacement"
        )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_key = [
        str(value) + type(value).__name__ if not isinstance(value, float) else ""
        for value in values
    ]
    return exact_key, [
        float(f"{value:.7g}") for value in values if isinstance(value, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right and type(left) is type(right)


def to_row_dicts(table: DataFrame | pyarrow.Table | Sequence[dict]) -> list[dict]:
    """Convert a table to a list of dictionaries, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pyarrow.Table) else list(table)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same rows in any order, counting duplicates. Doubles may differ by rounding error."""
    actual, expected = (
        sorted(to_row_dicts(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert not diffs, f"got and expected {diffs} in {row}"
    assert len(actual) == len(expected)
