"""Tables with a declared schema and constraints, which a load must meet before readers see it."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ludolake.operators.integrity import IntegrityError, Rule, enforce_constraints
from ludolake.operators.shape import as_struct
from ludolake.runtime import concurrently, get_shuffle_partitions
from ludolake.sources.formats import PARQUET, BucketedFormat, FileFormat
from ludolake.sources.zone import Draft, Zone

_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, constraints, and foreign keys as (column, parent table) pairs.

    Tables that are `bucketed_by` the same column can be joined on it without shuffling either side.
    """

    name: str
    schema: str
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[tuple[str, "Table"], ...] = ()
    bucketed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return list(as_struct(self.schema).names)


def _get_table_format(table: Table, num_buckets: int | None) -> FileFormat:
    return (
        BucketedFormat(table.bucketed_by, num_buckets)
        if table.bucketed_by and num_buckets
        else PARQUET
    )


def _read_table(zone: Zone, table: Table) -> DataFrame:
    path, metadata = zone.version(table.name)
    return _get_table_format(table, metadata.get("buckets")).read(
        zone.spark, [path], table.schema
    )


class TableProvider(ABC):
    """Base class for providers of declared tables, whether stored or computed."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the table as a DataFrame."""

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Return several tables in the order given. File listing and plan analysis run concurrently."""
        return concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )


class Pinned(TableProvider):
    """A snapshot of the given tables, taken at construction and unaffected by later loads."""

    def __init__(self, source: TableProvider, *tables: Table):
        self.spark = source.spark
        self._rows = dict(zip(tables, source.read_all(*tables)))

    def read(self, table: Table) -> DataFrame:
        """Return the snapshot of a pinned table."""
        return self._rows[table]


class Lake(TableProvider):
    """A zone of Parquet tables and their load reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.zone = Zone(spark, root)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been loaded."""
        return self.zone.has(table.name)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of the table."""
        return _read_table(self.zone, table)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from a consistent snapshot: tables published together come from the same load."""
        snapshot = self.zone.as_of_now()
        return concurrently(
            self.spark, *(partial(_read_table, snapshot, table) for table in tables)
        )

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        parents: Mapping[Table, DataFrame] | None = None,
    ) -> Draft:
        """Write and validate the table's next version without publishing it. Raise IntegrityError if it is invalid.

        Validation reads the written key columns, so `rows` is computed only once. Foreign keys are checked against
        `parents`, falling back to the stored table for any parent that is not given.
        """
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in as_struct(table.schema)
        }
        if mismatches := expected_types.items() ^ set(rows.dtypes):
            raise IntegrityError(
                f"{table.name}: columns differ from the declared schema in {sorted(mismatches)}"
            )
        num_buckets = (
            min(get_shuffle_partitions(self.spark), _MAX_BUCKETS)
            if table.bucketed_by
            else None
        )
        staged = self.zone.draft(
            table.name,
            rows.select(table.columns),
            _get_table_format(table, num_buckets),
            buckets=num_buckets,
        )
        parent_keys = [
            (
                parents[parent] if parents and parent in parents else self.read(parent)
            ).select(column)
            for column, parent in table.foreign_keys
        ]
        enforce_constraints(table.name, staged.rows, table.rules, parent_keys)
        return staged

    def load(
        self,
        table: Table,
        rows: DataFrame,
        parents: Mapping[Table, DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite the table if the rows pass validation, and return it as read back from storage."""
        return self.stage(table, rows, parents).publish()

    def report(self, table: Table, report_name: str, rows: DataFrame) -> DataFrame:
        """Write a load report for a table, such as its rejected rows."""
        return self.zone.replace(f"reports/{table.name}/{report_name}", rows)
