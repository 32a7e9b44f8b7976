"""File formats configured so that every value round-trips through a write and a read."""

import csv
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from ludolake.operators.shape import (
    Schema,
    as_struct,
    conform_to_schema,
    create_empty_df,
    union_all,
)
from ludolake.runtime import concurrently
from ludolake.sources.filesystem import read_first_line, qualify_path

BYTES_PER_BATCH = 32 * 2**30

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class FileFormat:
    """One of Spark's file sources, always read with a declared schema and by column name."""

    def __init__(self, name: str, options: Mapping[str, str | bool] | None = None):
        self.name = name
        self.options = dict(options or {})

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write `df` to a path, which must not exist yet."""
        df.write.save(
            path, self.name, partitionBy=list(partition_by) or None, **self.options
        )

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: Schema
    ) -> DataFrame:
        """Read the files and directories at `paths` into one DataFrame."""
        if not paths:
            return create_empty_df(spark, schema)
        return spark.read.load(list(paths), self.name, schema, **self.options)

    def read_stream(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        files_per_batch: int | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> DataFrame:
        """Stream files from a directory, limiting micro-batches by `files_per_batch` if given, else `bytes_per_batch`.

        A file that exceeds the byte limit gets its own micro-batch.
        """
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": bytes_per_batch}
        )
        return spark.readStream.load(
            path, self.name, schema, **rate_limit, **self.options
        )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files and DataFrames remain usable."""
    name = f"spark_catalog.default.ludolake_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketedFormat(FileFormat):
    """Parquet with one sorted file per hash bucket of a key, so that joins and checks on that key avoid a shuffle.

    Spark reads bucketing metadata only from its catalog, so each write and read uses a temporary external table.
    """

    def __init__(self, key: str, buckets: int):
        super().__init__("parquet")
        self.key = key
        self.buckets = buckets

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        writer = (
            df.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        location = qualify_path(df.sparkSession, path)
        with _temporary_external_table(df.sparkSession) as table:
            writer.saveAsTable(
                table, self.name, partitionBy=list(partition_by) or None, path=location
            )

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: Schema
    ) -> DataFrame:
        [path] = paths
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(spark) as table:
            spark.sql(
                f"""
                CREATE TABLE {table} ({as_struct(schema).toNullable().toDDL()}) USING {self.name}
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(table).select("*")


class DelimitedFormat(FileFormat):
    """Delimited text with a header, doubled quotes and multiline fields. Arrays are JSON; empty fields are null.

    Spark's reader cannot split these files, so each is read by one task. That is fine for files written by Spark.
    For external files, which may be very large, use `large_files.read_records`.
    """

    def __init__(self, separator: str = ",", encoding: str = "UTF-8"):
        super().__init__(
            "csv",
            {
                "sep": separator,
                "encoding": encoding,
                "header": True,
                "multiLine": True,
                "escape": '"',
                "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False,
                "enforceSchema": False,
                **_MICROSECOND_TIMESTAMP_OPTIONS,
            },
        )

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        super().write(encode_nested_as_json(df), path, partition_by)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: Schema,
        **extra_columns: Column,
    ) -> DataFrame:
        """Union files by header name: missing columns are null and undeclared ones are dropped.

        Spark maps fields by position, so the paths are grouped by header, with one scan per group.
        Files in the same directory must share a header; Spark fails the read if they don't. `extra_columns` adds
        columns that may reference the file's `_metadata`.
        """
        target_schema = as_struct(schema)
        paths_by_header = defaultdict(list)
        for path, header in zip(
            paths,
            concurrently(
                spark, *(partial(self._header, spark, path) for path in paths)
            ),
        ):
            if header:
                paths_by_header[header].append(path)
        scans = [
            self._scan(spark, group, header, target_schema, extra_columns)
            for header, group in paths_by_header.items()
        ]
        return (
            union_all(*scans)
            if scans
            else self._scan(
                spark, [], target_schema.names, target_schema, extra_columns
            )
        )

    def _header(self, spark: SparkSession, path: str) -> tuple[str, ...]:
        line = read_first_line(spark, path, self.options["encoding"]) or ""
        return tuple(
            next(
                csv.reader(
                    [line.removeprefix("\N{BYTE ORDER MARK}")],
                    delimiter=self.options["sep"],
                )
            )
        )

    def _scan(
        self,
        spark: SparkSession,
        paths: list[str],
        header: Sequence[str],
        target_schema: StructType,
        extra_columns: Mapping[str, Column],
    ) -> DataFrame:
        names = [_normalize_column_name(raw_name) for raw_name in header]
        atomic_types = {
            field.name: field.dataType
            for field in target_schema
            if isinstance(field.dataType, AtomicType)
        }
        read_schema = StructType(
            [
                StructField(raw_name, atomic_types.get(name, StringType()))
                for raw_name, name in zip(header, names)
            ]
        )
        raw_df = spark.read.load(
            paths, self.name, read_schema, **self.options
        ).withColumns(dict(extra_columns))
        decoded_df = raw_df.toDF(*names, *extra_columns).withColumns(
            {
                field.name: F.from_json(field.name, field.dataType)
                for field in _get_nested_fields(target_schema)
                if field.name in names
            }
        )
        return conform_to_schema(
            decoded_df,
            StructType(
                [*target_schema, *(raw_df.schema[name] for name in extra_columns)]
            ),
        )


def encode_nested_as_json(df: DataFrame) -> DataFrame:
    """Serialize nested columns as JSON strings, for sinks that support only atomic types."""
    return df.withColumns(
        {field.name: F.to_json(field.name) for field in _get_nested_fields(df.schema)}
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]


def _normalize_column_name(raw_name: str) -> str:
    """Normalize the padding and case of hand-written headers: ' Players Estimate ' becomes players_estimate."""
    return "_".join(raw_name.lower().replace(".", " ").split())


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")
JSON_LINES = FileFormat("json", _MICROSECOND_TIMESTAMP_OPTIONS)
CSV = DelimitedFormat()
TSV = DelimitedFormat("\t")
