"""Ingest files with varying delimiters and encodings into the raw zone as UTF-8 CSV."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ludolake.functions.payloads import flatten_schema, unflatten_fields
from ludolake.operators.profiling import describe_text_columns, row_counts
from ludolake.operators.repair import nullify_missing
from ludolake.operators.shape import as_struct, columns_of_type
from ludolake.plans.deliveries import FILE_ORDER, SEPARATORS, parse_delivered_records
from ludolake.runtime import concurrently
from ludolake.sources.formats import CSV, TSV, DelimitedFormat
from ludolake.sources.inputs import SCHEMAS, InputFolder
from ludolake.sources.large_files import read_records
from ludolake.sources.snapshots import Snapshots, format_run_label
from ludolake.sources.zone import Zone


@dataclass(frozen=True)
class FlatFile:
    """A delimited source file. Files that are re-scraped weekly keep a snapshot of every upload."""

    table: str
    file_name: str
    file_format: DelimitedFormat
    keeps_history: bool

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the file's records. Only UTF-8 files can be split across tasks at newlines."""
        path = f"{folder}/{self.file_name}"
        schema = SCHEMAS[self.table]
        options = self.file_format.options
        if options["encoding"] != "UTF-8":
            return self.file_format.read(spark, [path], schema)
        return read_records(spark, path, schema, options["sep"]).drop(
            "file", "record_no"
        )


FLAT_FILES = (
    FlatFile("store_scrape", "store_scrape.tsv", TSV, keeps_history=True),
    FlatFile("studio_rows", "studio_rows.csv", CSV, keeps_history=True),
    FlatFile(
        "player_counts",
        "player_counts.csv",
        DelimitedFormat(encoding="UTF-16"),
        keeps_history=False,
    ),
)


def _get_upload_snapshots(name: str) -> Snapshots:
    return Snapshots(name, (CSV,))


def _summarize_uploads(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    string_cols = [
        f"{name}.{column}"
        for name, df in table_dfs.items()
        for column in columns_of_type(df, StringType)
    ]
    is_string_col = F.concat_ws(".", "source", "column_name").isin(string_cols)
    return describe_text_columns(
        {name: df.drop("seq") for name, df in table_dfs.items()}
    ).select(
        F.col("source").alias("table_name"),
        "column_name",
        (F.col("n") + F.col("missing_count")).alias("row_count"),
        "missing_count",
        "distinct_count",
        F.when(is_string_col, F.col("total_chars")).alias("total_chars"),
    )


def upload_flat_files(
    spark: SparkSession, source: str, target: str, uploaded_at: datetime | None = None
) -> DataFrame:
    """Publish the store, studio and owner files, unchanged except that missing-value markers become nulls.

    Returns a profile of the latest snapshots for reconciliation with the source files: row, missing and distinct
    counts per table and column, plus the total character count for string columns.
    """
    zone = Zone(spark, target)
    upload_ts = F.lit(uploaded_at or datetime.now(UTC))

    def publish(file: FlatFile) -> DataFrame:
        df = nullify_missing(file.read(spark, source), keep_infinite=True)
        snapshots = _get_upload_snapshots(file.table)
        if file.keeps_history:
            snapshots.publish(zone, df, upload_ts)
        else:
            snapshots.replace_latest(zone, df)
        return snapshots.read_latest(zone, df.schema)

    latest_dfs = concurrently(spark, *(partial(publish, file) for file in FLAT_FILES))
    return _summarize_uploads(
        {file.table: df for file, df in zip(FLAT_FILES, latest_dfs)}
    )


def upload_deliveries(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish per-delivery and latest snapshots of the files landed as rows of the game_files input.

    An input's latest snapshot is the delivery with the most recent exported_at across all uploads, regardless of
    upload order, and is empty if there are no deliveries. Returns the row count of each latest snapshot.
    """
    zone = Zone(spark, target)
    files_df = InputFolder(spark, source).read("game_files")
    delivery_ts = F.col("exported_at")
    supported_files_df = files_df.filter(F.col("source").isin(*SEPARATORS))
    deliveries = (
        supported_files_df.select("source", format_run_label(delivery_ts))
        .distinct()
        .collect()
    )

    def publish(name: str) -> DataFrame:
        run_labels = [label for source_name, label in deliveries if source_name == name]
        _get_upload_snapshots(name).publish(
            zone, parse_delivered_records(files_df, name), delivery_ts, run_labels
        )
        return read_uploaded(zone, name)

    latest_dfs = concurrently(spark, *(partial(publish, name) for name in SEPARATORS))
    return row_counts(dict(zip(SEPARATORS, latest_dfs)), "table_name")


def read_uploaded(zone: Zone, name: str) -> DataFrame:
    """Read the latest snapshot of a raw input. Rows without a seq are ordered by file and position in the file."""
    nested_schema = as_struct(f"{SCHEMAS[name]}, {FILE_ORDER}")
    order_cols = as_struct(FILE_ORDER).names
    df = (
        _get_upload_snapshots(name)
        .read_latest(zone, flatten_schema(nested_schema))
        .select(unflatten_fields(nested_schema))
    )
    return df.withColumn("seq", F.struct("seq", *order_cols)).drop(*order_cols)


def read_uploaded_inputs(zone: Zone) -> dict[str, DataFrame]:
    """Read the latest snapshot of each raw input that has been uploaded to the zone."""
    return {
        name: read_uploaded(zone, name)
        for name in SEPARATORS
        if _get_upload_snapshots(name).has_latest(zone)
    }
