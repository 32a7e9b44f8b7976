"""Plan game detail requests from catalogues that each arrive as a single large JSON document.

A catalogue is a file, or a folder containing one, whose name includes its source and UTC run timestamp, such as
`app_list_20221205T040000.json` or `usage_index_20221205T040000.json.gz`. Six fractional second digits are optional.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.dates import parse_utc_timestamp
from ludolake.operators.shape import union_labelled
from ludolake.plans.catalogs import fetch_plan
from ludolake.plans.landed import APP_SCHEMA, APP_LIST_KEYS
from ludolake.runtime import checkpointed, concurrently
from ludolake.sources.formats import CSV
from ludolake.sources.inputs import InputFolder
from ludolake.sources.large_files import (
    read_json_array_elements,
    read_json_object_entries,
)
from ludolake.sources.snapshots import RUN_TIMESTAMP_FORMAT, format_source_run_label
from ludolake.sources.zone import PART, Zone

FETCH_PLAN = "fetch_plan"

_TIMESTAMP_LENGTH = len(RUN_TIMESTAMP_FORMAT.replace("'", ""))


def _extract_run_timestamp(path: str, source: str) -> Column:
    pattern = rf"(?:\A|[/=]){source}_([0-9]{{8}}T[0-9]{{6}}(?:\.[0-9]{{6}})?+)"
    timestamp_str = F.regexp_extract(F.substring_index(path, "/", -2), pattern, 1)
    return parse_utc_timestamp(
        F.rpad(timestamp_str, _TIMESTAMP_LENGTH, ".000000"), RUN_TIMESTAMP_FORMAT
    )


def read_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Read all catalogue entries in `folder`. `order` sorts store entries by list position and the rest by app ID."""

    def is_source_file(source: str) -> Column:
        return _extract_run_timestamp("_metadata.file_path", source).isNotNull()

    def read_app_list() -> DataFrame:
        apps_df = read_json_array_elements(
            spark, folder, APP_LIST_KEYS, APP_SCHEMA, is_source_file("app_list")
        )
        return apps_df.withColumn(
            "snapshot_ts", _extract_run_timestamp("file", "app_list")
        )

    def read_usage_index() -> DataFrame:
        apps_df = read_json_object_entries(
            spark, folder, APP_SCHEMA, is_source_file("usage_index")
        )
        id_sort_key = F.struct(F.isnull("appid").alias("is_last"), "appid", "key")
        return apps_df.withColumns(
            {
                "snapshot_ts": _extract_run_timestamp("file", "usage_index"),
                "by_id": id_sort_key,
            }
        )

    apps_df = union_labelled(
        dict(
            zip(
                ("app_list", "usage_index"),
                concurrently(spark, read_app_list, read_usage_index),
            )
        ),
        "source",
    )
    sort_key = F.struct("by_id", "file", "page", "pos").alias("order")
    return apps_df.select(
        "source", "snapshot_ts", sort_key, F.col("appid").alias("app_id"), "name"
    )


def plan_fetches(
    spark: SparkSession, catalogs: str, source: str, target: str
) -> DataFrame:
    """Split each catalogue's games into request batches and flag those whose details have not been fetched.

    Fetch status comes from the responses in `source`. Each catalogue's numbered plan overwrites its partition in
    `target`, as CSV. Returns the plans of all catalogues stored there, including those from earlier runs.
    """
    zone = Zone(spark, target)
    responses_df = InputFolder(spark, source).read("api_responses")
    plan_df = checkpointed(
        fetch_plan(checkpointed(read_catalogs(spark, catalogs)), responses_df)
    )
    sorted_df = plan_df.withColumn(PART, format_source_run_label()).orderBy(PART, "pos")
    zone.replace_parts(FETCH_PLAN, sorted_df, F.col(PART), CSV)
    return zone.read_parts(FETCH_PLAN, plan_df.schema, CSV)
