"""Parse raw API responses from the landing zone into typed records."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType

from ludolake.functions.numbers import whole_number
from ludolake.functions.payloads import (
    get_array_elements,
    entries,
    extract_field,
    is_object,
    projection_schema,
)
from ludolake.operators.dedupe import keep_best
from ludolake.operators.leaves import json_leaves
from ludolake.operators.responses import (
    FAILED,
    OK,
    SKIPPED,
    SuccessRule,
    flatten_records,
    keyed_rows,
    page_lists,
    page_rows,
    route_responses,
)
from ludolake.operators.shape import as_struct, conform_to_schema, union_all
from ludolake.operators.skew import join_to_many, lookup_join, exclude_keys
from ludolake.sources.inputs import (
    DETAILS_RECORD_SCHEMA,
    STREAM_RECORD_SCHEMA,
    USAGE_RECORD_SCHEMA,
)

REQUEST_KEYS = ("source", "request_key", "page", "snapshot_ts")

# Schema of a game in either catalogue, and the JSON path to the store's app list.
APP_SCHEMA = "appid bigint, name string"
APP_LIST_KEYS = ("applist", "apps")

_ID_NAME_SCHEMA = "id bigint, name string"
_MEDIA_BASE_SCHEMA = """
    id bigint, genre_ids array<bigint>, original_language string, overview string, popularity double,
    vote_average double, vote_count bigint, backdrop_path string, poster_path string"""

# Maps each paginated media source to (JSON path of the records array, record schema).
MEDIA_RECORDS = {
    "movies": (
        "$.results",
        f"{_MEDIA_BASE_SCHEMA}, title string, original_title string, release_date string, adult boolean, video boolean",
    ),
    "series": (
        "$.results",
        f"{_MEDIA_BASE_SCHEMA}, name string, original_name string, first_air_date string, origin_country array<string>",
    ),
    "movie_genres": ("$.genres", _ID_NAME_SCHEMA),
    "series_genres": ("$.genres", _ID_NAME_SCHEMA),
}

_STREAM_SCHEMA = STREAM_RECORD_SCHEMA.replace("tag_ids string", "tag_ids array<string>")
POLLED_STREAM_SCHEMA = f"{_STREAM_SCHEMA}, snapshot_ts timestamp"


def _has_store_record(entry: Column) -> Column:
    return extract_field(entry, "$.success", BooleanType()) & is_object(entry, "$.data")


def _has_name(record: Column) -> Column:
    return extract_field(record, "$.name", StringType()).isNotNull()


@cache
def _success_rules() -> dict[str, SuccessRule]:
    store_schema = f"map<string, struct<success: variant, data: {projection_schema(as_struct(DETAILS_RECORD_SCHEMA))}>>"
    return {
        "store_details": SuccessRule(
            _has_store_record,
            store_schema,
            lambda page: entries(page)[F.col("request_key")],
        ),
        "usage_details": SuccessRule(
            _has_name,
            projection_schema(as_struct(f"{USAGE_RECORD_SCHEMA}, tags variant")),
        ),
    }


def _route_source(responses: DataFrame, source: str) -> DataFrame:
    return route_responses(
        responses,
        {name: rule for name, rule in _success_rules().items() if name == source},
    )


def _find_superseded_ids(responses: DataFrame) -> DataFrame:
    """Return the ids of responses superseded by a later attempt at the same request, without reading payloads."""
    requests = responses.select("response_id", F.struct(*REQUEST_KEYS).alias("request"))
    attempts = requests.groupBy("request").agg(
        F.count("*").alias("attempts"), F.max("response_id").alias("last")
    )
    retried = lookup_join(requests, attempts.filter("attempts > 1"), "request", "inner")
    return retried.filter("response_id < last").select("response_id")


def _parse_latest_responses(
    responses: DataFrame,
    source: str,
    parser: Callable[..., DataFrame],
    keep_cols: Sequence[str],
    only_ok: bool = True,
) -> DataFrame:
    """Parse the latest response to each request of a source into typed rows using `parser`.

    Payloads are parsed during the scan, and rows from superseded responses are dropped afterwards.
    """
    source_responses = responses.filter(F.col("source") == source)
    routed = _route_source(source_responses, source)
    parsed = parser(
        routed.filter(F.col("outcome") == OK) if only_ok else routed,
        keep=["response_id", *keep_cols],
    )
    return exclude_keys(parsed, _find_superseded_ids(source_responses))


def count_outcomes(requests: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Count total, ok, failed and skipped requests per group, along with any `extra_aggs`."""
    return requests.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        F.count("*").alias("requests"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (OK, FAILED, SKIPPED)
        ),
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Return the attempt count and latest outcome for each request."""
    return (
        route_responses(responses, _success_rules())
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("outcome", "response_id").alias("outcome"),
        )
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Count landed responses and requests by outcome for each source and snapshot."""
    return count_outcomes(
        request_outcomes(responses),
        "source",
        "snapshot_ts",
        responses=F.sum("attempts"),
    )


_RESPONSE_COLUMNS = ("snapshot_ts", "request_key", "outcome")


def parse_usage_responses(responses: DataFrame) -> DataFrame:
    """Return the outcome and parsed record fields for each usage API request."""
    parser = partial(flatten_records, path="$", schema=USAGE_RECORD_SCHEMA)
    return _parse_latest_responses(
        responses, "usage_details", parser, _RESPONSE_COLUMNS, only_ok=False
    )


def details_answers(responses: DataFrame) -> DataFrame:
    """Return the outcome and flattened record fields for each store API request."""
    parser = partial(flatten_records, path="$.data", schema=DETAILS_RECORD_SCHEMA)
    return _parse_latest_responses(
        responses, "store_details", parser, _RESPONSE_COLUMNS, only_ok=False
    )


def record_leaves(responses: DataFrame) -> DataFrame:
    """Extract the `json_leaves` of every successful usage and store record, regardless of its schema."""

    def extract_leaves(source: str, *keys: Column) -> DataFrame:
        parser = partial(json_leaves, text="text", under=keys)
        return _parse_latest_responses(
            responses.withColumn("text", F.col("payload")),
            source,
            parser,
            ["source", "snapshot_ts"],
        )

    return union_all(
        extract_leaves("usage_details"),
        extract_leaves("store_details", F.col("request_key"), F.lit("data")),
    )


def usage_index(responses: DataFrame) -> DataFrame:
    """Return the games listed by the usage API in each snapshot as (snapshot_ts, app_id, name)."""
    apps = _parse_latest_responses(
        responses,
        "usage_index",
        partial(keyed_rows, schema=APP_SCHEMA),
        ["snapshot_ts"],
    )
    return apps.selectExpr("snapshot_ts", "appid AS app_id", "name")


def listed_apps(responses: DataFrame) -> DataFrame:
    """Return the `app_list` rows with their page's response_id and their position (pos) on that page."""
    parser = partial(page_rows, path=".".join(["$", *APP_LIST_KEYS]), schema=APP_SCHEMA)
    apps = _parse_latest_responses(responses, "app_list", parser, ["snapshot_ts"])
    return apps.selectExpr(
        "response_id", "pos", "snapshot_ts", "appid AS app_id", "name"
    )


def app_list(responses: DataFrame) -> DataFrame:
    """Return the games listed by the store in each snapshot as (snapshot_ts, app_id, name)."""
    return listed_apps(responses).drop("response_id", "pos")


def indexed_names(index: DataFrame) -> DataFrame:
    """Deduplicate `usage_index` by snapshot and app id, keeping the name that sorts first."""
    return (
        index.dropna().groupBy("snapshot_ts", "app_id").agg(F.min("name").alias("name"))
    )


def _filter_readable_responses(responses: DataFrame, source: str) -> DataFrame:
    return _route_source(responses.filter(F.col("source") == source), source).filter(
        F.col("outcome") != SKIPPED
    )


def usage_with_tags(responses: DataFrame) -> DataFrame:
    """Parse all readable usage API responses (batch or streaming), including retries and records without a name.

    `tags` is an array of (name, votes) sorted by name. The API returns an empty array when there are no tags.
    """

    def parse_tag(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("name"),
            extract_field(entry["value"], "$", LongType()).alias("votes"),
        )

    sorted_tags = F.sort_array(
        F.transform(F.map_entries(entries(F.col("body"), "$.tags")), parse_tag)
    )
    tags = F.when(
        F.array_size(get_array_elements(F.col("body"), "$.tags")) == 0, F.array()
    ).otherwise(sorted_tags)
    tagged = _filter_readable_responses(responses, "usage_details").withColumn(
        "tags", tags
    )
    return flatten_records(
        tagged, "$", USAGE_RECORD_SCHEMA, ["response_id", "snapshot_ts", "tags"]
    )


def details_or_stubs(responses: DataFrame) -> DataFrame:
    """Parse all readable store API responses (batch or streaming), including retries.

    A failed response produces a stub record containing only the requested app id.
    """
    is_stub = F.col("outcome") == FAILED
    readable = _filter_readable_responses(responses, "store_details").withColumn(
        "body", F.when(~is_stub, F.col("body"))
    )
    requested_id = whole_number(F.col("request_key"), max_digits=19)
    return (
        flatten_records(
            readable,
            "$.data",
            DETAILS_RECORD_SCHEMA,
            ["response_id", *_RESPONSE_COLUMNS],
        )
        .withColumns(
            {
                "is_stub": is_stub,
                "steam_appid": F.when(is_stub, requested_id).otherwise(
                    F.col("steam_appid")
                ),
            }
        )
        .drop("request_key", "outcome")
    )


def with_stub_names(records: DataFrame, names: DataFrame) -> DataFrame:
    """Fill in stub names in stored `details_or_stubs` rows from `indexed_names`. Only the stubs are joined."""
    join_key = F.struct("snapshot_ts", F.col("steam_appid").alias("app_id")).alias(
        "request"
    )
    stubs = records.filter("is_stub").select(
        "response_id", "snapshot_ts", "is_stub", "steam_appid", join_key
    )
    name_lookup = names.select(
        F.struct("snapshot_ts", "app_id").alias("request"), "name"
    )
    stub_names = join_to_many(
        stubs.select("request").distinct(), name_lookup, "request", []
    )
    return union_all(
        records.filter("NOT is_stub"),
        lookup_join(stubs, stub_names, "request").drop("request"),
    )


def media_records(responses: DataFrame, source: str) -> DataFrame:
    """Parse the records on a media source's successful pages, including response_id, page and pos."""
    path, record_schema = MEDIA_RECORDS[source]
    return _parse_latest_responses(
        responses, source, partial(page_rows, path=path, schema=record_schema), ["page"]
    )


def polled_streams(responses: DataFrame) -> DataFrame:
    """Parse the stream records from every poll, with the poll time as snapshot_ts."""
    streams = _parse_latest_responses(
        responses,
        "streams",
        partial(page_rows, path="$.data", schema=_STREAM_SCHEMA),
        ["snapshot_ts"],
    )
    return conform_to_schema(streams, POLLED_STREAM_SCHEMA)


def top_games(responses: DataFrame) -> DataFrame:
    """Return (snapshot_ts, game_rank, id, name) from each poll's latest successful response. Ranks start at 1."""
    pages = _parse_latest_responses(
        responses,
        "top_games",
        partial(page_lists, path="$.data", schema=_ID_NAME_SCHEMA),
        ["snapshot_ts"],
    )
    rankings = keep_best(pages, ["snapshot_ts"], "response_id DESC").select(
        "snapshot_ts", F.posexplode("records")
    )
    return rankings.selectExpr("snapshot_ts", "pos + 1 AS game_rank", "col.*")
