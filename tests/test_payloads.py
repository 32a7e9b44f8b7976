"""JSON parsing tests with synthetic payloads: long keys, deep nesting and sizes above the VARIANT limit."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ludolake.functions.payloads import parse_object
from ludolake.operators import responses as routing
from ludolake.operators.leaves import json_leaves, to_wide_csv_lines
from ludolake.plans import landed
from ludolake.sources.formats import TEXT
from ludolake.sources.inputs import SCHEMAS
from ludolake.sources.zone import PART, Zone
from tests.expected import assert_same_rows
from tests.odd_market import LATE

DEEPLY_NESTED_JSON = '{"a":' * 1100 + "1" + "}" * 1100


@pytest.fixture
def landed_as(table):
    def make_responses(source: str, *payloads: str):
        return table(
            SCHEMAS["api_responses"],
            *((n, source, "7", n, payload, LATE) for n, payload in enumerate(payloads)),
        )

    return make_responses


@pytest.fixture
def as_if_oversized(monkeypatch):
    """Return a function that patches the parser to treat every valid payload as oversized."""
    parsed = parse_object(F.col("payload"))
    raw_payload = F.when(parsed.document.isNotNull(), F.col("payload")).alias(
        "oversized"
    )
    oversized_result = F.struct(
        F.lit(None).cast("variant").alias("document"), raw_payload
    )
    return lambda: monkeypatch.setattr(
        routing, "_parsed_payload", lambda: oversized_result
    )


def test_long_tag_names_and_their_votes_are_preserved(landed_as):
    lengths = (200, 9_999, 60_000)
    tags = {
        "x" * length + suffix: length + ord(suffix)
        for length in lengths
        for suffix in 'AB"é'
    }
    duplicate_key_json = json.dumps(tags)[:-1] + f', "{"x" * 60_000}\\u0041": 5}}'
    payloads = [
        f'{{"extra": {DEEPLY_NESTED_JSON}, "tags": {duplicate_key_json}}}',
        f'{{"tags": {{"{"k" * 60_000}": 1}}}}',
    ]
    rows = (
        landed.usage_with_tags(landed_as("usage_details", *payloads))
        .orderBy("response_id")
        .collect()
    )
    assert [row.tags for row in rows] == [
        sorted((tags | {"x" * 60_000 + "A": 5}).items()),
        [("k" * 60_000, 1)],
    ]


def test_page_above_variant_size_limit_yields_all_rows(spark):
    entry_expr = """concat('{"appid":', n, ',"name":"Game ', n, '","notes":"', repeat('x', 14000), '"}')"""
    page_expr = f"""concat('{{"apps":[', array_join(transform(sequence(id + 1, 10000), n -> {entry_expr}), ','), ']}}')"""
    routed = routing.route_responses(
        spark.range(0, 1, 1, 1).selectExpr(f"{page_expr} AS payload"), {}
    )
    flagged = routed.withColumn("is_oversized", F.isnotnull("oversized"))
    rows = routing.page_rows(
        flagged, "$.apps", landed.APP_SCHEMA, ["outcome", "is_oversized"]
    ).collect()
    assert rows == [("ok", True, n, n, f"Game {n}") for n in range(1, 10_001)]


@pytest.mark.parametrize(
    "source, plan, payloads",
    [
        (
            "app_list",
            landed.listed_apps,
            [
                '{"applist": {"apps": [{"appid": "1", "name": 2}, null, {"appid": 3, "appid": 4, "name": "x"}]}}',
                '{"applist": {"apps": [7, {"appid": 1, "name": ""}, []]}}',
                '{"applist": {}}',
                "{",
            ],
        ),
        (
            "usage_index",
            landed.usage_index,
            [
                '{"1": {"appid": 1, "name": "a"}, "2": {"appid": 2}, "1": {"appid": 1, "name": "b"}}',
                '{"1": 5, "2": {"name": "c"}}',
                "{}",
            ],
        ),
        (
            "usage_details",
            landed.usage_with_tags,
            ['{"name": "a", "price": "5", "tags": {"b": 1}, "x": 1}', '{"name": 1}'],
        ),
        (
            "store_details",
            landed.details_answers,
            [
                '{"7": {"success": true, "data": {"name": "a", "metacritic": {"score": 1}, "dlc": [2], "x": 1}}}',
                '{"7": {"success": false}}',
                '{"8": {"success": true, "data": {}}}',
            ],
        ),
    ],
)
def test_splitting_oversized_payload_yields_same_rows(
    landed_as, as_if_oversized, source, plan, payloads
):
    expected = plan(landed_as(source, *payloads)).toArrow()
    as_if_oversized()
    assert expected.num_rows > 1
    assert_same_rows(plan(landed_as(source, *payloads)), expected)


def test_unsplittable_oversized_payload_raises(landed_as, as_if_oversized):
    as_if_oversized()
    with pytest.raises(PySparkException, match="oversized JSON payload"):
        landed.app_list(landed_as("app_list", '{"applist": 1}')).collect()


def test_json_leaves_flattens_any_depth_and_preserves_keys(table):
    long_key, depth = "k" * 60_000, 50_000
    record = f"""{{
        "gone": {{"a": 1}}, "gone": {{}}, "Tag": "NA", "tag": "", " ": {{"": null}}, "{long_key}": "12",
        "a.b": 1, "a": {{"b": -2.50e1}}, "\\u00e9\\n": false, "list": [{{"x": "]"}}, [1]], "half": "\\ud83d",
        "deep": {'{"d":' * depth}true{"}" * depth}
    }}"""
    df = table(
        "id int, json string",
        (1, f'{{"data": 0, "data": {record}}}'),
        (2, '{"data": {"a": {}}}'),
    )
    assert sorted(
        map(tuple, json_leaves(df, "json", [F.lit("data")], ["id"]).collect())
    ) == [
        (1, " .", "null", None),
        (1, "Tag", "text", "NA"),
        (1, "a.b", "number", "-2.50e1"),
        (1, "deep" + ".d" * depth, "boolean", "true"),
        (1, "half", "text", "?"),
        (1, long_key, "text", "12"),
        (1, "list", "list", '[{"x": "]"}, [1]]'),
        (1, "tag", "text", ""),
        (1, "é\n", "boolean", "false"),
        (2, None, None, None),
    ]


def test_every_wide_csv_file_has_full_table_header(
    spark, table, tmp_path, like_a_cluster
):
    wide_records = [
        {"id": str(n), f"tag{n % 40}": 'a,"b"\n', "TAG1": "x"} for n in range(300)
    ] + [{}, {'odd,"name': "y"}]
    tables = {"many": wide_records, "single": [{"only": "1"}, {}]}
    rows = [
        (name, n, json.dumps(record))
        for name, records in tables.items()
        for n, record in enumerate(records)
    ]
    leaves = json_leaves(
        table(f"{PART} string, id int, json string", *rows), "json", [], [PART, "id"]
    )
    zone = Zone(spark, str(tmp_path))
    zone.replace_parts(
        "wide",
        to_wide_csv_lines(leaves, PART, "id", file_bytes=1000),
        F.col(PART),
        TEXT,
    )
    for name, partition_dir in zone.parts("wide").items():
        header, files, actual = (
            sorted(set().union(*tables[name])),
            list(Path(partition_dir).glob("part-*")),
            [],
        )
        for file in files:
            with file.open(newline="") as csv_file:
                file_header, *records = csv.reader(csv_file)
            assert file_header == header
            actual += records
        assert sorted(actual) == sorted(
            [record.get(column, "") for column in header] for record in tables[name]
        )
        assert (len(files) > 1) == (name == "many")
