"""Test reads of files split across tasks against Python's standard parsers. All file contents are synthetic."""

import csv
import gzip
import io
import json
import random
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ludolake.jobs.catalogs import FETCH_PLAN, plan_fetches
from ludolake.operators.delimited import parse_files
from ludolake.sources import paging
from ludolake.sources.cutters import PageSplitter, JsonEntrySplitter, CsvRecordSplitter
from ludolake.sources.large_files import (
    read_json_array_elements,
    read_json_object_entries,
    read_records,
)
from ludolake.sources.zone import Zone
from ludolake.streaming import append, audience
from tests import odd_market
from tests.expected import to_row_dicts
from tests.odd_market import EARLY, LATE
from tests.test_streaming import delete_last_commit

CSV_SCHEMA = "a string, b string, c string"
CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "x",
    "é😀",
    " ",
    "\\",
    "NA",
]


def parse_csv(text: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def split_into_pages(
    text: bytes, splitter: PageSplitter, rng: random.Random
) -> list[tuple[int, str]]:
    """Split the text into random blocks, then into pages, and return (record offset, page) pairs."""
    terminated = text + splitter.boundary.encode()
    ends = list(
        accumulate(len(line) + 1 for line in text.split(splitter.boundary.encode()))
    )
    starts = [0, *(end for end in ends[:-1] if rng.random() < 0.5), len(terminated)]
    splits = splitter.cuts(
        splitter.outline(terminated[start:end], start)
        for start, end in pairwise(starts)
    )
    pages, page_start, prefix, record_offset = [], 0, b"", 0
    for start, split in zip(starts, splits):
        if split:
            pages.append(
                (
                    record_offset,
                    prefix
                    + terminated[page_start : start + split.at - 1]
                    + split.closing,
                )
            )
            page_start, prefix, record_offset = (
                start + split.at,
                split.opening,
                split.records_before,
            )
    pages.append((record_offset, prefix + text[page_start:] + splitter.ending))
    return [(record_offset, page.decode()) for record_offset, page in pages]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=60).map("".join), st.integers()
)
def test_csv_pages_preserve_records_and_record_numbers(text, seed):
    expected = parse_csv(text + "\n")
    pages = split_into_pages(text.encode(), CsvRecordSplitter(","), random.Random(seed))
    numbered_records = [
        record
        for offset, page in pages
        for record in enumerate(parse_csv(page)[1:], offset)
    ]
    assert numbered_records == list(enumerate(expected[1:]))
    assert all(parse_csv(page)[:1] == expected[:1] for _, page in pages)


JSON_STRINGS = st.text('a,"\\[]{}: é', max_size=5)
JSON_VALUES = st.recursive(
    st.none() | st.integers(0, 9) | JSON_STRINGS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_STRINGS, inner, max_size=3),
    max_leaves=5,
)
EXTRA_JSON_FIELDS = st.dictionaries(JSON_STRINGS, JSON_VALUES, max_size=2)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(JSON_VALUES, max_size=8),
    EXTRA_JSON_FIELDS,
    EXTRA_JSON_FIELDS,
    st.sampled_from([None, 1]),
    st.integers(),
)
def test_json_pages_are_valid_documents_and_preserve_array_elements(
    elements, leading_fields, trailing_fields, indent, seed
):
    document = (
        leading_fields
        | {
            "list": trailing_fields | {"apps": elements} | leading_fields,
            "x,list": {"apps": [1, 2]},
        }
        | trailing_fields
    )
    pages = split_into_pages(
        json.dumps(document, indent=indent, ensure_ascii=False).encode(),
        JsonEntrySplitter(3),
        random.Random(seed),
    )
    assert [
        element
        for _, page in pages
        for element in json.loads(page).get("list", {}).get("apps", [])
    ] == elements


@pytest.fixture(scope="module")
def awkward_file(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write an edge-case CSV file and return its path and expected records.

    The file has a byte order mark, a two-line header, unbalanced quotes, a cell spanning several
    input splits, and no trailing newline.
    """
    body = "".join(random.Random(3).choices(CSV_FRAGMENTS, k=20_000))
    long_cell = '"' + 'one "" line,\n' * 2000 + '"'
    text = f'\n"A\n",b, C \r\n{long_cell},5" disk\n{body}x"x\nlast,"",record'
    file = tmp_path_factory.mktemp("awkward") / "awkward file.csv"
    file.write_bytes(text.encode("utf-8-sig"))
    padded = (
        [cell or None for cell in record] + [None] * 3 for record in parse_csv(text)[1:]
    )
    return str(file), [(number, *record[:3]) for number, record in enumerate(padded, 1)]


@pytest.mark.parametrize("split_bytes, block_bytes", [(7001, 1), (2**20, 1500)])
def test_read_records_matches_python_csv_across_split_sizes(
    spark, awkward_file, configure, split_bytes, block_bytes
):
    path, expected = awkward_file
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    records_df = read_records(spark, path, CSV_SCHEMA, block_bytes=block_bytes).drop(
        "file"
    )
    assert sorted(map(tuple, records_df.collect())) == expected


def test_single_file_is_read_and_parsed_in_parallel(
    spark, awkward_file, configure, like_a_cluster
):
    path, expected = awkward_file
    configure({"spark.sql.files.maxPartitionBytes": 7001})
    assert (
        paging.build_line_format(CsvRecordSplitter(","))
        .read(spark, [path], paging.LINE_SCHEMA)
        .rdd.getNumPartitions()
        >= 8
    )
    records = (
        read_records(spark, path, CSV_SCHEMA, block_bytes=500)
        .withColumn("file", F.spark_partition_id())
        .collect()
    )
    assert (
        sorted(record[1:] for record in records) == expected
        and len({record[0] for record in records}) >= 8
    )


def test_streaming_pages_yield_same_records(spark, awkward_file):
    (path, expected), splitter = awkward_file, CsvRecordSplitter(",")
    pages_df = paging.build_streaming_pages(
        paging.build_line_format(splitter).read(spark, [path], paging.LINE_SCHEMA),
        splitter,
        300,
    )
    records_df = parse_files(
        pages_df, "b string", ["records_before"], missing=[""]
    ).selectExpr("records_before + pos", "b")
    assert sorted(map(tuple, records_df.collect())) == [
        (number, b) for number, _, b, _ in expected
    ]


def test_split_poll_file_is_ingested_exactly_once_in_byte_limited_batches(
    spark, table, tmp_path, configure
):
    landing_dir = tmp_path / "arrivals"
    target = tmp_path / "target"
    landing_dir.mkdir()
    for part in range(2):
        lines = (
            f'{number},"line\n{number}",Moon,1\n' for number in range(part, 4000, 2)
        )
        content = "id,title,game_name,viewer_count\n" + "".join(lines)
        (landing_dir / f"streams12052022040000-{part}.csv").write_text(content)
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    for _ in range(2):
        query = append.ingest_polls(
            spark, str(landing_dir), str(target), form="csv", bytes_per_batch=10_000
        )
        query.awaitTermination()
        assert query.lastProgress.batchId == 1
        delete_last_commit(target)
    ingested_df = append.read_ingested_polls(spark, str(target)).select("id", "title")
    assert sorted(map(tuple, ingested_df.collect())) == [
        (number, f"line\n{number}") for number in range(4000)
    ]

    games_df = table("app_id bigint, title string", (1, "Moon"))
    totals_dir = str(tmp_path / "totals")
    audience.update_audience(
        spark, str(landing_dir), totals_dir, games_df, state_partitions=1, form="csv"
    ).awaitTermination()
    assert audience.read_audience(spark, totals_dir).first().viewer_count == 4000


def test_duplicate_keys_across_pages_keep_last_record(spark, tmp_path, configure):
    entries = (
        f'"{number % 900}":{{"n":{number},"x":"}},\\""}}' for number in range(1000)
    )
    (tmp_path / "index.json").write_text("{" + ",".join(entries) + "}")
    configure({"spark.sql.files.maxPartitionBytes": 5000})
    actual_df = read_json_object_entries(
        spark, str(tmp_path), "n int", block_bytes=700
    ).select("key", "n")
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (str(number % 900), number) for number in range(100, 1000)
    )


def test_truncated_json_raises_instead_of_returning_partial_results(spark, tmp_path):
    (tmp_path / "list.json").write_text(
        json.dumps({"apps": [{"n": number} for number in range(100)]})[:-2]
    )
    with pytest.raises(PySparkException, match="list.json is not one complete"):
        read_json_array_elements(
            spark, str(tmp_path), ["apps"], "n int", block_bytes=100
        ).collect()


def test_fetch_plan_numbers_entries_per_catalog_and_reports_fetch_status(
    spark, tmp_path, configure
):
    folder = tmp_path / "catalogs"
    target = str(tmp_path / "target")
    folder.mkdir()
    apps = [
        {"appid": 9, "name": 'a "b",\n]}'},
        {"name": "No id"},
        *({"appid": n % 500} for n in range(1000, 1, -1)),
    ]
    (folder / "app_list_20221205T040000.json").write_text(
        json.dumps({"applist": {"apps": apps}})
    )
    usage_index_json = json.dumps(
        {str(number): {"appid": number} for number in (10, 9)}
    )
    (folder / "usage_index_20221206T040000.000000.json.gz").write_bytes(
        gzip.compress(usage_index_json.encode())
    )
    (folder / "app_list_notes.txt").write_text("}")
    response_rows = [
        ("store_details", "9", 1, '{"9": {"success": true, "data": {}}}', EARLY),
        ("store_details", "9", 2, "{}", EARLY),
        ("usage_details", "9", None, "{", EARLY),
        ("usage_details", "09", None, '{"name": "x"}', LATE),
        ("usage_details", "10", None, "{}", LATE),
        ("usage_details", None, None, '{"name": "x"}', EARLY),
    ]
    columns = ("response_id", "source", "request_key", "page", "payload", "snapshot_ts")
    responses = [
        dict(zip(columns, (response_id, *row)))
        for response_id, row in enumerate(response_rows)
    ]
    configure({"spark.sql.files.maxPartitionBytes": 5000})
    plan = to_row_dicts(
        plan_fetches(
            spark,
            str(folder),
            odd_market.write(tmp_path, {"api_responses": responses}),
            target,
        )
    )

    def get_expected_statuses(app: dict) -> tuple[str, str]:
        return ("ok", "skipped") if app.get("appid") == 9 else ("pending", "pending")

    assert sorted(tuple(row.values()) for row in plan) == [
        *(
            (
                "app_list",
                EARLY,
                number + 1,
                number // 100,
                app.get("appid"),
                app.get("name"),
                *get_expected_statuses(app),
            )
            for number, app in enumerate(apps)
        ),
        ("usage_index", LATE, 1, 0, 9, None, "pending", "pending"),
        ("usage_index", LATE, 2, 0, 10, None, "pending", "failed"),
    ]
    assert len(Zone(spark, target).parts(FETCH_PLAN)) == 2
