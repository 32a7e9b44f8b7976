"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

import json
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.jobs import catch_up, chain
from ludolake.jobs.cleaned_zone import LakeLoader
from ludolake.jobs.raw_zone import publish_app_lists, rebuild_stream_master
from ludolake.plans import landed, tables
from ludolake.plans.derived import read_tables
from ludolake.runtime import checkpointed
from ludolake.sources.inputs import SCHEMAS, InputFolder
from ludolake.sources.zone import Zone
from ludolake.streaming import append, audience
from tests import brute_files
from tests.expected import Stated, to_row_dicts, assert_same_rows
from tests.odd_market import EARLY, LATE, POLL_FILES, STREAMS


def delete_last_commit(target: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = target / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f"*{last_batch_id}.crc*"),
    ]:
        file.unlink()


def run_with_interruptions(df: DataFrame, base_dir: Path, start_query: Callable) -> str:
    """Process two micro-batches, simulate a crash, restart with and then without new input, and return the target."""

    def write_batch(batch_index: int) -> None:
        batch_df = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == batch_index)
        batch_df.coalesce(1).write.mode("append").parquet(source)

    source = str(base_dir / "arrivals")
    target = str(base_dir / "target")
    write_batch(0)
    write_batch(1)
    start_query(source, target).awaitTermination()
    delete_last_commit(Path(target))
    write_batch(2)
    start_query(source, target).awaitTermination()
    start_query(source, target).awaitTermination()
    return target


def test_polls_are_ingested_exactly_once(spark, odd_folder, tmp_path):
    polls_df = InputFolder(spark, odd_folder).read("stream_polls")
    target = run_with_interruptions(
        polls_df, tmp_path, lambda *paths: append.ingest_polls(spark, *paths, 1)
    )
    assert_same_rows(append.read_ingested_polls(spark, target), polls_df)


def test_incremental_csv_poll_ingestion_matches_rebuilt_master(spark, tmp_path):
    source = tmp_path / "arrivals"
    target = str(tmp_path / "target")
    source.mkdir()
    for files in (POLL_FILES[::2], POLL_FILES[1::2], []):
        for file in files:
            (source / f"{file['file_name']}-{file['file_id']}").write_bytes(
                (file["content"] or "").encode()
            )
        incremental_df = catch_up.catch_up_polls(spark, str(source), target, form="csv")
        if files:
            delete_last_commit(Path(target))
    assert incremental_df.count() == 6
    assert_same_rows(
        incremental_df, rebuild_stream_master(spark, str(source), str(tmp_path / "raw"))
    )


def test_cleaned_incremental_master_matches_batch_result(spark, odd_folder, tmp_path):
    files_df = InputFolder(spark, odd_folder).read("poll_files")
    target = run_with_interruptions(
        files_df,
        tmp_path,
        lambda *paths: append.ingest_polls(spark, *paths, 1, "landed"),
    )
    assert_same_rows(
        append.read_ingested_polls(spark, target),
        brute_files.parse_poll_records(POLL_FILES),
    )
    incremental_df = chain.clean_stream_master(
        spark, odd_folder, target, str(tmp_path / "lake")
    )
    batch_df = chain.polls_to_streamed_games(spark, odd_folder, str(tmp_path / "chain"))
    assert incremental_df.count() == 4
    assert_same_rows(
        incremental_df.drop("streamed_games_id"), batch_df.drop("streamed_games_id")
    )


def test_ingested_usage_matches_published_records(spark, data_dir, tmp_path):
    oracle = Stated(data_dir / "sf0.01")
    responses = InputFolder(spark, data_dir / "sf0.01").read("api_responses")
    target = run_with_interruptions(
        responses, tmp_path, lambda *paths: append.ingest_usage(spark, *paths, 1)
    )
    ingested = to_row_dicts(append.read_ingested_usage(spark, target))
    classified = [
        row
        for row in to_row_dicts(oracle.rows("judged_responses"))
        if row["source"] == "usage_details"
    ]
    expected_ids = [
        row["response_id"] for row in classified if row["outcome"] != "skipped"
    ]
    assert sorted(row["response_id"] for row in ingested) == sorted(expected_ids)
    published = oracle.rows("usage_raw_zone").drop_columns("is_latest")
    ingested_by_id = {
        row["response_id"]: {name: row[name] for name in published.column_names}
        for row in ingested
    }
    assert_same_rows(
        [ingested_by_id[key] for key in published["response_id"].to_pylist()], published
    )


def test_tag_votes_are_sorted_by_name(table):
    expected = {
        '{"é": "7", "b": 1, "B": "x", "b": 2}': [("B", None), ("b", 2), ("é", 7)],
        "{}": [],
        "[]": [],
        "[1]": None,
        '""': None,
        "null": None,
    }
    responses = [
        (1, "usage_details", "1", None, f'{{"tags": {tags}}}', LATE)
        for tags in expected
    ]
    tagged_df = landed.usage_with_tags(table(SCHEMAS["api_responses"], *responses))
    assert [row.tags for row in tagged_df.collect()] == list(expected.values())


def test_cleaned_ingested_details_match_cleaned_flat_records(spark, data_dir, tmp_path):
    def to_response(record: dict) -> tuple:
        payload = json.dumps({"1": {"success": True, "data": record}})
        return record["seq"], "store_details", "1", None, payload, LATE

    input_dir = str(data_dir / "sf0.01")
    oracle = Stated(input_dir)
    responses = spark.createDataFrame(
        map(to_response, to_row_dicts(oracle.rows("store_details"))),
        SCHEMAS["api_responses"],
    )
    names = landed.indexed_names(landed.usage_index(responses))
    target = run_with_interruptions(
        responses, tmp_path, lambda *paths: append.ingest_details(spark, *paths, names)
    )
    cleaned_df = chain.clean_ingested_details(
        spark, input_dir, target, str(tmp_path / "lake")
    )
    assert_same_rows(cleaned_df, oracle.rows("clean_game_details"))


def test_details_are_ingested_exactly_once_and_failures_become_named_stubs(
    spark, odd_folder, tmp_path
):
    responses = InputFolder(spark, odd_folder).read("api_responses")
    names = checkpointed(landed.indexed_names(landed.usage_index(responses)))
    target = run_with_interruptions(
        responses,
        tmp_path,
        lambda *paths: append.ingest_details(spark, *paths, names, 1),
    )
    ingested_df = append.read_ingested_details(spark, target).orderBy("response_id")
    rows = to_row_dicts(
        ingested_df.select("snapshot_ts", "is_stub", "steam_appid", "name")
    )
    assert [tuple(row.values()) for row in rows] == [
        (LATE, False, 1, "Moon"),
        (EARLY, False, 1, None),
        (LATE, True, 2, "Star"),
        (LATE, True, 2, "Star"),
        (EARLY, True, 2, None),
        (LATE, True, 4, None),
        (LATE, False, None, None),
        (LATE, True, None, None),
        (LATE, True, 6, None),
        (LATE, True, None, None),
    ]


@pytest.mark.parametrize("batches_per_full_copy, full_copies", [(24, 0), (2, 1)])
def test_incremental_audience_totals_match_full_rebuild(
    spark, odd_folder, tmp_path, batches_per_full_copy, full_copies
):
    [games_df] = map(checkpointed, read_tables(spark, odd_folder, tables.GAMES))
    target = run_with_interruptions(
        InputFolder(spark, odd_folder).read("stream_polls"),
        tmp_path,
        lambda *paths: audience.update_audience(
            spark, *paths, games_df, 1, batches_per_full_copy
        ),
    )
    oracle = Stated(odd_folder)
    oracle.rows("streamed_games")
    expected = oracle.database.sql("""
        SELECT app_id, title, user_name, language, sum(viewer_count)::BIGINT AS viewer_count,
               count(*) AS observations, max(snapshot_ts) AS last_seen
        FROM streamed_games WHERE viewer_count IS NOT NULL GROUP BY ALL""")
    assert_same_rows(audience.read_audience(spark, target), expected.to_arrow_table())
    assert (
        sum(label.endswith("full") for label in Zone(spark, target).parts("totals"))
        == full_copies
    )


def test_catch_up_jobs_read_side_inputs_from_zones(
    spark, odd_folder, empty_folder, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    lake_dir = str(tmp_path / "lake")
    publish_app_lists(spark, odd_folder, raw_dir)
    details_df = catch_up.catch_up_details(
        spark, f"{odd_folder}/api_*", str(tmp_path / "details"), raw_dir
    )
    assert details_df.filter("is_stub AND name = 'Star'").count() == 2
    assert catch_up.catch_up_polls(
        spark, f"{odd_folder}/stream_*", str(tmp_path / "polls")
    ).count() == len(STREAMS)
    LakeLoader.between(spark, empty_folder, lake_dir).load_game_master()
    assert catch_up.catch_up_audience(
        spark, f"{odd_folder}/stream_*", str(tmp_path / "audience"), lake_dir
    ).isEmpty()
