"""Test batch job outputs, idempotency and recovery from failures."""

import csv
import io
import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ludolake import cli
from ludolake.jobs import (
    admission,
    chain,
    raw_zone,
    report,
    retention,
    scraping,
    uploads,
)
from ludolake.jobs.cleaned_zone import LakeLoader, refresh_games, refresh_lake
from ludolake.operators.integrity import IntegrityError
from ludolake.plans import game_sources, studios, tables
from ludolake.plans.corrections import load_corrections
from ludolake.plans.derived import RAW_INPUT_BY_TABLE
from ludolake.plans.games import MERGED_SOURCES, game_master, with_foreign_keys
from ludolake.queries import get_all_queries
from ludolake.sources import zone as zones
from ludolake.sources.formats import CSV
from ludolake.sources.inputs import SCHEMAS, InputFolder
from ludolake.sources.lake import Lake
from ludolake.sources.snapshots import Snapshots
from ludolake.sources.zone import Zone
from tests import odd_market
from tests.expected import Stated, to_row_dicts, assert_same_rows
from tests.odd_market import EARLY, LATE
from tests.test_scale import get_shuffled_columns

QUERIES = get_all_queries()
FAILED_IDS, OUTCOMES = (
    raw_zone.get_report_snapshots(raw_zone.USAGE_RECORDS, subject)
    for subject in ("failed", "outcomes")
)


@pytest.fixture(scope="module")
def stated(odd_folder) -> Stated:
    return Stated(odd_folder)


@pytest.fixture(scope="module")
def lake_folder(spark, odd_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("lake"))
    refresh_lake(spark, odd_folder, folder)
    return folder


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def values(df) -> list:
    return sorted(row[0] for row in df.collect())


def test_usage_job_reports_failures_and_is_idempotent(
    spark, odd_folder, stated, target
):
    raw_zone.publish_usage(spark, odd_folder, target)
    published_df = raw_zone.publish_usage(spark, odd_folder, target)
    assert_same_rows(published_df, stated.rows("usage_raw_zone"))
    zone = Zone(spark, target)
    latest_df = published_df.filter("is_latest").drop("is_latest")
    assert_same_rows(
        Snapshots("usage_details", (CSV,)).read_latest(zone, latest_df.schema),
        latest_df,
    )
    assert values(FAILED_IDS.read_runs(zone, "app_id string")) == ["3", "4"]
    assert values(OUTCOMES.read_runs(zone, "failed bigint")) == [0, 0, 2]


def test_late_arriving_run_does_not_overwrite_latest_snapshot(
    spark, odd_folder, tmp_path, target
):
    old_run = [
        response
        for response in odd_market.RESPONSES
        if response["snapshot_ts"] == EARLY
    ]
    before_df = raw_zone.publish_details(spark, odd_folder, target)
    after_df = raw_zone.publish_details(
        spark, odd_market.write(tmp_path, {"api_responses": old_run}), target
    )
    assert_same_rows(after_df, before_df)
    latest_df = raw_zone.STORE_RECORDS.read_latest(
        Zone(spark, target), "snapshot_ts timestamp"
    )
    assert to_row_dicts(latest_df.distinct()) == [{"snapshot_ts": LATE}]


def test_incremental_publish_skips_earlier_runs(spark, odd_folder, target):
    assert values(
        raw_zone.publish_usage(
            spark, odd_folder, target, since=LATE.isoformat()
        ).select("appid")
    ) == [1]


def test_incremental_publish_preserves_earlier_run_reports(spark, tmp_path, target):
    def publish(*response_rows: tuple, since: str | None = None) -> tuple[list, list]:
        responses = [
            {
                "source": "usage_details",
                "request_key": key,
                "payload": payload,
                "snapshot_ts": snapshot_ts,
            }
            for key, payload, snapshot_ts in response_rows
        ]
        folder = odd_market.write(
            tmp_path, {"api_responses": odd_market.numbered("response_id", *responses)}
        )
        raw_zone.publish_usage(spark, folder, target, since)
        zone = Zone(spark, target)
        return values(FAILED_IDS.read_runs(zone, "app_id string")), values(
            OUTCOMES.read_runs(zone, "failed bigint")
        )

    failures = ("1", "{}", EARLY), ("2", "{}", LATE)
    assert (
        publish(*failures)
        == publish(*failures, since=LATE.isoformat())
        == (["1", "2"], [1, 1])
    )
    assert publish(
        *failures, ("2", '{"name": "Retried"}', LATE), since=LATE.isoformat()
    ) == (["1"], [0, 1])


def test_usage_index_and_merged_studio_list_are_written_sorted(spark, data_dir, target):
    def read_stored_column(name: str, column: str) -> list[str]:
        files = sorted(
            Path(Zone(spark, target).location(name).removeprefix("file:")).glob(
                "part-*"
            )
        )
        return [
            row[column]
            for file in files
            for row in csv.DictReader(io.StringIO(file.read_text()))
            if row[column]
        ]

    raw_zone.publish_app_lists(spark, str(data_dir / "sf0.01"), target)
    scraping.publish_studio_list(spark, str(data_dir / "sf0.01"), target)
    ids = read_stored_column("usage_index", "app_id")
    names = read_stored_column(scraping.MERGED_STUDIO_LIST, "developer_name")
    assert ids and ids == sorted(ids, key=int)
    assert names and names == sorted(names)


def test_stream_job_excludes_rankings_from_master_and_is_idempotent(
    spark, odd_folder, stated, target
):
    raw_zone.publish_streams(spark, odd_folder, target)
    assert_same_rows(
        raw_zone.publish_streams(spark, odd_folder, target),
        stated.rows("stream_raw_zone"),
    )
    assert values(
        Snapshots("top_games", (CSV,)).read_runs(Zone(spark, target), "game_rank int")
    ) == [1, 2, 3, 4]


def test_media_job_writes_genre_files(spark, odd_folder, target):
    raw_zone.publish_media(spark, odd_folder, target)
    assert values(Zone(spark, target).read("movie_genres", "name string", CSV)) == [
        "Action"
    ]
    assert values(Zone(spark, target).read("series_genres", "name string", CSV)) == []


def test_studio_job_reports_malformed_rows(spark, odd_folder, target):
    scraping.publish_studio_list(spark, odd_folder, target)
    zone = Zone(spark, target)
    assert sorted(
        zone.read("studio_list/rejected", "row_no int, reason string", CSV).collect()
    ) == [(2, "wrong number of cells"), (3, "spanning cell"), (4, "nested table")]
    assert values(zone.read("studio_list/indie", "developer_name string", CSV)) == [
        "Oak",
        "Oak",
    ]


def test_rebuild_includes_late_arriving_poll_file(spark, tmp_path, target):
    (tmp_path / "streams12062022040000.csv").write_text("id,title\n1,a\n")
    assert values(raw_zone.rebuild_stream_master(spark, str(tmp_path), target)) == [1]
    (tmp_path / "streams12052022040000.csv").write_text("title,id\nb,2\n")
    assert values(raw_zone.rebuild_stream_master(spark, str(tmp_path), target)) == [
        1,
        2,
    ]


def test_uploads_only_normalize_null_markers_and_keep_earlier_snapshots(
    spark, tmp_path, target
):
    (tmp_path / "store_scrape.tsv").write_text(
        'seq\ttitle\trevenue\n1\t" a\t""b""\n"\tNaN\n2\tNA\t1.5\n'
    )
    (tmp_path / "studio_rows.csv").write_text("seq,developer_name\n1,Oak\n")
    (tmp_path / "player_counts.csv").write_text(
        'seq,title\n1,"Луна,""1,234"",7"\n', encoding="utf-16"
    )
    first_df, second_df = (
        uploads.upload_flat_files(spark, str(tmp_path), target, run_ts)
        for run_ts in (EARLY, LATE)
    )
    assert_same_rows(first_df, second_df)
    column_stats = {
        (row.table_name, row.column_name): tuple(row)[2:] for row in second_df.collect()
    }
    assert column_stats["store_scrape", "title"] == (2, 1, 1, 7) and column_stats[
        "store_scrape", "revenue"
    ] == (2, 1, 1, None)
    zone = Zone(spark, target)
    assert values(
        Snapshots("player_counts", (CSV,)).read_latest(zone, "title string")
    ) == ['Луна,"1,234",7']
    assert values(
        Snapshots("studio_rows", (CSV,)).read_runs(zone, "developer_name string")
    ) == ["Oak", "Oak"]


def test_out_of_order_upload_does_not_overwrite_latest_snapshots(
    spark, odd_folder, tmp_path, target
):
    older_files = [
        file for file in odd_market.GAME_FILES if file["exported_at"] == EARLY
    ]
    first_counts = dict(uploads.upload_deliveries(spark, odd_folder, target).collect())
    second_counts = dict(
        uploads.upload_deliveries(
            spark, odd_market.write(tmp_path, {"game_files": older_files}), target
        ).collect()
    )
    assert second_counts == first_counts
    assert first_counts == {
        "usage_stats": 53,
        "store_details": 4,
        "store_scrape": 2,
        "studio_rows": 1,
        "player_counts": 0,
    }
    assert (
        Snapshots("usage_stats", (CSV,))
        .read_runs(Zone(spark, target), "name string")
        .count()
        == 55
    )


def test_cleaning_reads_uploaded_flat_files(spark, odd_folder, tmp_path, target):
    (tmp_path / "store_scrape.tsv").write_text(
        "seq\tlink\ttitle\n2\t/app/77/\tLater\n1\t/app/77/\tUploaded\n"
    )
    (tmp_path / "studio_rows.csv").write_text("seq,developer_name\n1,Oak\n")
    (tmp_path / "player_counts.csv").write_text("seq,title\n", encoding="utf-16")
    uploads.upload_flat_files(spark, str(tmp_path), f"{target}/raw")
    chain.clean_uploads(spark, odd_folder, f"{target}/raw", target)
    games = dict(
        Lake(spark, target).read(tables.GAMES).select("app_id", "title").collect()
    )
    assert (games[77], games[1], games.get(20)) == ("Uploaded", "Moon", None)


def test_cleaning_reads_latest_validated_inputs(spark, odd_folder, tmp_path, target):
    valid_folder = odd_market.write(
        tmp_path, {"usage_stats": [{"seq": 1, "appid": 5, "name": "Admitted"}]}
    )
    admission.admit_inputs(spark, valid_folder, f"{target}/gate")
    chain.clean_admitted(spark, odd_folder, f"{target}/gate", target)
    assert values(Lake(spark, target).read(tables.GAMES).select("title")) == [
        "Admitted"
    ]


def test_null_id_blocks_publishing_both_stream_tables(spark, tmp_path, target):
    null_id_polls = [
        {"file_id": 1, "file_name": "streams12052022040000", "content": "id,title\n,a"}
    ]
    with pytest.raises(IntegrityError, match="not_null on id"):
        chain.polls_to_streamed_games(
            spark, odd_market.write(tmp_path, {"poll_files": null_id_polls}), target
        )
    assert not any(
        map(Lake(spark, f"{target}/lake").has, (tables.STREAMS, tables.STREAMED_GAMES))
    )


def test_only_inputs_without_violations_are_admitted(spark, odd_folder, target):
    report_df = admission.admit_inputs(spark, odd_folder, target)
    zone = Zone(spark, target)
    assert [name for name in SCHEMAS if zone.has(f"admitted/{name}")] == [
        "store_scrape",
        "series_rows",
    ]
    violations_df = zone.read(
        "violations/usage_stats", "column_name string, rule string"
    )
    assert_same_rows(
        violations_df.groupBy(violations_df.columns).agg(
            F.count("*").alias("violating_rows")
        ),
        report_df.filter("table_name = 'usage_stats' AND NOT passed").select(
            *violations_df.columns, "violating_rows"
        ),
    )


def test_joined_corrections_match_inlined_corrections(spark, odd_folder):
    inputs = InputFolder(spark, odd_folder)
    inlined, joined = (
        load_corrections(inputs.read("fix_rules"), max_inlined)
        for max_inlined in (100, 1)
    )
    for clean, input_name in (
        (studios.clean_studios, "studio_rows"),
        (game_sources.clean_game_details, "store_details"),
    ):
        assert_same_rows(
            clean(inputs.read(input_name), joined).rows,
            clean(inputs.read(input_name), inlined).rows,
        )


def test_lake_contains_all_tables_and_reports(spark, lake_folder, stated):
    lake = Lake(spark, lake_folder)
    for table in tables.CLEANED_ZONE:
        expected = stated.rows(table.name)
        assert_same_rows(lake.read(table).select(expected.column_names), expected)
    reasons_df = lake.zone.read("reports/clean_game_usage/rejected", "reason string")
    assert values(reasons_df) == ["no app id", "no title", "no title"]
    assert values(
        lake.zone.read("reports/clean_streams/identical", "copies bigint")
    ) == [3]
    assert "user_name" in values(
        lake.zone.read("reports/clean_streams/missing", "column_name string")
    )


def test_failure_in_last_load_step_publishes_nothing_and_rerun_is_idempotent(
    spark, odd_folder, lake_folder
):
    def build_bridge_with_orphan_keys(*args):
        return original_studio_bridge(*args).withColumn("app_id", -F.col("app_id"))

    lake = Lake(spark, lake_folder)
    original_studio_bridge = studios.studio_bridge
    initial_state = {
        table: (lake.zone.location(table.name), lake.read(table))
        for table in tables.CLEANED_ZONE
    }
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        IntegrityError, match="foreign_key on app_id"
    ):
        patch.setattr(studios, "studio_bridge", build_bridge_with_orphan_keys)
        refresh_games(spark, odd_folder, lake_folder)
    assert all(
        lake.zone.location(table.name) == location
        for table, (location, _) in initial_state.items()
    )
    refresh_games(spark, odd_folder, lake_folder)
    LakeLoader.between(spark, odd_folder, lake_folder).complete_studios()
    for table, (_, expected_df) in initial_state.items():
        assert_same_rows(lake.read(table), expected_df)
    superseded_df = retention.list_superseded(spark, lake_folder).filter(
        "table_name = 'game_master'"
    )
    assert values(superseded_df.select("path")) == [initial_state[tables.GAMES][0]]


@pytest.mark.parametrize("stopped_at", ["game_master", "_commits"])
def test_interrupted_publish_leaves_all_tables_unchanged(
    spark, empty_folder, lake_folder, monkeypatch, stopped_at
):
    def create_marker_or_interrupt(session, location: str, *content: str) -> None:
        if stopped_at in location.removeprefix(lake_folder):
            raise InterruptedError(location)
        create_marker(session, location, *content)

    zone = Zone(spark, lake_folder)
    create_marker = zones.create_marker
    initial_locations = [zone.location(table.name) for table in tables.CLEANED_ZONE]
    monkeypatch.setattr(zones, "create_marker", create_marker_or_interrupt)
    with pytest.raises(InterruptedError):
        refresh_games(spark, empty_folder, lake_folder)
    assert [
        zone.location(table.name) for table in tables.CLEANED_ZONE
    ] == initial_locations


def test_stored_sources_use_bucketed_join(spark, lake_folder, stated, like_a_cluster):
    master_df = game_master(*Lake(spark, lake_folder).read_all(*MERGED_SOURCES))
    shuffled_columns = get_shuffled_columns(master_df)
    assert len(shuffled_columns) == 2 and "detailed_description" not in set().union(
        *shuffled_columns
    )
    assert_same_rows(master_df, stated.rows("game_master"))
    assert not [
        table for table in spark.catalog.listTables("default") if not table.isTemporary
    ]


def test_bucketed_reads_are_independent_of_shuffle_partitions(
    spark, lake_folder, stated, like_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(
        game_master(*Lake(spark, lake_folder).read_all(*MERGED_SOURCES)),
        stated.rows("game_master"),
    )


def test_each_raw_input_is_scanned_twice_and_reconciliation_detects_dropped_row(
    spark, odd_folder, stated, target, monkeypatch
):
    def read_with_row_counter(name: str):
        counter = counters[name] = spark.sparkContext.accumulator(0)
        count_row_udf = F.udf(
            lambda _: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return InputFolder(spark, odd_folder).read(name).filter(count_row_udf("seq"))

    def clean_and_drop_game(*inputs):
        cleaned = clean_game_usage(*inputs)
        return cleaned._replace(rows=cleaned.rows.filter("app_id != 1"))

    counters = {}
    clean_game_usage = game_sources.clean_game_usage
    monkeypatch.setattr(game_sources, "clean_game_usage", clean_and_drop_game)
    inputs = {
        RAW_INPUT_BY_TABLE[table]: read_with_row_counter(RAW_INPUT_BY_TABLE[table])
        for table in tables.GAME_SOURCES
    }
    row_counts = (
        LakeLoader.between(spark, odd_folder, target, **inputs)
        .load_games()
        .dropna()
        .collect()
    )
    assert {
        counter.value / stated.rows(name).num_rows for name, counter in counters.items()
    } == {2}
    assert Counter(
        {
            name: read_count - sum(outcome_counts)
            for name, read_count, *outcome_counts in row_counts
        }
    ) == Counter(clean_game_usage=1)


def test_game_foreign_keys_reference_chosen_media_rows(spark, lake_folder):
    games_df, bridge_df, media_df = Lake(spark, lake_folder).read_all(
        tables.GAMES, tables.STUDIO_BRIDGE, tables.MEDIA_AFFINITY
    )
    foreign_keys_df = (
        with_foreign_keys(games_df, bridge_df, media_df)
        .select("app_id", "media_affinity_id")
        .dropna()
    )
    assert not foreign_keys_df.isEmpty()
    assert_same_rows(
        foreign_keys_df, media_df.filter("is_chosen").select(foreign_keys_df.columns)
    )


def test_standardized_rows_are_written_per_study(spark, lake_folder, target):
    scaling_df = QUERIES["pca_feature_scaling"](spark, lake_folder, target)
    viewer_stats = scaling_df.filter(
        "study = 'genre' AND feature = 'viewer_count'"
    ).first()
    standardized_df = Zone(spark, target).read(
        "genre", "genre1 string, viewer_count double"
    )
    summary = standardized_df.agg(
        F.count("genre1"), F.avg("viewer_count"), F.stddev_pop("viewer_count")
    ).first()
    assert tuple(summary) == pytest.approx((viewer_stats.row_count, 0, 1))


def test_cli_runs_jobs_and_queries(spark, odd_folder, stated, tmp_path, target, capsys):
    cli.main(["publish-app-lists", odd_folder, target])
    assert "usage_index" in capsys.readouterr().out and Zone(spark, target).has(
        "app_list"
    )
    cli.main(
        ["query", "release_months", odd_folder, "--output", str(tmp_path / "months")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "months")), stated.rows("release_months")
    )
