"""Tests for file and database round trips, and for read isolation while datasets are replaced."""

import gzip
import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pandas
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ludolake import runtime
from ludolake.jobs.export import get_configured_database, export_tables
from ludolake.operators.integrity import IntegrityError, key
from ludolake.plans.derived import read_tables
from ludolake.plans.tables import GAMES
from ludolake.sources import zone as zones
from ludolake.sources.batches import BatchTable
from ludolake.sources.filesystem import concatenate_files
from ludolake.sources.formats import CSV, JSON_LINES, PARQUET, TSV, DelimitedFormat
from ludolake.sources.inputs import InputFolder
from ludolake.sources.lake import Lake, Table
from ludolake.sources.polls import read_polls
from ludolake.sources.snapshots import Snapshots
from ludolake.sources.zone import Zone
from tests.expected import Stated, assert_same_rows
from tests.odd_market import EARLY, LATE

# Synthetic values that CSV readers often mishandle.
EDGE_CASE_STRINGS = [
    "a\r\nb",
    "\r",
    "\n",
    " padded ",
    '"',
    '""',
    'a\\"b',
    "ends in \\",
    "#comment",
    "\t",
    ",",
    "NA",
    "null",
    "\0",
    "\N{BYTE ORDER MARK}x",
    "😀 星 я",
    "x" * 200_000,
    None,
]

PARENT_TABLE = Table("parents", "id bigint, name string", (*key("id"), *key("name")))
CHILD_TABLE = Table(
    "children",
    "id bigint, note string, price decimal(20,2), day date, parts array<bigint>",
    (),
    (("id", PARENT_TABLE),),
)


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, str(tmp_path))


def ids(df) -> list:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    "file_format", [CSV, TSV, DelimitedFormat(encoding="UTF-16"), JSON_LINES, PARQUET]
)
def test_round_trip_preserves_values(table, zone, file_format):
    timestamp = datetime(2022, 12, 5, 1, 2, 3, 456789, tzinfo=UTC)
    df = table(
        "text string, texts array<string>, number double, instant timestamp",
        *((text, [text, ""], 0.1 + 0.2, timestamp) for text in EDGE_CASE_STRINGS),
        (None, None, None, None),
        ("no texts", [], 1e-320, None),
    )
    assert_same_rows(zone.replace("rows", df.repartition(3), file_format), df)


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",Title, Players Estimate \r\n0,Moon,NA\r\n1,Star,7\r\n"
    )
    (tmp_path / "b.csv").write_text(
        "players_estimate,price.final,title\n3,99,Sun\n", encoding="utf-8-sig"
    )
    (tmp_path / "c.csv").write_text("")
    df = CSV.read(
        spark,
        sorted(map(str, tmp_path.iterdir())),
        "title string, players_estimate int, price_final int",
    )
    assert sorted(map(tuple, df.collect())) == [
        ("Moon", None, None),
        ("Star", 7, None),
        ("Sun", 3, 99),
    ]


def test_pandas_csv_inputs_produce_same_games_table(spark, data_dir, tmp_path):
    oracle = Stated(data_dir / "sf0.001")
    for name in (
        "usage_stats",
        "store_scrape",
        "store_details",
        "player_counts",
        "fix_rules",
    ):
        records = sorted(
            oracle.rows(name).to_pylist(), key=lambda record: record.pop("seq", 0)
        )
        pandas.json_normalize(records).to_csv(tmp_path / f"{name}.csv")
    [games] = read_tables(spark, str(tmp_path), GAMES)
    assert_same_rows(games, oracle.rows("game_master"))


def test_rows_are_ordered_by_file_name_regardless_of_file_size(spark, tmp_path):
    (tmp_path / "usage_stats.csv").mkdir()
    (tmp_path / "usage_stats.csv" / "part-0.csv").write_text(
        "appid,name\n1,First\n1,Second\n"
    )
    (tmp_path / "usage_stats.csv" / "part-1.csv").write_text(
        "appid,name\n1,Third\n" + "2,Filler\n" * 1000
    )
    df = (
        InputFolder(spark, str(tmp_path))
        .read("usage_stats")
        .where("appid = 1")
        .orderBy("seq")
    )
    assert [row.name for row in df.collect()] == ["First", "Second", "Third"]


def test_read_polls_parses_timestamp_from_path_and_ignores_other_files(spark, tmp_path):
    (tmp_path / "streams12052022040000.csv.gz").write_bytes(
        gzip.compress(b"id,title\n1,a\n1,a\n")
    )
    (tmp_path / "streams_12062022040000").mkdir()
    (tmp_path / "streams_12062022040000" / "part-0.csv").write_text("extra,id\nx,2\n")
    for ignored_file in ("top_games12052022040000.csv", "streams_master.csv"):
        (tmp_path / ignored_file).write_text("id\n9\n")
    assert_same_rows(
        read_polls(spark, str(tmp_path), "streams", "id int, title string"),
        [
            *[{"id": 1, "title": "a", "snapshot_ts": EARLY}] * 2,
            {"id": 2, "title": None, "snapshot_ts": LATE},
        ],
    )
    assert read_polls(spark, str(tmp_path), "nothing", "id int").columns == [
        "id",
        "snapshot_ts",
    ]


def test_readers_see_old_version_until_new_version_is_published(spark, zone):
    with pytest.raises(FileNotFoundError):
        zone.read("numbers", "id bigint")
    initial_df = zone.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        zone.replace(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped')) AS id"
            ),
        )
    staged = zone.draft("numbers", initial_df.union(spark.range(1, 2)))
    assert ids(zone.read("numbers", "id bigint")) == [0]
    staged.publish()
    assert ids(zone.read("numbers", "id bigint")) == [0, 1]
    assert ids(initial_df) == [0]


def test_datasets_published_together_have_snapshot_isolation(spark, zone):
    def publish(value: int) -> None:
        zone.publish_together(
            [zone.draft(name, spark.range(value, value + 1)) for name in ("a", "b")]
        )

    publish(1)
    snapshot = zone.as_of_now()
    publish(2)
    assert [
        ids(view.read(name, "id bigint")) for view in (snapshot, zone) for name in "ab"
    ] == [[1], [1], [2], [2]]


def test_snapshots_overwrite_per_run_and_read_latest_by_timestamp(table, zone):
    snapshots = Snapshots("numbers", (CSV, JSON_LINES))
    for row_id, run_ts in ((1, LATE), (2, LATE), (3, EARLY)):
        snapshots.publish(zone, table("id int", (row_id,)), F.lit(run_ts))
    for reader in (snapshots, Snapshots("numbers", (JSON_LINES,))):
        assert ids(reader.read_runs(zone, "id int")) == [2, 3]
        assert ids(reader.read_latest(zone, "id int")) == [2]


def test_only_unreferenced_versions_are_superseded(spark, zone):
    versions = []
    for partition in ("a", "b", "b"):
        zone.replace_parts("numbers", spark.range(1), F.lit(partition))
        versions.append(zone.location("numbers"))
    assert zone.superseded("numbers") == [versions[1]]


@pytest.mark.parametrize("versions", [1, 2, 3, 1000, 1024])
def test_current_version_lookup_is_logarithmic_and_avoids_listing(
    zone, tmp_path, monkeypatch, versions
):
    (log_dir := tmp_path / "numbers" / "_log").mkdir(parents=True)
    for version in range(1, versions + 1):
        (log_dir / f"{version:09d}").write_text(
            json.dumps({"version": f"v{version}", "notes": {}})
        )
    calls, original_exists = [], zones.exists
    monkeypatch.setattr(
        zones, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    monkeypatch.delattr(zones, "matching_paths")
    assert zone.as_of_now().location("numbers") == f"{tmp_path}/numbers/v{versions}"
    assert len(calls) <= 2 * versions.bit_length() + 2


def test_concurrent_writers_do_not_lose_partitions(spark, zone):
    partitions = list("abcdefgh")
    runtime.concurrently(
        spark,
        *(
            lambda name=name: zone.exchange_parts(
                "numbers", f"v-{name}", {name: ""}, []
            )
            for name in partitions
        ),
    )
    assert list(zone.parts("numbers")) == partitions


def test_small_batches_are_compacted_and_replay_is_idempotent(spark, zone):
    batch_table = BatchTable(zone, "numbers", fan_in=3)
    partition_counts = []
    for batch_id in [*range(9), 8, 2, 9]:
        batch_table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        partition_counts.append(len(zone.parts("numbers")))
    assert partition_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 1, 1, 2]
    assert ids(batch_table.read("id bigint")) == list(range(10))
    assert (
        len(batch_table.read("id bigint").inputFiles()) == 2
        and len(zone.superseded("numbers")) == 12
    )


def test_interrupted_compaction_is_retried_and_skips_large_partitions(
    spark, zone, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    batch_table = BatchTable(zone, "numbers", fan_in=2, large_bytes=10_000)
    batch_table.append(spark.range(2, 10_000, 1, 1), 0)
    large_partitions = zone.parts("numbers")
    batch_table.append(spark.range(0, 1, 1, 1), 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "_merge", raise_interrupted)
        batch_table.append(spark.range(1, 2, 1, 1), 2)
    batch_table.append(spark.range(1, 2, 1, 1), 2)
    assert (
        len(zone.parts("numbers")) == 2
        and large_partitions.items() <= zone.parts("numbers").items()
    )
    assert ids(batch_table.read("id bigint")) == list(range(10_000))


def test_lake_rejects_schema_and_constraint_violations(spark, table, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.load(PARENT_TABLE, table(PARENT_TABLE.schema, (1, "a")))
    for target, invalid_df, expected_error in (
        (
            PARENT_TABLE,
            table(PARENT_TABLE.schema, (2, "a"), (3, "a")),
            "unique on name",
        ),
        (PARENT_TABLE, table("id int, name string", (2, "b")), "declared schema"),
        (
            CHILD_TABLE,
            table(CHILD_TABLE.schema, (2, None, None, None, None)),
            "foreign_key on id",
        ),
    ):
        with pytest.raises(IntegrityError, match=expected_error):
            lake.load(target, invalid_df)
    assert ids(lake.read(PARENT_TABLE)) == [1] and not lake.has(CHILD_TABLE)


def test_database_tables_are_replaced_atomically_with_key_constraints(spark, table):
    def make_tables(parent_ids: list[int], child_id: int) -> dict:
        child_rows = [
            (child_id, 'two\n"lines" 😀', Decimal("19.99"), date(2012, 8, 1), [1]),
            (None,) * 5,
        ] * 2
        return {
            PARENT_TABLE: table(
                PARENT_TABLE.schema,
                *(
                    (parent_id, f"n{index}")
                    for index, parent_id in enumerate(parent_ids)
                ),
            ),
            CHILD_TABLE: table(CHILD_TABLE.schema, *child_rows),
        }

    database = get_configured_database(spark)
    database.replace_tables(make_tables([7], 7))
    report = export_tables(database, make_tables(list(range(40)), 1))
    assert sorted(map(tuple, report.collect())) == [
        ("children", 4, 4, True),
        ("parents", 40, 40, True),
    ]
    for invalid_tables in (make_tables([1, 1], 1), make_tables([1], 2)):
        with pytest.raises(Py4JJavaError):
            database.replace_tables(invalid_tables)
    result = database.read_query('SELECT "id" FROM parents WHERE "id" >= 8', "id")
    assert ids(result) == list(range(8, 40))
    assert (
        result.select(F.spark_partition_id()).distinct().count() == database.connections
    )


def test_database_is_configured_from_spark_conf(spark, configure):
    settings = {
        "url": "jdbc:postgresql://db.test/market",
        "connections": "3",
        "user": "made-up",
    }
    configure(
        {f"spark.ludolake.jdbc.{name}": value for name, value in settings.items()}
    )
    database = get_configured_database(spark)
    assert (database.url, database.connections, database.properties) == (
        settings["url"],
        3,
        {"user": "made-up"},
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY, None)
    first, second = (runtime.make_scratch_path(spark, "test") for _ in range(2))
    assert first != second and first.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_concatenate_files_preserves_order_and_does_not_overwrite(
    spark, tmp_path, is_mounted
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.t{is_mounted}.link./in", tmp_path.as_uri()
    )
    base_dir = str(tmp_path) if is_mounted else f"viewfs://t{is_mounted}/in"
    contents = {"z": "first\n", "empty": "", "100% a b": "星\n" * 50_000, "a": "last\n"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    concatenate_files(
        spark, [f"{base_dir}/{name}" for name in contents], f"{base_dir}/new/whole"
    )
    with pytest.raises(FileExistsError):
        concatenate_files(spark, [f"{base_dir}/a"], f"{base_dir}/new/whole")
    assert spark.read.text(
        f"{base_dir}/new/whole", wholetext=True
    ).first().value == "".join(contents.values())
    assert {
        name: (tmp_path / name).read_bytes().decode() for name in contents
    } == contents
