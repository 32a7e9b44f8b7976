"""Scalability tests for large clusters: physical plan checks and recovery from task failures."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions import html
from ludolake.operators.dedupe import find_duplicate_groups, keep_best
from ludolake.operators.joins import natural_full_join
from ludolake.operators.ranking import number_rows
from ludolake.operators.skew import salted_full_join, join_sliced, lookup_join
from ludolake.plans import landed, scraped, tables
from ludolake.plans.derived import read_tables
from ludolake.queries import get_all_queries
from ludolake.sources.inputs import InputFolder
from ludolake.sources.zone import Zone

QUERIES = get_all_queries()

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "response_outcomes",
        "top_streams_per_game",
        "store_page_facts",
        "analysis_frame",
        "sm_developer_country",
        "sm_top_viewed_games",
        "top_indie_studios_counted_once",
        "games_ranked_by_owner_revenue",
        "audience_box_stats",
        "pca_feature_rows",
        "source_text_summary",
        "duplicate_stream_rows",
        "orphan_references",
    ],
)
def test_plan_avoids_single_partitions_python_udfs_and_cross_joins(
    spark, odd_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_folder))
    assert not re.findall(
        r"SinglePartition|Cartesian|NestedLoop|Python|collect_list|percentile\(", plan
    )


def test_join_with_small_catalogue_does_not_shuffle_observations(
    spark, odd_folder, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})
    assert "hashpartitioning" not in plan_of(
        QUERIES["audience_points"](spark, odd_folder)
    )


def test_unused_sources_and_columns_are_pruned(spark, odd_folder, plan_of):
    plan = plan_of(QUERIES["consultant_title"](spark, odd_folder))
    assert get_scanned_columns(plan) == [
        {"seq", "appid", "name"},
        {"seq", "link", "title"},
    ]


def test_fact_aggregation_reads_only_game_name_from_observations(
    spark, odd_folder, plan_of
):
    scans = get_scanned_columns(
        plan_of(QUERIES["game_artist_revenue_country_genre"](spark, odd_folder))
    )
    assert len(scans) == 5 and {"game_name"} in scans


def test_payload_is_parsed_once_despite_filters(spark, odd_folder, plan_of):
    plan = plan_of(QUERIES["top_games_by_poll"](spark, odd_folder))
    assert plan.count("parseJson") == 1 and "EqualTo(source,top_games)" in plan


def test_duplicates_are_dropped_before_shuffle(spark, plan_of):
    plan = plan_of(
        keep_best(spark.range(10).selectExpr("id", "id % 2 AS key"), ["key"], "id")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_join_uses_aqe_skew_join_for_hot_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    lookup_df = keep_best(
        spark.range(30_000).selectExpr("id * 2 AS key", "id"), ["key"], "id"
    )
    joined = lookup_join(skewed_df, lookup_df, "key")
    assert len(joined.collect()) == 30_000
    assert "skew=true" in plan_of(joined)


def test_natural_full_join_distributes_many_to_many_key_across_partitions(spark):
    left, right = (
        spark.range(3000).selectExpr(
            f"id AS {id_column}", f"if(id < 1000, NULL, id + {offset}) AS name"
        )
        for id_column, offset in (("left_id", 0), ("right_id", 500))
    )
    partition_stats = (
        natural_full_join(left, right)
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("*"),
            F.sum(F.when(F.isnull("name"), F.col("left_id") * F.col("right_id"))),
        )
        .collect()
    )
    _, row_counts, product_sums = zip(*partition_stats)
    assert (sum(row_counts), sum(filter(None, product_sums))) == (
        1000**2 + 2500,
        sum(range(1000)) ** 2,
    )
    assert max(row_counts) < sum(row_counts) / 3


def test_salted_full_join_with_empty_buckets_matches_full_join(table):
    sizes = {
        "both": (4, 3),
        "wide": (1, 40),
        "left": (9, 0),
        "right": (0, 9),
        "pair": (1, 1),
        "lone": (1, 0),
    }
    left, right = (
        table(
            f"key string, value{side} int",
            *((key, n % 2) for key in sizes for n in range(sizes[key][side])),
        )
        for side in (0, 1)
    )
    joined = salted_full_join(left, right, "key", rows_per_cell=1)
    assert Counter(joined.collect()) == Counter(
        left.join(right, "key", "full").collect()
    )


def test_html_parsing_is_not_quadratic_in_sibling_count_or_depth(evaluate):
    siblings = "<div><li>never closed</div>" + "<div>x</div>" * 100_000
    assert evaluate(lambda page: F.size(html.children(page, "div")), [siblings]) == [
        100_001
    ]
    nested = '<table class="list"><tr><td>' * 30_000 + "<th>Other" + "</table>" * 30_000
    pages = [
        f'{nested}<table class="list"></table><th>Name</th><table class="list"><th> Name <th>City</table>',
        nested,
    ]
    assert evaluate(lambda page: html.find_table(page, "list", "Name"), pages) == [
        "<th> Name <th>City",
        None,
    ]


def found_divs(page: Column) -> Column:
    return F.array(
        F.array(html.find(page, "div")),
        html.find_all(page, "div"),
        html.children(page, "div"),
        F.array(html.replace_elements(page, "$1")),
    )


def test_closed_elements_are_found_without_tokenizing_page(evaluate, monkeypatch):
    monkeypatch.setattr(
        html, "_pieces", lambda page, _: F.raise_error(page).cast("array<string>")
    )
    element = '<div title="</div>">b<br><DIV><li>c</div></Div >'
    assert evaluate(found_divs, [f"a</div>{element}d"]) == [
        [
            ["b<br><DIV><li>c</div>"],
            ["b<br><DIV><li>c</div>", "<li>c"],
            [element],
            ["a</div>$1d"],
        ]
    ]


def test_element_matching_is_consistent_across_nesting_depths(evaluate):
    nested = ["<div>" * depth + "x" + "</div>" * depth for depth in range(13)]
    assert evaluate(found_divs, [f"{element}after" for element in nested[1:]]) == [
        [[nested[depth - 1]], nested[depth - 1 :: -1], [nested[depth]], ["$1after"]]
        for depth in range(1, 13)
    ]


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\d\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "table", [tables.GAME_DETAILS, tables.GAMES], ids=lambda table: table.name
)
def test_descriptions_are_shuffled_once(spark, odd_folder, table):
    [df] = read_tables(spark, odd_folder, table)
    assert (
        sum("detailed_description" in columns for columns in get_shuffled_columns(df))
        == 1
    )


@pytest.mark.parametrize(
    "plan, source",
    [
        *(
            (plan, "api_responses")
            for plan in (
                landed.response_outcomes,
                landed.details_answers,
                landed.usage_index,
                landed.polled_streams,
                landed.top_games,
            )
        ),
        *(
            (plan, "scraped_pages")
            for plan in (
                scraped.listing_rows,
                scraped.game_page_facts,
                scraped.studio_table_rows,
            )
        ),
    ],
)
def test_raw_payloads_and_pages_are_never_shuffled(spark, odd_folder, plan, source):
    shuffled = get_shuffled_columns(plan(InputFolder(spark, odd_folder).read(source)))
    assert shuffled and not set().union(*shuffled) & {"payload", "body", "html"}


def test_duplicate_reports_scan_observations_once(spark, odd_folder, plan_of):
    groups = find_duplicate_groups(
        InputFolder(spark, odd_folder).read("stream_polls"), ["snapshot_ts"]
    )
    for report, expected_shuffles in (
        (groups, 1),
        (QUERIES["duplicate_stream_rows"](spark, odd_folder), 3),
    ):
        assert (
            len(get_scanned_columns(plan_of(report))),
            len(get_shuffled_columns(report)),
        ) == (1, expected_shuffles)


def test_viewer_counts_are_aggregated_before_joining_games(spark, odd_folder, plan_of):
    plan = plan_of(QUERIES["sm_top_viewed_games"](spark, odd_folder))
    assert {
        "game_name",
        "user_name",
        "language",
        "viewer_count",
    } in get_scanned_columns(plan)
    assert re.search(
        r"partial_sum\(viewer_count.*\n(.*(Project|Filter).*\n)*.*FileScan", plan
    )


def test_pca_scores_do_not_rescan_observations(spark, odd_folder, plan_of):
    assert (
        get_scanned_columns(plan_of(QUERIES["pca_scores_by_genre"](spark, odd_folder)))
        == []
    )


def inject_first_attempt_failures(df: DataFrame) -> DataFrame:
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task was lost.")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_salting_numbering_and_publishing_tolerate_task_retries(spark, tmp_path):
    skewed_df = inject_first_attempt_failures(
        spark.range(0, 3000, 1, 4).selectExpr("id", "id % 3 AS key")
    )
    joined = join_sliced(
        spark.range(3).toDF("key"), skewed_df, "key", ["id"], "left", rows_per_slice=100
    )
    numbered, _ = number_rows(inject_first_attempt_failures(joined), ["id"])
    published = Zone(spark, str(tmp_path)).replace(
        "numbered", inject_first_attempt_failures(numbered)
    )
    assert sorted(published.select("place", "id").collect()) == list(
        enumerate(range(3000), start=1)
    )
