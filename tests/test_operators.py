"""Tests for the generic operators on small tables, compared with plain Python or a regular join."""

import math
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from ludolake.operators import dedupe, integrity, joins, ranking, repair, shape, skew
from ludolake.operators.keys import with_surrogate_key
from ludolake.operators.responses import route_responses
from tests.expected import assert_same_rows


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(table):
    conformed = shape.conform_to_schema(
        table("b int, extra int", (1, 2)),
        "a string, b bigint, c int",
        c=F.col("extra") + 1,
    )
    assert conformed.dtypes == [("a", "string"), ("b", "bigint"), ("c", "int")]
    assert collect_row_counts(conformed) == {(None, 1, 3): 1}


def test_unions_align_columns_by_name(table):
    dfs = table("a int, b int", (1, None), (1, 2)), table("a int", (1,))
    assert collect_row_counts(shape.union_all(*dfs)) == {(1, None): 2, (1, 2): 1}
    assert collect_row_counts(shape.union_distinct(*dfs)) == {(1, None): 1, (1, 2): 1}


def test_row_validation_reports_first_missing_value(table):
    validation = shape.RowValidation(
        table("a int, b int", (1, 1), (1, None), (None, None)),
        {"a": "no a", "b": "no b"},
    )
    assert collect_row_counts(validation.accepted) == {(1, 1): 1}
    assert collect_row_counts(validation.rejected) == {
        (1, None, "no b"): 1,
        (None, None, "no a"): 1,
    }


def test_nullify_missing(table):
    df = table("text string, number double", ("NA", math.nan), (" NA", -math.inf))
    assert collect_row_counts(repair.nullify_missing(df)) == {
        (None, None): 1,
        (" NA", None): 1,
    }
    assert collect_row_counts(
        repair.nullify_missing(df, ["text"], keep_infinite=True)
    ) == {("NA", None): 1, (" NA", -math.inf): 1}


def test_deduplication_depends_on_key_order(table):
    df = table("seq int, id int, title string", (3, 2, "B"), (2, 1, "B"), (1, 1, "A"))
    assert set(collect_row_counts(dedupe.keep_first(df, ["id", "title"]))) == {
        (1, 1, "A"),
        (3, 2, "B"),
    }
    assert set(collect_row_counts(dedupe.keep_first(df, ["title", "id"]))) == {
        (1, 1, "A")
    }
    assert [
        dedupe.count_dropped_duplicates(df, keys).first()[0]
        for keys in (["id", "title"], ["title", "id"])
    ] == [1, 2]


def test_drops_and_reports_exact_duplicates(table):
    df = table("seq int, text string", (2, None), (1, None), (3, ""))
    assert set(collect_row_counts(dedupe.drop_exact_duplicates(df))) == {
        (1, None, 2),
        (3, "", 1),
    }
    assert collect_row_counts(dedupe.find_duplicate_groups(df, ["seq"])) == {
        (None, 2): 1
    }
    assert collect_row_counts(dedupe.find_duplicate_rows(df, ["seq"])) == {
        (1, None, 2): 1,
        (2, None, 2): 1,
    }


def test_hash_collisions_are_not_reported_as_duplicates(table):
    assert dedupe.find_duplicate_rows(
        table("a string, b string", ("x", None), (None, "x"))
    ).isEmpty()


def test_large_duplicate_group_is_fully_reported_across_partitions(
    spark, like_a_cluster
):
    df = spark.range(0, 300_000, 1, 16).selectExpr("if(id < 200000, -1, id) AS value")
    partition_counts = (
        dedupe.find_duplicate_rows(df)
        .groupBy("value", "copies", F.spark_partition_id())
        .count()
        .collect()
    )
    assert {(row.value, row.copies) for row in partition_counts} == {(-1, 200_000)}
    assert (
        sum(row["count"] for row in partition_counts) == 200_000
        and len(partition_counts) > 2
    )


def test_surrogate_keys_stay_unique_and_stable_when_hashes_collide(spark):
    names = spark.range(300).selectExpr("string(id) AS name")
    initial_df = with_surrogate_key(
        names.filter("name > '2'"), "key", ["name"], hash_bits=3
    )
    combined_df = with_surrogate_key(
        shape.union_all(initial_df, names.filter("name <= '2'")),
        "key",
        ["name"],
        hash_bits=3,
    )
    assert combined_df.select("key").dropna().distinct().count() == 300
    assert set(collect_row_counts(initial_df)) < set(collect_row_counts(combined_df))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "join",
    [
        partial(skew.join_sliced, rows_per_slice=3),
        skew.join_to_many,
        partial(skew.join_to_many, most_bytes=0),
    ],
)
def test_skew_joins_match_regular_join(table, join, how):
    small_df = table(
        "key string, tag int",
        ("hot", 1),
        ("hot", 2),
        ("copies", 3),
        ("cold", 4),
        ("alone", 5),
        (None, 6),
    )
    hot_key_rows = [("hot", i) for i in range(50)] + [("copies", 0)] * 40
    skewed_df = table(
        "key string, id int", *hot_key_rows, ("cold", 1), ("stray", 1), (None, 1)
    )
    assert_same_rows(
        join(small_df, skewed_df, "key", ["id"], how),
        small_df.join(skewed_df, "key", how),
    )


@pytest.mark.parametrize("spread", ["id", "constant"])
def test_join_sliced_distributes_hot_key_across_partitions(
    spark, like_a_cluster, spread
):
    skewed_df = spark.range(0, 90_000, 1, 64).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id", "0 AS constant"
    )
    joined = skew.join_sliced(
        spark.range(1000).toDF("key"),
        skewed_df,
        "key",
        [spread],
        "left",
        rows_per_slice=1000,
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2 * 90_000 / 8


def test_broadcasts_only_tables_within_size_limit(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})
    for text_length, is_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(10).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        skew.join_to_many(
            lookup_df, spark.range(100), "id", [], most_bytes=5000
        ).explain()
        assert ("hashpartitioning" not in capsys.readouterr().out) is is_broadcast


@pytest.mark.parametrize("most_inlined", [2, 1])
def test_lookup_columns_gives_same_result_inlined_or_joined(table, most_inlined):
    lookup_df = table("id bigint, name string", (1, "Action"), (2, "Drama"))
    df = table("a bigint, b bigint", (1, 2), (2**32 + 1, None))
    result = joins.lookup_columns(
        df, lookup_df, {"a": "first", "b": "second"}, most_inlined
    )
    assert collect_row_counts(result.select("first", "second")) == {
        ("Action", "Drama"): 1,
        (None, None): 1,
    }


def test_join_on_array_matches_join_with_or_condition(table):
    games = table(
        "id int, a string, b string",
        (1, "Oak", "Oak"),
        (2, "Elm", "Oak"),
        (3, None, "Fir"),
        (4, None, None),
    )
    studios = table("name string", ("Oak",), ("Elm",))
    assert_same_rows(
        joins.join_on_array(games, F.array("a", "b"), studios, "name"),
        games.join(studios, F.expr("name = a OR name = b")),
    )


def test_join_first_match_does_not_fan_out(table):
    scores = table("id int, score int", (1, 5), (1, 7))
    joined = joins.join_first_match(
        table("id int", (1,), (2,)), scores, "id", "score DESC"
    )
    assert collect_row_counts(joined) == {(1, 7): 1, (2, None): 1}


def test_natural_full_join_is_null_safe(table):
    left = table("k int, a int", (None, 1), (1, 2))
    right = table("k int, b int", (None, 3), (2, 4))
    assert collect_row_counts(joins.natural_full_join(left, right)) == {
        (None, 1, 3): 1,
        (1, 2, None): 1,
        (2, None, 4): 1,
    }
    with pytest.raises(ValueError):
        joins.natural_full_join(left.drop("k"), right)


def test_constraint_violations_are_counted_listed_and_raised(table):
    df = table("name string", ("😀😀",), ("😀😀",), ("abc",), (None,), (None,))
    rules = [*integrity.key("name"), integrity.max_length("name", 2)]
    assert set(collect_row_counts(integrity.check_rules(df, rules))) == {
        ("name", "not_null", 5, 2, False),
        ("name", "unique", 5, 2, False),
        ("name", "max_length", 5, 1, False),
    }
    assert collect_row_counts(
        integrity.violating_rows(df, rules).select("rule", "record.name")
    ) == {("not_null", None): 2, ("unique", "😀😀"): 2, ("max_length", "abc"): 1}
    with pytest.raises(
        integrity.IntegrityError, match="2 rows break foreign_key on name"
    ):
        integrity.enforce_constraints("names", df, [], [table("name string", ("abc",))])


def test_row_numbers_are_consecutive_across_range_partitions(spark, like_a_cluster):
    scored = spark.range(1000).selectExpr("id", "id % 3 AS score")
    numbered, row_count = ranking.number_rows(scored, [F.desc("score"), "id"])
    assert row_count == 1000
    expected = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    assert sorted(collect_row_counts(numbered.select("place", "id"))) == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize(
    "values, kept", [([9, 7, 7, 7, 0, None], {(0, 7): 1}), ([9, 1], {}), ([], {})]
)
def test_trim_top_drops_ties_at_cutoff(table, values, kept):
    assert (
        collect_row_counts(
            ranking.trim_top(table("value int", *zip(values)), "value", 3)
        )
        == kept
    )


def test_payload_with_duplicate_keys_is_accepted(table):
    responses = table(
        "source string, payload string",
        ("any", '{"a": 1, "a": 2}'),
        ("any", '{"a": 1}]'),
    )
    assert [
        row.outcome
        for row in route_responses(responses, {}).select("outcome").collect()
    ] == ["ok", "skipped"]


def test_valid_payloads_are_accepted_at_any_length_and_depth(table):
    def make_payload(extra: str) -> str:
        return f'{{"extra": {extra}, "name": "[{{\\"}}"}}'

    nested = "[" * 50_000 + "]" * 50_000
    valid = [
        f'"{"x" * 21_000_000}"',
        nested,
        '{"a":' * 1001 + "1" + "}" * 1001,
        "9" * 2000,
        f'{{"{"k" * 60_000}": 1}}',
    ]
    invalid = [
        make_payload(nested[:-1]),
        make_payload(nested.replace("[]", "[1 2]")),
        make_payload(nested) + "x",
        make_payload(nested) + ",{}",
        make_payload("NaN"),
        "{'a': 1}",
        '{"a":1},"<end of payload>"',
        '{"a":1},{"<end>":1}]',
        "[" * 50_000,
        "[]",
        "null",
        "",
        None,
        '{"cut off": "' + 'a\\"' * 300_000,
    ]
    responses = table(
        "source string, payload string",
        *(("any", payload) for payload in (*map(make_payload, valid), *invalid)),
    )
    routed = route_responses(responses, {}).select(
        "outcome", F.variant_get("body", "$.name", "string")
    )
    assert routed.collect() == [("ok", '[{"}')] * len(valid) + [
        ("skipped", None)
    ] * len(invalid)


def test_lookup_join_distributes_null_keys_across_partitions(spark, like_a_cluster):
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 8 = 0, id, NULL) AS key")
    joined = skew.lookup_join(
        skewed_df,
        spark.range(8000).selectExpr("id AS key", "1 AS found"),
        "key",
        spread_by=["id"],
    )
    partition_counts = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    assert (
        max(row[1] for row in partition_counts) < 2000
        and sum(row[2] for row in partition_counts) == 1000
    )
