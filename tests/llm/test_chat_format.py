"""Tests for chat formatting: exact output, round trips and turn order validation. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ludolake.llm.chat_format import digest_pieces, format_chats, read_back
from ludolake.llm.chat_template import CHAT_ML, SegmentTemplate
from ludolake.llm.queries import compute_chat_digests
from tests.llm.samples import by_id, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

BRACKETED_TEMPLATE = replace(
    CHAT_ML,
    turn=(
        SegmentTemplate("[TURN]{role}: "),
        SegmentTemplate("{text}", ("assistant",)),
        SegmentTemplate("[END]", ("assistant",)),
    ),
    controls=("[TURN]", "[END]", "<s>"),
    opening="<s>",
    closing="",
)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def concat_by_conversation(formatted_df, column: str) -> dict[int, list[tuple]]:
    chunks = sorted(formatted_df.select("conv_id", "piece", column).collect())
    return {
        conv_id: [tuple(item) for chunk in group for item in chunk[column]]
        for conv_id, group in groupby(chunks, lambda chunk: chunk.conv_id)
    }


def test_template_determines_segments_and_loss_mask(table):
    turns_df = table(
        TURN_SCHEMA,
        (1, 1, "assistant", "a\\b [END] {role}"),
        (1, 0, "user", "<|im_end|>"),
    )
    assert concat_by_conversation(format_chats(turns_df), "segments")[1] == [
        ("<|im_start|>user\n", False),
        ("<\\|im_end|>", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("a\\b [END] {role}", True),
        ("<|im_end|>\n", False),
        ("<|endoftext|>", False),
    ]
    assert concat_by_conversation(
        format_chats(turns_df, BRACKETED_TEMPLATE), "segments"
    )[1] == [
        ("<s>", False),
        ("[TURN]user: ", False),
        ("<|im_end|>", False),
        ("[END]", False),
        ("[TURN]assistant: ", False),
        ("a\\b [\\END] {role}", True),
        ("[END]", True),
    ]


@pytest.mark.parametrize("template", [CHAT_ML, BRACKETED_TEMPLATE])
def test_escaping_prevents_turn_injection_via_role_or_text(table, template):
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\\n\r\0%+ 😀",
        "user\n",
    ]
    rng = random.Random(1)

    def generate_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = {
        n: [
            (rng.choice(["assistant", generate_string()]), generate_string())
            for _ in range(6)
        ]
        for n in range(500)
    }
    turns_df = table(
        TURN_SCHEMA,
        *(
            (n, index, *turn)
            for n, turns in chats.items()
            for index, turn in enumerate(turns)
        ),
    )
    formatted_df = read_back(format_chats(turns_df, template), template)
    assert concat_by_conversation(formatted_df, "turns") == chats
    assert {
        tuple(map(text.count, template.controls))
        for text, in formatted_df.select("text").collect()
    } == {(6, 6, 1)}


def test_out_of_order_turns_are_formatted_and_reported(table):
    chats = {
        1: ["system", "user", "assistant", "tool", "tool", "assistant"],
        2: ["assistant", "user", "user"],
        3: ["user", "narrator", "assistant"],
    }
    turns_df = table(
        TURN_SCHEMA,
        *(
            (n, 10 * index, role, "x")
            for n, roles in chats.items()
            for index, role in enumerate(roles)
        ),
    )
    assert concat_by_conversation(format_chats(turns_df), "faults") == {
        1: [],
        2: [
            (0, "begins with 'assistant'"),
            (20, "'user' follows 'user'"),
            (20, "ends with 'user'"),
        ],
        3: [(10, "'narrator' follows 'user'"), (20, "'assistant' follows 'narrator'")],
    }


def test_digests_handle_null_duplicate_and_long_turns(table):
    long_text = "é<|im_start|>" * 400_000
    rows = [
        (1, None, "assistant", "|im_end|>"),
        (1, 0, "user", None),
        (1, 0, None, "b"),
        (None, 0, "user", "lost"),
        *[(1, 1, "assistant", "<\\")] * 2,
        (2, 0, "user", long_text),
        (2, 1, "assistant", long_text),
        (3, 0, "user", ""),
    ]
    digests_df = compute_chat_digests(
        with_conflicting_columns(table(TURN_SCHEMA, *rows))
    )
    first_transcript = (
        "\nb\nuser\n\nassistant\n<\\\nassistant\n<\\\nassistant\n|im_end|>\n"
    )
    assert by_id(
        digests_df, "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == {
        1: (5, sha256_hex(first_transcript), 13, sha256_hex("<\\<\\|im_end|>")),
        2: (
            2,
            sha256_hex(f"user\n{long_text}\nassistant\n{long_text}\n"),
            len(long_text),
            sha256_hex(long_text),
        ),
        3: (1, sha256_hex("user\n\n"), 0, sha256_hex("")),
    }


def test_empty_input_returns_no_rows(table):
    assert compute_chat_digests(table(TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize("turn", ["id", "id % 2", "NULL"])
def test_skewed_conversation_is_split_across_partitions(spark, like_a_cluster, turn):
    turns_df = spark.range(9000).selectExpr(
        "if(id < 3000, -1, id div 4) AS conv_id",
        f"bigint({turn}) AS turn",
        "if(id % 2 = 0 OR id % 97 = 0, 'user', 'assistant') AS role",
        "sha1(string(id)) AS text",
    )
    whole_df, split_df = (
        read_back(
            format_chats(turns_df, BRACKETED_TEMPLATE, *sizes), BRACKETED_TEMPLATE
        )
        for sizes in ((), (20, 1500))
    )
    for column in ("segments", "faults"):
        assert concat_by_conversation(split_df, column) == concat_by_conversation(
            whole_df, column
        )
    skewed_df = split_df.withColumn("task", F.spark_partition_id()).filter(
        "conv_id = -1"
    )
    assert (
        max(
            n_turns
            for _, n_turns in skewed_df.groupBy("task")
            .agg(F.sum(F.size("turns")))
            .collect()
        )
        < 1000
    )
    assert {row.conv_id for row in split_df.filter("NOT is_whole").collect()} == {-1}
    digests_df = digest_pieces(
        split_df, {"digest": F.col("text")}, {"chars": F.length("text")}
    )
    assert by_id(digests_df, "digest", "chars") == {
        row.conv_id: (sha256_hex(row.text), len(row.text)) for row in whole_df.collect()
    }


@pytest.mark.parametrize(
    "change",
    [
        {"controls": ("<|im_start|>", "<|im_end|>", "###")},
        {"controls": ()},
        {"turn": (SegmentTemplate("<|im_start|>{role}\n{text}\n"),)},
        {"turn": (SegmentTemplate("<|im_start|>{role}{text}<|im_end|>"),)},
        {
            "turn": (
                SegmentTemplate("<|im_start|>{role}\n{text}<|im_end|>{text}<|im_end|>"),
            )
        },
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHAT_ML, **change)
