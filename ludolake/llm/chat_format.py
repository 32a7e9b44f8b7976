"""Format conversations for training, and parse the formatted text to verify that the round trip is lossless.

Turns are shuffled once and streamed in order through the template's state machine. Very long conversations are first
split into sections at turn boundaries. The role of a section's last turn is the initial state of the next section,
so all sections can be formatted in parallel.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.functions.text import quoted
from ludolake.llm.arrays import CHUNK_BYTES
from ludolake.llm.chat_template import (
    CHAT_ML,
    ROLE,
    ROLE_CHARACTERS,
    TEXT,
    ChatTemplate,
    RoleStateMachine,
)
from ludolake.llm.corpus import sanitize_text
from ludolake.operators.shape import as_struct
from ludolake.operators.skew import lookup_join
from ludolake.runtime import checkpointed

TURNS_PER_SECTION = 10_000
CHARS_PER_PIECE = 4 * 2**20

# Past this limit, sections just get longer. Each boundary holds at most two short strings, so all fit in task memory.
_MAX_BOUNDARIES = 50_000
_BOUNDARY_PREFIX_CHARS = 64
_PIECE_BITS = 32
_LAST_TURN = 2**63 - 1
_ROW_BYTES = 500

_PIECES_SCHEMA = """
    conv_id long, piece long, is_whole boolean, segments array<struct<text: string, loss: boolean>>,
    faults array<struct<turn: long, problem: string>>"""

_SectionBoundaries = dict[int, list[tuple[int, str, str]]]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batch_by_size(
    sized_rows: Iterable[tuple[int, tuple]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        buffered_bytes += size + _ROW_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _add_turn_sort_key(turns_df: DataFrame) -> DataFrame:
    """Normalize the turns and add a compact sort key, `place`."""
    normalized_df = (
        turns_df.where(F.col("conv_id").isNotNull())
        .select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            sanitize_text("role"),
            sanitize_text("text"),
        )
        .toDF("conv_id", "turn", "role", "text")
    )
    prefixes = (
        F.substring(name, 1, _BOUNDARY_PREFIX_CHARS).alias(name)
        for name in ("role", "text")
    )
    return normalized_df.withColumn(
        "place",
        F.struct(F.coalesce("turn", F.lit(_LAST_TURN)).alias("turn"), *prefixes),
    )


def _compute_section_boundaries(
    turns_df: DataFrame, turns_per_section: int
) -> _SectionBoundaries:
    """For each conversation longer than a section, return the ordered sort keys after which a new section starts."""
    long_convs_df = checkpointed(
        turns_df.groupBy("conv_id")
        .count()
        .where(F.col("count") > turns_per_section)
        .drop("count")
    )
    if long_convs_df.isEmpty():
        return {}
    keys_df = lookup_join(
        turns_df.select("conv_id", "place"), long_convs_df, "conv_id", "inner"
    )
    sample_hash = F.xxhash64("conv_id", "place")
    max_keys_df = keys_df.groupBy("conv_id").agg(F.max("place").alias("end"))
    sampled_df = lookup_join(
        keys_df.where(sample_hash % turns_per_section == 0).distinct(),
        max_keys_df,
        "conv_id",
    ).where("place < end")
    boundary_rows = sorted(
        sampled_df.select("conv_id", "place").orderBy(sample_hash).take(_MAX_BOUNDARIES)
    )
    return {
        conv_id: [tuple(sort_key) for _, sort_key in group]
        for conv_id, group in groupby(boundary_rows, itemgetter(0))
    }


def _section_index(boundaries: _SectionBoundaries) -> Column:
    def find_section(conv_id: int, *sort_key) -> int:
        return bisect_left(boundaries.get(conv_id, ()), sort_key)

    if not boundaries:
        return F.lit(0)
    return F.udf(find_section, "int", useArrow=True)(
        "conv_id", "place.turn", "place.role", "place.text"
    )


def _pieces(
    turns: Iterable[dict],
    state_machine: RoleStateMachine,
    boundaries: _SectionBoundaries,
    chars_per_piece: int,
) -> Iterator[tuple[int, tuple]]:
    def append_segments(new_segments: list, error: str | None) -> int:
        segments.extend(segment for segment in new_segments if segment.text)
        if error:
            errors.append((turn["turn"], error))
        return sum(len(segment.text) for segment in new_segments)

    for (conv_id, section), section_turns in groupby(
        turns, itemgetter("conv_id", "section")
    ):
        state = boundaries[conv_id][section - 1][1] if section else None
        piece_id, char_count, segments, errors = section << _PIECE_BITS, 0, [], []
        for turn in section_turns:
            if char_count >= chars_per_piece:
                yield char_count, (conv_id, piece_id, False, segments, errors)
                piece_id, char_count, segments, errors = piece_id + 1, 0, [], []
            char_count += append_segments(
                *state_machine.step(state, turn["role"], turn["text"])
            )
            state = turn["role"]
        is_last_section = section == len(boundaries.get(conv_id, ()))
        if is_last_section:
            char_count += append_segments(*state_machine.finish(state))
        yield char_count, (
            conv_id,
            piece_id,
            is_last_section and piece_id == 0,
            segments,
            errors,
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_piece: int = CHARS_PER_PIECE,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `conv_id`, `piece`, `is_whole`, `segments` and `faults`.

    A conversation is one row that `is_whole`, unless it exceeds one of the two sizes. Then it is cut between turns,
    never within one, and its rows follow each other by rising `piece`. Each segment is a `text` and a `loss` flag.
    Every turn is formatted, and one that breaks the template's order of roles is listed among the `faults`.

    A null role or text is empty, a null turn comes last, and a row without a `conv_id` is left out. Rows with equal
    turn numbers, repeated ones too, all stay and are ordered by role and text. Roles are percent-encoded.
    """
    keyed_df = _add_turn_sort_key(turns_df)
    schema = to_arrow_schema(as_struct(_PIECES_SCHEMA))
    boundaries = _compute_section_boundaries(keyed_df, turns_per_section)
    state_machine = RoleStateMachine(template)
    partitioned_df = (
        keyed_df.withColumn("section", _section_index(boundaries))
        .drop("place")
        .repartition("conv_id", "section")
    )
    return partitioned_df.sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    ).mapInArrow(
        lambda batches: _batch_by_size(
            _pieces(_rows(batches), state_machine, boundaries, chars_per_piece), schema
        ),
        _PIECES_SCHEMA,
    )


def _unescape_control_tokens(text: Column, template: ChatTemplate) -> Column:
    lookarounds = (
        rf"(?<={quoted(token[0])}\\)(?=\\*+{quoted(token[1:])})"
        for token in template.controls
    )
    return F.regexp_replace(text, rf"\\(?:{'|'.join(lookarounds)})", "")


def read_back(formatted_df: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Add each piece's full `text`, its `turns` parsed from the template markers alone, and its unescaped `loss_text`."""
    layout = quoted(template.layout).replace(quoted(ROLE), f"([{ROLE_CHARACTERS}]*+)")
    pattern = F.lit("(?s)" + layout.replace(quoted(TEXT), "(.*?)"))

    def decode_turn(role: Column, text: Column) -> Column:
        return F.struct(
            F.url_decode(role).alias("role"),
            _unescape_control_tokens(text, template).alias("text"),
        )

    loss_segments = F.filter("segments", lambda segment: segment.loss)
    return formatted_df.withColumn(
        "text", F.array_join("segments.text", "")
    ).withColumns(
        {
            "turns": F.zip_with(
                F.regexp_extract_all("text", pattern, 1),
                F.regexp_extract_all("text", pattern, 2),
                decode_turn,
            ),
            "loss_text": F.array_join(
                F.transform(
                    loss_segments,
                    lambda segment: _unescape_control_tokens(segment.text, template),
                ),
                "",
            ),
        }
    )


def digest_pieces(
    pieces_df: DataFrame, hash_exprs: dict[str, Column], sum_exprs: dict[str, Column]
) -> DataFrame:
    """Aggregate by `conv_id`: the SHA-256 of each `hash_exprs` text in piece order, and the sum of each `sum_exprs` value.

    Single-piece conversations are hashed before the shuffle. Only multi-piece conversations shuffle their text, which
    is then hashed incrementally.
    """
    hash_cols = list(hash_exprs)
    sum_cols = list(sum_exprs)
    schema_ddl = ", ".join(
        [
            "conv_id long",
            *(f"{name} string" for name in hash_cols),
            *(f"{name} long" for name in sum_cols),
        ]
    )
    schema = to_arrow_schema(as_struct(schema_ddl))

    def compute_digests(rows: Iterable[dict]) -> Iterator[tuple[int, tuple]]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            hashers, totals = {name: hashlib.sha256() for name in hash_cols}, [0] * len(
                sum_cols
            )
            for row in conv_rows:
                totals = [total + row[name] for total, name in zip(totals, sum_cols)]
                for name in hash_cols:
                    hashers[name].update(row[name].encode())
            digests = (
                row[name] if row["is_whole"] else hashers[name].hexdigest()
                for name in hash_cols
            )
            yield 0, (conv_id, *digests, *totals)

    pre_shuffle_exprs = {
        name: F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)
        for name, text in hash_exprs.items()
    }
    projected_df = pieces_df.withColumns(pre_shuffle_exprs | sum_exprs).select(
        "conv_id", "piece", "is_whole", *hash_cols, *sum_cols
    )
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    return sorted_df.mapInArrow(
        lambda batches: _batch_by_size(compute_digests(_rows(batches)), schema),
        schema_ddl,
    )
