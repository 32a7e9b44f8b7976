"""Tests for WARC archiving and fixity audits, using synthetic pages and deliberately corrupted archives."""

import gzip
import random
import tracemalloc
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ludolake.llm import queries
from ludolake.llm.fixity import (
    MerkleTreeShape,
    audit_folders,
    audit_replicas,
    build_merkle_levels,
    find_mismatched_spans,
)
from ludolake.llm.warc import (
    FileBytes,
    archive_pages,
    list_file_spans,
    list_spans,
    read_archives,
    build_resource_record,
    iter_spans,
    write_archives,
)
from ludolake.operators.shape import union_labelled
from tests.llm.samples import generate_text, with_conflicting_columns

ARCHIVE_SCHEMA = "archive string, content binary"
RECORD_TIMESTAMP = datetime(2024, 5, 6, tzinfo=UTC)
RECORDS = [
    build_resource_record(
        page_id,
        f"http://x.test/{page_id}",
        generate_text(page_id, 40),
        RECORD_TIMESTAMP,
    )
    for page_id in range(200)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]
MEMBER_OFFSETS = list(accumulate(map(len, GZIP_MEMBERS), initial=0))
ARCHIVE_CONTENT = b"".join(GZIP_MEMBERS)


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def extract_findings(rows) -> set:
    return {
        (row.archive, row.replica, row.finding, row.target_uri, row.repair_from)
        for row in rows
        if row.finding
    }


def test_pages_round_trip_through_archive_files(spark, table, tmp_path):
    pages = [
        (1, "http://x.test/é a\r\nInjected: 1", "<p>é</p>"),
        (2, None, None),
        (3, "http://x.test/", RECORDS[0].decode()),
        (4, "http://x.test/long", generate_text(1, 300_000)),
        (5, "u", ""),
        (5, "u", ""),
    ]
    pages_df = with_conflicting_columns(
        table("page_id long, url string, html string", *pages, (None, "u", "h"))
    ).coalesce(1)
    assert (
        write_archives(
            archive_pages(pages_df, RECORD_TIMESTAMP, archive_bytes=10_000),
            str(tmp_path),
        )
        == 2
    )
    archives_df = read_archives(spark, str(tmp_path))
    contents = dict(archives_df.collect())
    spans = list_spans(archives_df).collect()
    records = [
        gzip.decompress(contents[span.archive][span.offset : span.offset + span.length])
        for span in spans
    ]
    payloads = [record.split(b"\r\n\r\n", 1)[1][:-4].decode() for record in records]
    assert sorted(payloads) == sorted(html or "" for *_, html in pages)
    assert {span.state for span in spans} == {"sound"}
    assert {"urn:page:2", "http://x.test/%C3%A9%20a%0D%0AInjected:%201"} < {
        span.target_uri for span in spans
    }


@settings(deadline=None)
@given(st.booleans(), st.integers(0, 3000), st.integers(0, 600), st.binary(max_size=40))
def test_spans_cover_every_byte_and_reading_resumes_after_corruption(
    compressed, offset, n_deleted, garbage
):
    parts = (GZIP_MEMBERS if compressed else RECORDS)[:20]
    original = b"".join(parts)
    content = original[:offset] + garbage + original[offset + n_deleted :]
    spans = list(iter_spans(memoryview(content)))
    assert [*(span.offset for span in spans), len(content)] == [
        0,
        *accumulate(span.length for span in spans),
    ]
    assert sum(span.state == "sound" for span in spans) >= 17
    assert (
        list(iter_spans(FileBytes(pa.BufferReader(content), block_bytes=100))) == spans
    )


def test_finds_record_with_long_header_after_variable_length_garbage():
    record = build_resource_record(
        1, "http://x.test/" + "a" * 100_000, "page", RECORD_TIMESTAMP
    )
    for garbage_size in (*range(2**14 - 12, 2**14 + 12), 100_000):
        spans = iter_spans(
            FileBytes(pa.BufferReader(bytes(garbage_size) + record), block_bytes=100)
        )
        assert [(span.length, span.state) for span in spans] == [
            (garbage_size, "unreadable"),
            (len(record), "sound"),
        ]


def test_block_reads_and_in_memory_reads_return_same_spans(spark, table, tmp_path):
    contents = {
        "a b%20é.warc.gz": flip_bit(ARCHIVE_CONTENT, 5000),
        "plain.warc": b"".join(RECORDS)[:-9],
        "empty.warc": b"",
    }
    for name, content in (contents | {"notes.txt": ARCHIVE_CONTENT}).items():
        (tmp_path / name).write_bytes(content)
    spans_df = list_file_spans(spark, str(tmp_path), block_bytes=1000)
    assert sorted(spans_df.collect()) == sorted(
        list_spans(table(ARCHIVE_SCHEMA, *contents.items())).collect()
    )


def test_locates_missing_record_beyond_2_gib(spark, tmp_path):
    large_offset = 2**31 + 5
    folders = {name: tmp_path / name for name in ("whole", "cut")}
    for name, folder in folders.items():
        folder.mkdir()
        with open(folder / "x.warc.gz", "wb") as file:
            file.write(GZIP_MEMBERS[0])
            if name == "whole":
                # Seeking past the end creates a sparse file, so the gap uses no disk space.
                file.seek(large_offset)
                file.write(GZIP_MEMBERS[1])
    rows = audit_folders(
        spark, {name: str(folder) for name, folder in folders.items()}
    ).collect()
    assert sorted(
        (row.replica, row.n_records, row.finding, row.offset) for row in rows
    ) == [
        ("cut", 1, "missing", large_offset),
        ("whole", 2, "unreadable", MEMBER_OFFSETS[1]),
    ]


def test_locates_each_corruption_type(table):
    uncompressed = b"".join(RECORDS[:3])
    forged_member = gzip.compress(
        build_resource_record(7, "http://x.test/forged", "other", RECORD_TIMESTAMP)
    )
    cases = {
        "intact": (ARCHIVE_CONTENT, ARCHIVE_CONTENT),
        "flip": (ARCHIVE_CONTENT, flip_bit(ARCHIVE_CONTENT, MEMBER_OFFSETS[150] + 50)),
        "hole": (
            ARCHIVE_CONTENT,
            ARCHIVE_CONTENT[: MEMBER_OFFSETS[3]] + ARCHIVE_CONTENT[MEMBER_OFFSETS[4] :],
        ),
        "plain": (uncompressed, flip_bit(uncompressed, len(uncompressed) - 10)),
        "forged": (ARCHIVE_CONTENT, ARCHIVE_CONTENT + forged_member),
        "reordered": (
            GZIP_MEMBERS[0] + GZIP_MEMBERS[1],
            GZIP_MEMBERS[1] + GZIP_MEMBERS[0],
        ),
        "null": (GZIP_MEMBERS[0], None),
        "shared": (ARCHIVE_CONTENT[:-1], ARCHIVE_CONTENT[:-1]),
    }
    reference_df = table(
        ARCHIVE_SCHEMA,
        *((name, pair[0]) for name, pair in cases.items()),
        ("absent", GZIP_MEMBERS[9]),
        (None, b""),
    )
    corrupt_df = table(
        ARCHIVE_SCHEMA,
        *((name, pair[1]) for name, pair in cases.items()),
        ("intact", ARCHIVE_CONTENT),
    )
    rows = audit_replicas(
        {
            "a": with_conflicting_columns(reference_df),
            "b": corrupt_df,
            "c": reference_df,
        },
        MerkleTreeShape(1024, 128),
    ).collect()
    assert extract_findings(rows) == {
        ("flip", "b", "unreadable", None, None),
        ("flip", "b", "missing", "http://x.test/150", "a"),
        ("hole", "b", "missing", "http://x.test/3", "a"),
        ("plain", "b", "bad_digest", "http://x.test/2", None),
        ("plain", "b", "missing", "http://x.test/2", "a"),
        ("forged", "b", "outvoted", "http://x.test/forged", None),
        ("null", "b", "unreadable", None, None),
        ("null", "b", "missing", "http://x.test/0", "a"),
        ("absent", "b", "missing", "http://x.test/9", "a"),
    }
    assert {
        (row.offset, row.length)
        for row in rows
        if row.archive == "flip" and row.finding
    } == {(MEMBER_OFFSETS[150], len(GZIP_MEMBERS[150]))}
    assert {
        (row.archive, row.n_records, row.n_damaged) for row in rows if row.roots_agree
    } == {("intact", 200, 0), ("shared", 199, 1)}


def test_reads_multi_record_gzip_member_in_bounded_memory():
    records = [
        *RECORDS[:3],
        build_resource_record(
            1, "http://x.test/huge", "a" * 100_000_000, RECORD_TIMESTAMP
        ),
        b"junk",
        RECORDS[4],
    ]
    content = memoryview(
        GZIP_MEMBERS[0] + gzip.compress(b"".join(records), 1) + GZIP_MEMBERS[1]
    )
    tracemalloc.start()
    first, *inner, last = iter_spans(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 80_000_000
    assert (first.inflated_offset, last.offset + last.length) == (None, len(content))
    assert [
        (span.offset, span.inflated_offset, span.length, span.state == "sound")
        for span in inner
    ] == [
        (MEMBER_OFFSETS[1], start, len(record), record != b"junk")
        for start, record in zip(accumulate(map(len, records), initial=0), records)
    ]


def test_recovers_leading_records_from_truncated_gzip_member():
    content = gzip.compress(b"".join(RECORDS))
    all_spans, (*recovered, _, last_span) = (
        list(iter_spans(memoryview(data))) for data in (content, content[:-5000])
    )
    assert len(recovered) > 100 and recovered == all_spans[: len(recovered)]
    assert (last_span.state, last_span.offset, last_span.length) == (
        "unreadable",
        0,
        len(content) - 5000,
    )


def test_locates_corruption_in_shared_member_or_subfolder_and_ties_have_no_repair_source(
    spark, tmp_path
):
    uncompressed = b"".join(RECORDS[:50])
    start = len(b"".join(RECORDS[:30]))
    cases = {
        "one.warc.gz": (
            gzip.compress(uncompressed),
            gzip.compress(flip_bit(uncompressed, start + len(RECORDS[30]) - 10)),
        ),
        "seg/a b/n.warc": (RECORDS[1], flip_bit(RECORDS[1], len(RECORDS[1]) - 10)),
        "seg/tie.warc": (RECORDS[2], RECORDS[2].replace(b"x.test/2", b"y.test/2")),
    }
    for name, contents in cases.items():
        for replica, content in zip("ab", contents):
            (tmp_path / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / name).write_bytes(content)
    rows = audit_folders(
        spark, {replica: f"{tmp_path}/{replica}/" for replica in "ab"}
    ).collect()
    assert extract_findings(rows) == {
        ("one.warc.gz", "b", "bad_digest", "http://x.test/30", None),
        ("one.warc.gz", "b", "missing", "http://x.test/30", "a"),
        ("seg/a b/n.warc", "b", "bad_digest", "http://x.test/1", None),
        ("seg/a b/n.warc", "b", "missing", "http://x.test/1", "a"),
        ("seg/tie.warc", "a", "disputed", "http://x.test/2", None),
        ("seg/tie.warc", "b", "disputed", "http://y.test/2", None),
    }
    assert {
        (row.offset, row.inflated_offset)
        for row in rows
        if row.target_uri == "http://x.test/30"
    } == {(0, start)}
    assert {
        row.archive for row in read_archives(spark, f"{tmp_path}/a/").collect()
    } == cases.keys()


def test_merkle_audit_matches_record_level_comparison(table):
    rng = random.Random(2)
    stored_ids = {
        (archive, replica): {
            page_id for page_id in range(200) if rng.random() > loss_rate
        }
        for archive, loss_rate in (("whole", 0), ("nicked", 0.01), ("riddled", 0.3))
        for replica in "abc"
    }
    expected = set()
    for archive, replica in stored_ids:
        for page_id in range(200):
            present_in = [
                name for name in "abc" if page_id in stored_ids[archive, name]
            ]
            uri = f"http://x.test/{page_id}"
            if present_in == [replica]:
                expected.add((archive, replica, "outvoted", uri, None))
            elif len(present_in) == 2 and replica not in present_in:
                expected.add((archive, replica, "missing", uri, present_in[0]))
    files = {
        key: b"".join(GZIP_MEMBERS[page_id] for page_id in sorted(page_ids))
        for key, page_ids in stored_ids.items()
    }
    replicas = {
        name: table(
            ARCHIVE_SCHEMA, *((key[0], files[key]) for key in files if key[1] == name)
        )
        for name in "abc"
    }
    assert (
        extract_findings(audit_replicas(replicas, MerkleTreeShape(1024, 256)).collect())
        == expected
    )


def test_identical_mirror_of_all_pages_has_no_findings(spark, corpus):
    rows = queries.mirror_audit(spark, corpus).collect()
    assert {(row.roots_agree, row.n_damaged, row.finding) for row in rows} == {
        (True, 0, None)
    }
    assert (
        sum(row.n_records for row in rows)
        == 2 * queries.read_table(spark, corpus, "pages").count()
    )


def test_merkle_diff_returns_only_corrupted_range(table):
    contents = {
        "a": ARCHIVE_CONTENT,
        "b": flip_bit(ARCHIVE_CONTENT, MEMBER_OFFSETS[77] + 50),
    }
    spans_by_replica = {
        name: list_spans(table(ARCHIVE_SCHEMA, ("x", content)))
        for name, content in contents.items()
    }
    spans_df = union_labelled(spans_by_replica, "replica")
    shape = MerkleTreeShape(1024, 8)
    mismatched_spans = find_mismatched_spans(
        build_merkle_levels(spans_df, shape), 2, shape
    ).collect()
    assert {span.offset // 1024 for span in mismatched_spans} == {
        MEMBER_OFFSETS[77] // 1024
    }


def test_empty_replicas(spark, table, tmp_path):
    assert (
        write_archives(
            archive_pages(
                table("page_id long, url string, html string"), RECORD_TIMESTAMP
            ),
            str(tmp_path),
        )
        == 0
    )
    assert (
        audit_replicas(
            {"a": table(ARCHIVE_SCHEMA), "b": read_archives(spark, f"{tmp_path}/none")}
        ).collect()
        == []
    )
    assert (
        audit_folders(spark, {"a": str(tmp_path), "b": f"{tmp_path}/none"}).collect()
        == []
    )
