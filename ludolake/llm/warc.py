"""Write pages as WARC files (ISO 28500) and list the records in WARC files, including corrupt ones.

In a DataFrame, each archive is a row with its name, `archive`, and its bytes, `content`, which must be under 2 GiB.
Files of any size can be scanned directly from storage, one block at a time.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, islice
from posixpath import relpath
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.corpus import sanitize_text
from ludolake.operators.shape import create_empty_df
from ludolake.runtime import get_shuffle_partitions
from ludolake.sources.filesystem import exists, qualify_path

SOUND = "sound"
BAD_DIGEST = "bad_digest"
UNREADABLE = "unreadable"
BLOCK_BYTES = 8 * 2**20

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_MAX_RECORD_START_BYTES = len(b"WARC/1.1\r\n")
_STEP, _CAREFUL_STEP = 2**14, 64
_SPANS_PER_BATCH = 10_000
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class Span(NamedTuple):
    """A byte range in an archive: either one stored record or the unreadable bytes between two records.

    If a gzip member contains more than a single record, `offset` is the offset of the member and `inflated_offset` is
    the span's position within it. The length and hash then refer to the decompressed bytes.
    """

    offset: int
    length: int
    sha256: bytes
    state: str
    record_id: str | None
    target_uri: str | None
    inflated_offset: int | None = None


_SPAN_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.binary(),
    pa.string(),
    pa.string(),
    pa.string(),
    pa.int64(),
)
_SPANS = """
    archive string, offset long, length long, sha256 binary, state string, record_id string, target_uri string,
    inflated_offset long"""


class FileBytes:
    """A sliceable, bytes-like view of an open file that buffers only the most recently read block."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = BLOCK_BYTES):
        self._file = file
        self._size = file.size()
        self._block_bytes = block_bytes
        self._start, self._block = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> memoryview:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._block):
            read_size = min(max(stop - start, self._block_bytes), self._size - start)
            self._start, self._block = start, memoryview(
                self._file.read_at(read_size, start)
            )
        return self._block[start - self._start : stop - self._start]


Content = memoryview | FileBytes


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", directory))


def build_resource_record(
    page_id: int, url: str, html: str, captured_at: datetime
) -> bytes:
    """Serialize a page as an uncompressed record. The ID is derived from the content, so output is deterministic."""
    block = html.encode()
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode().rstrip("=")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS) or f"urn:page:{page_id}",
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def archive_pages(
    pages: DataFrame, captured_at: datetime, archive_bytes: int = 64 * 2**20
) -> DataFrame:
    """Pack `(page_id, url, html)` rows into archives of about `archive_bytes`, with one gzip member per record.

    No shuffle is needed, and each archive is named by its content hash. Null HTML is stored as an empty page, a null
    or empty URL becomes `urn:page:<id>`, and rows are not deduplicated.
    """

    def to_archive_batch(content: bytearray) -> pa.RecordBatch:
        name = f"pages-{hashlib.sha256(content).hexdigest()[:32]}.warc.gz"
        return pa.record_batch({"archive": [name], "content": [bytes(content)]})

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = bytearray()
        for batch in batches:
            for page in zip(*batch.columns):
                record = build_resource_record(
                    *(value.as_py() for value in page), captured_at
                )
                content += zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_FORMAT)
                if len(content) >= archive_bytes:
                    yield to_archive_batch(content)
                    content = bytearray()
        if content:
            yield to_archive_batch(content)

    valid_df = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id", sanitize_text("url"), sanitize_text("html")
    )
    return valid_df.mapInArrow(build_archives, "archive string, content binary")


def write_archives(archives: DataFrame, directory: str) -> int:
    """Write each archive under its name to a shared directory (path or URI) and return the number written.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(directory)
        filesystem.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["archive"])

    return (
        archives.select("archive", "content")
        .dropna()
        .mapInArrow(write_partition, "archive string")
        .count()
    )


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read non-empty `.warc` and `.warc.gz` files, naming each by its relative path.

    Returns an empty DataFrame if the directory does not exist.
    """
    if not exists(spark, directory):
        return create_empty_df(spark, "archive string, content binary")
    files_df = spark.read.format("binaryFile").load(
        directory, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    relative_path = F.substr(
        "path", F.lit(len(qualify_path(spark, directory).rstrip("/")) + 2)
    )
    return files_df.select(relative_path.alias("archive"), "content")


class _GzipMember:
    """A file-like view of the recoverable decompressed bytes of the gzip member at an offset.

    Only the last block is buffered; earlier blocks are rebuilt from saved decompressor state. `end` is None if the
    member is corrupt or truncated.
    """

    def __init__(self, content: Content, offset: int):
        self._content = content
        self._block_starts = []
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        while not self._block_starts or len(self._last_block) == BLOCK_BYTES:
            self._block_starts.append((decompressor, offset))
            self._last_block, decompressor, offset = self._inflate_block(
                decompressor, offset
            )
        self.end = offset if decompressor.eof else None

    def _inflate_block(
        self, start_state, start_offset: int, chunk_bytes: int = _STEP
    ) -> tuple:
        decompressor = start_state.copy()
        offset = start_offset
        block = bytearray()
        try:
            while len(block) < BLOCK_BYTES and not decompressor.eof:
                chunk = self._content[offset : offset + chunk_bytes]
                block += decompressor.decompress(chunk, BLOCK_BYTES - len(block))
                offset += len(chunk) - len(
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                if not chunk:
                    break
        except zlib.error:
            # All output from a failing chunk is lost, so retry with smaller chunks to recover more data.
            if chunk_bytes > _CAREFUL_STEP:
                return self._inflate_block(start_state, start_offset, _CAREFUL_STEP)
        return block, decompressor, offset

    def size(self) -> int:
        return (len(self._block_starts) - 1) * BLOCK_BYTES + len(self._last_block)

    def read_at(self, num_bytes: int, start: int) -> memoryview:
        first_block, skip_bytes = divmod(start, BLOCK_BYTES)
        states = self._block_starts[
            first_block : (start + num_bytes - 1) // BLOCK_BYTES + 1
        ]
        return memoryview(b"".join(self._inflate_block(*state)[0] for state in states))[
            skip_bytes : skip_bytes + num_bytes
        ]

    def inflated(self) -> Content:
        return (
            memoryview(self._last_block)
            if len(self._block_starts) == 1
            else FileBytes(self)
        )


def _iter_chunks(content: Content, start: int, end: int) -> Iterator[memoryview]:
    return (
        content[offset : min(offset + _STEP, end)]
        for offset in range(start, end, _STEP)
    )


def _compute_digest(algorithm: str, chunks: Iterable[memoryview]) -> bytes:
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
    return hasher.digest()


def _digest_matches(expected_digest: str, chunks: Iterable[memoryview]) -> bool:
    """Verify a base32 or hex digest. Returns True if the digest is missing or its algorithm is unsupported."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return True
    digest = _compute_digest(algorithm, chunks)
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _match_header(content: Content, start: int) -> re.Match | None:
    """Match a WARC header at `start`, doubling the lookahead until it includes a blank line."""
    size = _STEP
    while not (header := _HEADER.match(lookahead := content[start : start + size])):
        if (
            len(lookahead) < size
            or lookahead[:5] != b"WARC/"
            or _BLANK_LINE in bytes(lookahead)
        ):
            break
        size *= 2
    return header


def _build_span(
    content: Content,
    start: int,
    end: int,
    state: str = UNREADABLE,
    *identifiers: str | None,
) -> Span:
    return Span(
        start,
        end - start,
        _compute_digest("sha256", _iter_chunks(content, start, end)),
        state,
        *identifiers or (None, None),
    )


def _read_record(
    content: Content, offset: int
) -> tuple[int, str, str | None, str | None] | None:
    """Return the end offset, state, ID and target URI of the uncompressed record at `offset`, if there is one."""
    if not (header := _match_header(content, offset)):
        return None
    lines = (
        line.partition(":")
        for line in bytes(header[1]).decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_start = offset + header.end()
    block_end = block_start + int(fields["content-length"])
    if content[block_end : block_end + len(_BLANK_LINE)] != _BLANK_LINE:
        return None
    is_digest_valid = _digest_matches(
        fields.get("warc-block-digest", ""),
        _iter_chunks(content, block_start, block_end),
    )
    state = SOUND if is_digest_valid else BAD_DIGEST
    return (
        block_end + len(_BLANK_LINE),
        state,
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
    )


def _read_member(content: Content, offset: int) -> tuple[Iterable[Span], int | None]:
    """Return the spans and end offset of the gzip member at `offset`.

    The end offset is None if the member is corrupt or has no records. Spans are still recovered from a corrupt member
    if it has at least two readable records.
    """
    member = _GzipMember(content, offset)
    inflated = member.inflated()
    if (
        member.end
        and (first_record := _read_record(inflated, 0))
        and first_record[0] == len(inflated)
    ):
        return [_build_span(content, offset, member.end, *first_record[1:])], member.end
    spans = (
        span._replace(offset=offset, inflated_offset=span.offset)
        for span in iter_spans(inflated, is_inflated=True)
    )
    # Unreadable spans are never adjacent, so the first four spans are enough to tell whether there are two records.
    first_spans = list(islice(spans, 4))
    if sum(span.state != UNREADABLE for span in first_spans) < (1 if member.end else 2):
        return (), None
    return chain(first_spans, spans), member.end


def _find_next_record_start(content: Content, offset: int) -> int | None:
    """Return the position of the first gzip or WARC signature at or after `offset`, if there is one."""
    for chunk_start in range(offset, len(content), _STEP):
        if match := _RECORD_START.search(
            content[chunk_start : chunk_start + _STEP + _MAX_RECORD_START_BYTES]
        ):
            return chunk_start + match.start()
    return None


def iter_spans(content: Content, is_inflated: bool = False) -> Iterator[Span]:
    """Yield spans covering every byte of an archive, resuming at the next readable record after corrupt data."""
    last_end = search_from = 0
    while (candidate := _find_next_record_start(content, search_from)) is not None:
        spans, end = (), None
        if content[candidate : candidate + len(_GZIP_MAGIC)] != _GZIP_MAGIC:
            if record := _read_record(content, candidate):
                spans = [_build_span(content, candidate, *record)]
                end = record[0]
        elif not is_inflated:
            spans, end = _read_member(content, candidate)
        if end and last_end < candidate:
            yield _build_span(content, last_end, candidate)
        yield from spans
        last_end = end or last_end
        search_from = end or candidate + 1
    if last_end < len(content) or not content:
        yield _build_span(content, last_end, len(content))


def _iter_span_batches(name: pa.Scalar, content: Content) -> Iterator[pa.RecordBatch]:
    for spans in batched(iter_spans(content), _SPANS_PER_BATCH):
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*spans), _SPAN_TYPES)
        ]
        yield pa.record_batch(
            [pa.repeat(name, len(spans)), *columns], ["archive", *Span._fields]
        )


def list_spans(archives: DataFrame) -> DataFrame:
    """Return one row per span, with `archive` and the fields of `Span`.

    Supports uncompressed files and gzip members with any number of records. Empty or null content produces one
    zero-length unreadable span. Rows with a null archive name are skipped.
    """

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _iter_span_batches(
                    name, memoryview(content.as_buffer() or b"").cast("B")
                )

    valid_df = archives.filter(F.col("archive").isNotNull()).select(
        "archive", F.coalesce("content", F.lit(b""))
    )
    return valid_df.mapInArrow(scan_archives, _SPANS)


def list_file_spans(
    spark: SparkSession, directory: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the same rows as `list_spans` for the archives under a shared directory (absolute path or URI).

    Archives are named by their relative path. Files, members and records can be any size, since each task keeps only
    a few blocks in memory. Returns an empty DataFrame if the directory does not exist.
    """

    def expand_directories(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(directory)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for entry in batch.to_pylist():
                if not entry["is_file"]:
                    selector = FileSelector(
                        f"{root.rstrip('/')}/{entry['archive']}", True, recursive
                    )
                    file_infos = filesystem.get_file_info(selector)
                    names = [relpath(info.path, root) for info in file_infos]
                    yield pa.record_batch(
                        [names, [info.is_file for info in file_infos]],
                        schema=batch.schema,
                    )

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(directory)
        for batch in batches:
            for name in batch["archive"]:
                with filesystem.open_input_file(f"{root.rstrip('/')}/{name}") as file:
                    yield from _iter_span_batches(name, FileBytes(file, block_bytes))

    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS archive", "false AS is_file"
    )
    for recursive in (False, True):
        listing_df = entries_df.mapInArrow(
            partial(expand_directories, recursive=recursive),
            entries_df.schema.toNullable(),
        )
        entries_df = listing_df.repartition(get_shuffle_partitions(spark))
    return entries_df.filter(
        F.col("is_file") & F.col("archive").rlike(r"\.warc(?:\.gz)?\z")
    ).mapInArrow(scan_files, _SPANS)
