"""Split text files of any size into pages: small, self-contained files of the same format, stored one per row.

Spark's text source distributes a file's splits across tasks, which group them into blocks and compute an outline
(a structural summary) of each. A `PageSplitter` uses these outlines, one row per block, to find page boundaries. Only
pages that span blocks are shuffled, and no task ever buffers more than one block plus the longest record.
"""

import pickle
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise, tee
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.operators.shape import as_struct
from ludolake.operators.skew import broadcast_if_small
from ludolake.runtime import (
    checkpointed,
    register_module_by_value,
    materialize_as_parquet,
)
from ludolake.sources.cutters import PageSplitter
from ludolake.sources.formats import FileFormat

register_module_by_value(__name__)

BLOCK_BYTES = 2**19
LINE_SCHEMA = "line string"

_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], 2**42
)

_BLOCK_SCHEMA = (
    "file string, split long, number int, size int, outline binary, data binary"
)
_FRAGMENT_SCHEMA = """
    block long, page long, place int, start int, end int, opening binary, closing binary, records_before long,
    is_whole boolean"""
_PAGE_SCHEMA = "file string, page long, records_before long, content binary"

# These rows are large. Keep row groups small because a reader buffers several copies of one at a time, and disable
# statistics because a writer would retain the min and max values of every row group until the file is closed.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "4",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_FRAGMENTS_PER_BATCH = 1000


class _Fragment(NamedTuple):
    """A block's byte range from `start` to `end`, with its prefix, suffix and position (`place`) within a page."""

    block: dict
    page: int
    place: int
    start: int
    end: int
    opening: bytes = b""
    closing: bytes = b""
    records_before: int = 0
    is_whole: bool = False

    def continued_in(self, block: dict, end: int) -> "_Fragment":
        return _Fragment(
            block, self.page, self.place + 1, 0, end, records_before=self.records_before
        )

    def closed_by(self, closing: bytes) -> "_Fragment":
        return self._replace(
            end=self.end - 1, closing=closing, is_whole=self.place == 0
        )


def build_line_format(splitter: PageSplitter) -> FileFormat:
    """Return the text format used with `LINE_SCHEMA` to read files for paging. Compressed files are supported."""
    return FileFormat(
        "text", {"lineSep": splitter.boundary, "recursiveFileLookup": True}
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_line_buffers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield `(file, split, buffer)` for each group of consecutive lines from the same file split."""
    for files, splits, lines in (batch.columns for batch in batches):
        is_new_split = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        _, offsets, data = lines.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_new_split) + 1), len(lines)]
        ):
            yield files[start].as_py(), splits[start].as_py(), data[
                offsets[start] : offsets[end]
            ]


def _merge_into_blocks(
    chunks: Iterable[pa.Buffer], boundary: bytes, block_bytes: int
) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += memoryview(chunk)
        while end := buffer.find(boundary, block_bytes - 1) + 1:
            yield bytes(buffer[:end])
            del buffer[:end]
    if buffer:
        yield bytes(buffer)


def _iter_outlined_blocks(
    batches: Iterable[pa.RecordBatch], splitter: PageSplitter, block_bytes: int
) -> Iterator[dict]:
    for (file, split), group in groupby(_iter_line_buffers(batches), itemgetter(0, 1)):
        for index, data in enumerate(
            _merge_into_blocks(
                map(itemgetter(2), group), splitter.boundary.encode(), block_bytes
            )
        ):
            outline = pickle.dumps(splitter.outline(data, split + index * block_bytes))
            yield {
                "file": file,
                "split": split,
                "number": index,
                "size": len(data),
                "outline": outline,
                "data": data,
            }


def _iter_fragments(
    blocks: Iterable[dict], splitter: PageSplitter
) -> Iterator[_Fragment]:
    """Yield all fragments of a single file. The blocks must be in file order."""
    blocks, blocks_copy = tee(blocks)
    pending = None
    for block, cut in zip(
        blocks, splitter.cuts(pickle.loads(block["outline"]) for block in blocks_copy)
    ):
        if head_size := block["size"] if cut is None else cut.at:
            if pending:
                yield pending
            pending = (
                pending.continued_in(block, head_size)
                if pending
                else _Fragment(block, 0, 0, 0, head_size)
            )
        if cut is not None:
            yield pending.closed_by(cut.closing)
            pending = _Fragment(
                block,
                pending.page + 1,
                0,
                cut.at,
                block["size"],
                cut.opening,
                b"",
                cut.records_before,
            )
    yield pending.closed_by(splitter.ending)


def _with_file_metadata(lines: DataFrame, splitter: PageSplitter) -> DataFrame:
    terminated_line = F.concat("line", F.lit(splitter.boundary)).cast("binary")
    return lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        terminated_line.alias("line"),
    )


def _plan_fragments(blocks: DataFrame, splitter: PageSplitter) -> DataFrame:
    """Compute the fragments, omitting those where a full block is a file's entire first page, as in all small files."""
    schema = to_arrow_schema(as_struct(_FRAGMENT_SCHEMA))

    def is_default(frag: _Fragment) -> bool:
        return frag == _Fragment(frag.block, 0, 0, 0, frag.block["size"]).closed_by(
            splitter.ending
        )

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            frag
            for _, group in groupby(_rows(batches), itemgetter("file"))
            for frag in _iter_fragments(group, splitter)
        )
        rows = (
            (frag.block["block"], *frag[1:])
            for frag in fragments
            if not is_default(frag)
        )
        for batch_rows in batched(rows, _FRAGMENTS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    sorted_blocks = (
        blocks.drop("data")
        .repartition("file")
        .sortWithinPartitions("file", "split", "number")
    )
    return checkpointed(sorted_blocks.mapInArrow(plan_partition, _FRAGMENT_SCHEMA))


def build_blocks(
    lines: DataFrame, splitter: PageSplitter, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group lines read with `build_line_format` into blocks with outlines. Supports batch and streaming input."""
    schema = to_arrow_schema(as_struct(_BLOCK_SCHEMA))

    def to_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_outlined_blocks(batches, splitter, block_bytes):
            yield pa.RecordBatch.from_pylist([block], schema)

    return _with_file_metadata(lines, splitter).mapInArrow(
        to_block_batches, _BLOCK_SCHEMA
    )


def build_pages(blocks: DataFrame, splitter: PageSplitter) -> DataFrame:
    """Assemble a batch of complete files' blocks into pages: `file`, 0-based `page`, `records_before` and `content`.

    The files are scanned only once. Their blocks are materialized in the shared scratch directory, because a second
    scan would split the files differently if the cluster had scaled down in the meantime.
    """
    blocks = materialize_as_parquet(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "blocks",
        _SMALL_ROW_GROUP_OPTIONS,
    )
    planned_blocks = blocks.join(
        broadcast_if_small(_plan_fragments(blocks, splitter)), "block", "left"
    )
    planned_content = F.concat(
        "opening",
        F.substring("data", F.col("start") + 1, F.col("end") - F.col("start")),
        "closing",
    )
    default_content = F.concat(
        F.substring("data", 1, F.col("size") - 1), F.lit(splitter.ending)
    )
    page_keys = ["file", "page", "records_before"]
    fragments = planned_blocks.fillna(
        {"page": 0, "records_before": 0, "is_whole": True}
    ).select(
        *page_keys,
        "place",
        "is_whole",
        F.coalesce(planned_content, default_content).cast("string").alias("content"),
    )
    # A window buffers one page at a time. An aggregation would buffer over a hundred, in memory that cannot spill.
    page_window = (
        Window.partitionBy(page_keys)
        .orderBy("place")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    with_parts = fragments.where("NOT is_whole").withColumn(
        "parts", F.collect_list("content").over(page_window)
    )
    multi_block_pages = with_parts.where("place = 0").select(
        *page_keys, F.array_join("parts", "")
    )
    return (
        fragments.where("is_whole")
        .select(*page_keys, "content")
        .union(multi_block_pages)
    )


def create_no_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, except that it reads each file as a single split."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _NO_FILE_SPLIT_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def build_streaming_pages(
    lines: DataFrame, splitter: PageSplitter, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build the same rows as `build_pages` for a stateful stream, which cannot scan a micro-batch twice.

    The lines must be read with a session from `create_no_split_session`. A single task processes each file, but it
    still buffers only one page at a time.
    """
    schema = to_arrow_schema(as_struct(_PAGE_SCHEMA))

    def detach_data(
        blocks: Iterable[dict], block_data: dict[int, bytes]
    ) -> Iterator[dict]:
        """Move the bytes to `block_data`. Only the last two blocks' bytes are needed, but `tee` retains dozens."""
        for block in blocks:
            if block["split"]:
                raise ValueError(
                    f"{block['file']} was split, so it cannot be paged in turn."
                )
            block_data.pop(block["number"] - 2, None)
            block_data[block["number"]] = block.pop("data")
            yield block

    def to_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, blocks in groupby(
            _iter_outlined_blocks(batches, splitter, block_bytes), itemgetter("file")
        ):
            block_data = {}
            fragments = _iter_fragments(detach_data(blocks, block_data), splitter)
            for page_key, group in groupby(
                fragments, attrgetter("page", "records_before")
            ):
                parts = (
                    frag.opening
                    + block_data[frag.block["number"]][frag.start : frag.end]
                    + frag.closing
                    for frag in group
                )
                yield pa.record_batch(
                    list(zip((file, *page_key, b"".join(parts)))), schema=schema
                )

    pages = _with_file_metadata(lines, splitter).mapInArrow(
        to_page_batches, _PAGE_SCHEMA
    )
    return pages.withColumn("content", F.col("content").cast("string"))
