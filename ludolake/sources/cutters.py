"""Find safe split points in CSV and JSON files from blocks that are scanned in parallel and in any order.

Whether a block starts inside quotes is unknown when it is scanned, so its outline, a small summary, covers both
cases. A sequential pass over a file's outlines then propagates the actual parser state from block to block.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np

from ludolake.runtime import register_module_by_value

register_module_by_value(__name__)

_MAX_HEADER_BYTES = 2**20

_JSON_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_JSON_DELIMITER = np.array([code in b"[{}]," for code in range(256)])
_DEPTH_DELTA = np.array([(code in b"[{") - (code in b"}]") for code in range(256)])


class SplitPoint(NamedTuple):
    """An offset in a block, with the suffix that closes the previous page and the prefix that opens the next."""

    at: int
    closing: bytes
    opening: bytes
    records_before: int = 0


class PageSplitter(Protocol):
    """A strategy for splitting a file into pages, each of which is a small, self-contained file of the same format."""

    # Blocks and pages end in this delimiter. It is stripped from each page, and replaced by `ending` on the last one.
    boundary: str
    ending: bytes

    def outline(self, block: bytes, offset: int) -> list:
        """Summarize a block near this file offset for both initial states: outside quotes, then inside quotes."""

    def cuts(self, outlines: Iterable[list]) -> Iterator[SplitPoint | None]:
        """For each block of one file in order, yield a split point before its end, or None if it has none."""


class CsvRecordSplitter:
    """Splits delimited text at record boundaries, and repeats the header on every page.

    As in Python's `csv`, a quote opens a quoted field only at the start of a field. A stray quote, as in 5" disk,
    therefore does not affect how later quotes are paired.
    """

    boundary, ending = "\n", b"\n"

    def __init__(self, separator: str):
        quoted_pattern = rb'"(?<![^%b\n]")(?:[^"]++|"")*+"?' % re.escape(
            separator
        ).encode("ascii")
        self._quoted = re.compile(quoted_pattern)
        self._first_record = re.compile(
            rb'(?:\r?\n)*+((?:%b|[^"\n]++|")*+\n?)' % quoted_pattern
        )

    def outline(self, block: bytes, offset: int) -> list:
        return [
            self._outline(block, quote, offset < _MAX_HEADER_BYTES)
            for quote in (b"", b'"')
        ]

    def _outline(self, block: bytes, quote: bytes, may_contain_header: bool) -> tuple:
        masked = self._quoted.sub(b"_", quote + block)
        first_record = self._first_record.match(quote + block)
        record_count = masked.count(b"\n") - len(
            re.findall(rb"\n(?=\r?\n)", b"\n" + masked)
        )
        next_offset = first_record.end() - len(quote)
        header_part = (
            first_record[1].removeprefix(quote) if may_contain_header else None
        )
        return (
            not masked.endswith(b"\n"),
            record_count,
            next_offset if next_offset < len(block) else None,
            header_part,
        )

    def cuts(self, outlines: Iterable[list]) -> Iterator[SplitPoint | None]:
        in_quotes, total_records, header = False, 0, b""
        for outline in outlines:
            ends_in_quotes, record_count, next_offset, header_part = outline[in_quotes]
            if not total_records:
                if header_part is None:
                    raise ValueError(
                        "A file has no complete header in its first megabyte. Is a quote left open?"
                    )
                header += header_part
            offset, records_before = (
                (next_offset, total_records + 1) if in_quotes else (0, total_records)
            )
            yield (
                SplitPoint(offset, self.ending, header, records_before - 1)
                if records_before and offset is not None
                else None
            )
            in_quotes = ends_in_quotes
            total_records = total_records + record_count


class JsonEntrySplitter:
    """Splits one JSON document between the entries of arrays and objects that are nested at most `depth` deep.

    Brackets that are open at a split point are closed on one page and reopened with their keys on the next. Keys are
    repeated exactly, except that a key containing a comma may lose the text before that comma.
    """

    boundary, ending = ",", b""

    def __init__(self, depth: int):
        self._depth = depth

    def outline(self, block: bytes, offset: int) -> list:
        codes = np.frombuffer(_JSON_ESCAPE.sub(b"__", block), np.uint8)
        quote_parity = np.logical_xor.accumulate(codes == ord('"'))
        positions = np.flatnonzero(_IS_JSON_DELIMITER[codes])
        return [
            (
                bool(quote_parity[-1]) != in_quotes,
                *self._halves(
                    block, positions[quote_parity[positions] == in_quotes], in_quotes
                ),
            )
            for in_quotes in (False, True)
        ]

    def _halves(self, block: bytes, positions: np.ndarray, in_quotes: bool) -> tuple:
        """Given delimiter positions, find the shallowest offset after a comma and summarize the brackets on each side."""
        deltas = _DEPTH_DELTA[np.frombuffer(block, np.uint8)[positions]]
        comma_indices = np.flatnonzero((deltas == 0) & (positions < len(block) - 1))
        comma_depths = np.cumsum(deltas)[comma_indices]
        offset = None if in_quotes else 0
        split_index = len(positions) if in_quotes else 0
        if len(comma_indices) and (in_quotes or comma_depths.min() < 0):
            split_index = comma_indices[comma_depths.argmin()]
            offset = int(positions[split_index]) + 1

        def summarize_brackets(start: int, end: int) -> tuple[int, int, list[bytes]]:
            depths = np.cumsum(deltas[start:end])
            is_unclosed = (deltas[start:end] > 0) & (
                depths == np.minimum.accumulate(depths[::-1])[::-1]
            )
            openings = [
                get_opening(start + i)
                for i in np.flatnonzero(is_unclosed)[: self._depth]
            ]
            return -int(depths.min(initial=0)), int(is_unclosed.sum()), openings

        def get_opening(i: int) -> bytes:
            return (
                block[positions[i - 1] + 1 : positions[i] + 1]
                if i
                else b'",' * in_quotes + block[: positions[0] + 1]
            )

        return (
            summarize_brackets(0, split_index),
            offset,
            summarize_brackets(split_index, len(positions)),
        )

    def cuts(self, outlines: Iterable[list]) -> Iterator[SplitPoint | None]:
        def advance_state(
            num_closed: int, num_opened: int, openings: list[bytes]
        ) -> tuple[int, list[bytes]]:
            if num_closed > depth:
                raise ValueError("A JSON document closes more brackets than it opens.")
            return (
                depth - num_closed + num_opened,
                [*stack[: depth - num_closed], *openings][: self._depth],
            )

        in_quotes, depth, stack = False, 0, []
        for outline in outlines:
            in_quotes, before_split, offset, after_split = outline[in_quotes]
            depth, stack = advance_state(*before_split)
            closing = b"".join(
                b"]" if opening.endswith(b"[") else b"}" for opening in reversed(stack)
            )
            yield (
                SplitPoint(offset, closing, b"".join(stack))
                if offset is not None and 0 < depth <= self._depth
                else None
            )
            depth, stack = advance_state(*after_split)
