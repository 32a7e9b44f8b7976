"""Bounded edit distance using Spark built-in functions and the banded bit-vector algorithm (Hyyrö, 2003).

Strings are encoded as UTF-32 bytes for constant-time access to any character.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.nesting import let

MAX_EDIT_DISTANCE = 30

_CHARACTER_BYTES = 4
_PADDING_CHARACTER = b"\xff" * _CHARACTER_BYTES


def utf32_substring(
    encoded: Column, offset: Column | int, length: Column | int
) -> Column:
    """Return up to `length` characters of UTF-32 text, starting at the zero-based character `offset`."""
    return F.substring(
        encoded, offset * _CHARACTER_BYTES + 1, length * _CHARACTER_BYTES
    )


def _utf32_length(encoded: Column) -> Column:
    return F.shiftright(F.octet_length(encoded), 2)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _common_affix_length(
    max_length: Column, matches: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for the common affix length. `matches(offset, length)` tests whether a range is equal."""

    def extend(matched: Column, exponent: Column) -> Column:
        step = _bit_mask(exponent).cast("int")
        return F.when(
            (step <= max_length - matched) & matches(matched, step), matched + step
        ).otherwise(matched)

    return F.aggregate(
        F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        extend,
    )


def _strip_common_affixes(a: Column, b: Column) -> Column:
    """Strip the common prefix and suffix from both strings, which does not change their edit distance."""
    min_length = F.least(_utf32_length(a), _utf32_length(b))

    def prefix_matches(offset: Column, length: Column) -> Column:
        return utf32_substring(a, offset, length) == utf32_substring(b, offset, length)

    def suffix_matches(offset: Column, length: Column) -> Column:
        return utf32_substring(
            a, _utf32_length(a) - offset - length, length
        ) == utf32_substring(b, _utf32_length(b) - offset - length, length)

    def strip(prefix_len: Column, suffix_len: Column) -> Column:
        return F.array(
            *(
                utf32_substring(
                    text, prefix_len, _utf32_length(text) - prefix_len - suffix_len
                )
                for text in (a, b)
            )
        )

    return let(
        _common_affix_length(min_length, prefix_matches),
        lambda prefix_len: let(
            _common_affix_length(min_length - prefix_len, suffix_matches),
            lambda suffix_len: strip(prefix_len, suffix_len),
        ),
    )


def _banded_distance(a: Column, b: Column, bound: int) -> Column:
    """Compute the banded edit distance column by column. Bit k represents the row k - bound below the diagonal.

    `rises` and `falls` are the positive and negative vertical delta vectors. `distance` tracks the diagonal that ends
    in the last cell; it never decreases, so the remaining steps are no-ops once it exceeds the bound.
    """
    band_mask = F.lit(2 ** (2 * bound + 1) - 1).cast("long")
    upper_mask = F.lit(2**bound - 1).cast("long")
    length_diff = _utf32_length(a) - _utf32_length(b)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return F.struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def build_match_mask(padded: Column, column: Column) -> Column:
        matches = [
            utf32_substring(padded, column + k, 1) == utf32_substring(b, column, 1)
            for k in range(2 * bound + 1)
        ]
        return _bitwise_or_all(
            *(
                F.shiftleft(is_match.cast("long"), k)
                for k, is_match in enumerate(matches)
            )
        )

    def compute_diagonal_zero(state: Column, match_mask: Column) -> Column:
        carries = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return _bitwise_or_all(carries, match_mask, state.falls).bitwiseAND(band_mask)

    def advance_state(state: Column, diagonal_zero: Column) -> Column:
        horizontal_pos = _bitwise_or_all(
            state.falls, F.bitwise_not(_bitwise_or_all(diagonal_zero, state.rises))
        )
        shifted = F.shiftright(diagonal_zero, 1)
        vertical_pos = _bitwise_or_all(
            diagonal_zero.bitwiseAND(state.rises),
            F.bitwise_not(_bitwise_or_all(shifted, horizontal_pos)),
        ).bitwiseAND(band_mask)
        return make_state(
            vertical_pos,
            shifted.bitwiseAND(horizontal_pos),
            state.distance + 1 - F.bit_get(diagonal_zero, length_diff + bound),
        )

    def scan_columns(padded: Column) -> Column:
        def step(state: Column, column: Column) -> Column:
            diagonal_zero = let(
                build_match_mask(padded, column),
                lambda match_mask: compute_diagonal_zero(state, match_mask),
            )
            return F.when(state.distance > bound, state).otherwise(
                let(diagonal_zero, lambda mask: advance_state(state, mask))
            )

        initial_state = make_state(
            band_mask - upper_mask, upper_mask, F.abs(length_diff)
        )
        return F.aggregate(
            F.sequence(F.lit(0), _utf32_length(b) - 1),
            initial_state,
            step,
            lambda state: state.distance,
        )

    return F.when(_utf32_length(b) == 0, length_diff).otherwise(
        let(F.concat(F.lit(_PADDING_CHARACTER * bound), a), scan_columns)
    )


def bounded_edit_distance(left: Column, right: Column, bound: int) -> Column:
    """Return the Levenshtein distance in characters, capped at `bound + 1`, or null if either input is null."""
    if not 0 <= bound <= MAX_EDIT_DISTANCE:
        raise ValueError(
            f"The band must fit a machine word, so the bound is from 0 to {MAX_EDIT_DISTANCE}."
        )

    def compute_distance(encoded: Column) -> Column:
        distance = let(
            _strip_common_affixes(encoded[0], encoded[1]),
            lambda pair: _banded_distance(pair[0], pair[1], bound),
        )
        return F.when(
            F.abs(_utf32_length(encoded[0]) - _utf32_length(encoded[1])) > bound,
            bound + 1,
        ).otherwise(distance)

    encoded_pair = F.array(F.encode(left, "UTF-32"), F.encode(right, "UTF-32"))
    return F.when(
        left.isNotNull() & right.isNotNull(), let(encoded_pair, compute_distance)
    )


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit parity sketch in which each character bigram flips one bit."""

    def build_sketch(encoded: Column) -> Column:
        def flip_bit(sketch: Column, offset: Column) -> Column:
            return sketch.bitwiseXOR(
                _bit_mask(F.hash(utf32_substring(encoded, offset, 2)))
            )

        return F.aggregate(
            F.sequence(F.lit(0), _utf32_length(encoded)),
            F.lit(0).cast("long"),
            flip_bit,
        )

    return let(F.encode(text, "UTF-32"), build_sketch)


def may_be_within_distance(
    left_parity: Column, right_parity: Column, bound: int
) -> Column:
    """Return false only if the edit distance exceeds `bound`: an edit removes and adds at most two bigrams each."""
    return F.bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * bound
