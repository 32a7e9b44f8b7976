"""Parse lists and records stored in a single string field of a flat file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.text import SPACE, trim_space

DEFAULT_SLOT_COUNT = 3

_NUMBER = "[0-9]{1,18}"
_QUOTED_TEXT = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""


def split_list(text: Column) -> Column:
    """Split a string on commas and trim Unicode whitespace from each item. Empty items are preserved."""
    item_pattern = rf",{SPACE}*+((?:{SPACE}*+[^,{SPACE}]++)*+)"
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(item_pattern))


def array_to_columns(
    values: Column, prefix: str, count: int = DEFAULT_SLOT_COUNT
) -> dict[str, Column]:
    """Expand the first `count` array elements into columns `<prefix>1`, `<prefix>2`, etc., padding with nulls."""
    return {f"{prefix}{index + 1}": F.get(values, index) for index in range(count)}


def _is_list_of(text: Column, item_pattern: str) -> Column:
    return text.rlike(
        rf"\A *+\[ *+(?:{item_pattern} *+(?:, *+{item_pattern} *+)*+)?\] *+\z"
    )


def decode_number_list(text: Column) -> Column:
    """Parse a string like '[101, 103]' into an integer array. Return null for any other format."""
    return F.when(
        _is_list_of(text, _NUMBER),
        F.regexp_extract_all(text, F.lit(_NUMBER), 0).cast("array<bigint>"),
    )


def decode_text_list(text: Column) -> Column:
    """Parse a bracketed list of quoted strings without escapes into an array. Return null for any other format."""
    return F.when(
        _is_list_of(text, _QUOTED_TEXT),
        F.regexp_extract_all(text, F.lit(r"""(?s)(['"])(.*?)\1"""), 2),
    )


def unpack_record(first_col: Column, *other_cols: Column) -> list[Column]:
    """Return the fields of a row whose entire line may have been read into its first column, e.g. `Moon,"1,234",77`.

    If the first column contains double quotes, it is split on them; otherwise the original columns are used.
    In both cases, commas and surrounding whitespace are removed from each field.
    """
    is_packed = first_col.contains('"')
    parts = F.split(first_col, '"')
    return [
        trim_space(
            F.replace(
                F.when(is_packed, F.get(parts, index)).otherwise(column), F.lit(",")
            )
        )
        for index, column in enumerate((first_col, *other_cols))
    ]
