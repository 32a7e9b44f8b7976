"""Parse values serialized by DataFrame libraries: 7.0 for 7, True and False, and lists as Python literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from ludolake.functions.nesting import truncate_nesting, let
from ludolake.functions.text import quoted

# Maps the character after a backslash to its unescaped value.
ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "\n": "",
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
}

_INTEGER = r"-?[0-9]++(?:\.0)?+"
_FLOAT = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?+"
_CODE_POINT = r"\\(?:[0-7]{1,3}+|x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_ESCAPE = rf"{_CODE_POINT}|\\[^xuU]"
_STRING = rf"""(?:'(?:[^'\\]++|{_ESCAPE})*+'|"(?:[^"\\]++|{_ESCAPE})*+")"""
_SCALAR = f"(?:{_STRING}|{_FLOAT}|None|True|False)"
# Matches a dict entry after its nested lists, tuples and dicts have been emptied.
_DICT_ENTRY = rf"{_SCALAR}\s*+:\s*+(?:{_SCALAR}|\[\]|\(\)|\{{\}})"
# Left padding that turns a code point's hex digits into UTF-32 with a byte order mark.
_UTF32_BOM_AND_PADDING = "0000feff00000000"


def _comma_separated_pattern(item: str) -> str:
    return rf"\s*+(?:{item}\s*+(?:,\s*+{item}\s*+)*+,?+\s*+)?+"


def _key(name: str) -> str:
    return rf"""['"]{quoted(name)}['"]\s*+:\s*+"""


def _element_pattern(data_type: DataType) -> str:
    match data_type:
        case StructType():
            # Exports serialize some ids as integers and others as strings.
            field_patterns = (
                f"{_key(field.name)}(?:{_element_pattern(field.dataType)}|-?[0-9]++)"
                for field in data_type
            )
            entry_pattern = f"(?:{'|'.join(field_patterns)}|(?!{'|'.join(map(_key, data_type.names))}){_DICT_ENTRY})"
            return rf"(?:\{{{_comma_separated_pattern(entry_pattern)}\}}|None)"
        case StringType():
            return f"(?:{_STRING}|None)"
    return f"(?:{_INTEGER}|None)"


def _is_well_formed(text: Column) -> Column:
    """Check whether repeatedly replacing the innermost collections with a scalar leaves a single scalar."""
    items = _comma_separated_pattern(_SCALAR)
    entries = _comma_separated_pattern(rf"{_SCALAR}\s*+:\s*+{_SCALAR}")
    innermost_pattern = (
        rf"{_STRING}|\[{items}\]|\({items}\)|\{{{entries}\}}|\{{{items}\}}"
    )

    def collapse_innermost(acc: Column, _: Column) -> Column:
        next_acc = F.array(acc[1], F.regexp_replace(acc[1], innermost_pattern, " 0 "))
        return F.when(acc[0] == acc[1], acc).otherwise(next_acc)

    iterations = F.sequence(F.lit(0), F.regexp_count(text, F.lit(r"[\[({]")))
    return F.aggregate(iterations, F.array(F.lit(""), text), collapse_innermost)[
        1
    ].rlike(r"\A\s*+0\s*+\z")


def _strip_nested_values(text: Column) -> Column:
    """Empty the nested collections in a serialized list of dicts. Return null if nested input is malformed."""
    is_nested = text.rlike(rf"""\A(?:[^'":]++|{_STRING}|:(?!\s*+[\[({{]))*+:""")
    return F.when(~is_nested, text).when(
        _is_well_formed(text), truncate_nesting(text, 2, _STRING, "[({", "])}")
    )


def _decode_escape(part: Column) -> Column:
    hex_digits = F.when(
        part.rlike(r"\A.[0-7]"), F.conv(F.substring(part, 2, 3), 8, 16)
    ).otherwise(F.substring(part, 3, 8))
    character = F.decode(
        F.unhex(F.lpad(hex_digits, 16, _UTF32_BOM_AND_PADDING)), "UTF-32"
    )
    escape_map = F.create_map(
        *(
            F.lit(item)
            for escape_char, unescaped in ESCAPES.items()
            for item in (f"\\{escape_char}", unescaped)
        )
    )
    return F.when(part.rlike(rf"\A{_CODE_POINT}"), character).otherwise(
        F.coalesce(escape_map[part], part)
    )


def _parse_scalar(literal: Column) -> Column:
    """Unquote and unescape a string literal. Return other scalars unchanged, and null for None or empty input."""
    unquoted = literal.substr(F.lit(2), F.length(literal) - 2)
    parts = F.regexp_extract_all(unquoted, F.lit(rf"{_ESCAPE}|[^\\]++"), 0)
    text = F.when(
        literal.contains("\\"), F.array_join(F.transform(parts, _decode_escape), "")
    ).otherwise(unquoted)
    return F.when(literal.rlike("""\\A['"]"""), text).when(
        ~literal.isin("None", ""), literal
    )


def _parse_record(literal: Column, schema: StructType) -> Column:
    def extract_field(name: str) -> Column:
        field_pattern = (
            rf"\{{(?:\s*+(?:{_key(name)}({_SCALAR})|{_DICT_ENTRY})\s*+,?+)*+"
        )
        return let(F.regexp_extract(literal, field_pattern, 1), _parse_scalar)

    fields = (
        extract_field(field.name).try_cast(field.dataType).alias(field.name)
        for field in schema
    )
    return F.when(literal != "None", F.struct(*fields))


def _parse_flat_list(text: Column, element_type: DataType) -> Column:
    item_pattern = _element_pattern(element_type)
    literals = F.regexp_extract_all(text, F.lit(item_pattern), 0)
    match element_type:
        case StructType():
            decoded = F.transform(
                literals, lambda literal: _parse_record(literal, element_type)
            )
        case StringType():
            decoded = F.transform(literals, _parse_scalar)
        case _:
            all_valid = F.forall(
                literals,
                lambda literal: (literal == "None")
                | decode_cell(literal, element_type).isNotNull(),
            )
            decoded = F.when(
                all_valid,
                F.transform(
                    literals, lambda literal: decode_cell(literal, element_type)
                ),
            )
    return F.when(
        text.rlike(rf"\A\s*+\[{_comma_separated_pattern(item_pattern)}\]\s*+\z"),
        decoded,
    )


def parse_list_literal(text: Column, element_type: DataType) -> Column:
    """Parse a Python list literal of integers, strings or dicts, such as "[{'id': 2, 'description': 'Solo'}]".

    None becomes a null element. The result is null if the list is malformed or an element has the wrong type.
    Fields declared in the schema must be absent or match their type, though integers are accepted as strings.
    Undeclared fields may hold any value.
    """
    if isinstance(element_type, StructType):
        return let(
            _strip_nested_values(text),
            lambda flat_list: _parse_flat_list(flat_list, element_type),
        )
    return _parse_flat_list(text, element_type)


def decode_cell(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, or return null if it is invalid for that type."""
    match data_type:
        case IntegralType():
            return F.regexp_extract(text, r"\A(-?[0-9]++)(?:\.0)?\z", 1).try_cast(
                data_type
            )
        case FractionalType():
            return F.regexp_extract(text, rf"\A{_FLOAT}\z", 0).try_cast(data_type)
        case BooleanType():
            return F.regexp_extract(text, r"\A(?:True|False)\z", 0).try_cast(data_type)
        case ArrayType():
            return let(
                text, lambda cell: parse_list_literal(cell, data_type.elementType)
            )
    return text.try_cast(data_type)
