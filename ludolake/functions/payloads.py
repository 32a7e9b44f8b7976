"""Typed columns from parsed JSON (VARIANT) by a declared schema.

APIs are loose about types: they write numbers as strings and empty objects as []. Each field is therefore
read on its own, and one that is absent, empty or unfit for its type is null without harming the others.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from ludolake.functions.nesting import truncate_nesting, let
from ludolake.functions.numbers import null_if_non_finite

_DIGITS = r"\A[0-9]+\z"

# Require strict JSON syntax, but lift the parser's limits on string length, number length and nesting depth.
_PERMISSIVE_JSON_OPTIONS = {
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
}
# The closing quote is optional; otherwise a truncated string would be rescanned from each of its escaped quotes.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_JSON_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Far deeper than any declared schema. VARIANT is built recursively, so it cannot handle much deeper nesting.
_MAX_NESTING_DEPTH = 200

# The parser's key length limit is not configurable. As a workaround, a long key is stored as a value under the
# placeholder key _NAME_OF + hash, and its value under _VALUE_OF + hash. `entries` restores the original pair.
_LONG_KEY = f'"{_JSON_CHARACTER}{{10000}}+{_JSON_CHARACTER}*+"'
_HAS_STAND_INS = "<long keys>"
_NAME_OF = "<name of long key>"
_VALUE_OF = "<value of long key>"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def _replace_long_keys(json: Column) -> Column:
    def replace_if_long_key(segment: Column) -> Column:
        name = F.from_json(
            F.concat(F.lit("["), segment, F.lit("]")),
            "array<string>",
            _PERMISSIVE_JSON_OPTIONS,
        )[0]
        placeholders = (
            f'"{_HAS_STAND_INS}":true,"{_NAME_OF}%1$s":%2$s,"{_VALUE_OF}%1$s"'
        )
        is_long_key = segment.rlike(rf"\A{_LONG_KEY}\z")
        return F.when(
            is_long_key, F.format_string(placeholders, F.sha2(name, 256), segment)
        ).otherwise(segment)

    key_pattern = rf"{_LONG_KEY}(?=\s*+:)"
    segments = F.regexp_extract_all(
        json, F.lit(f'{key_pattern}|(?:[^"]++|(?!{key_pattern}){_JSON_STRING})++'), 0
    )
    return F.array_join(F.transform(segments, replace_if_long_key), "")


def _restore_long_keys(members: Column) -> Column:
    def restore_key(key: Column, _: Column) -> Column:
        name = members[F.replace(key, F.lit(_VALUE_OF), F.lit(_NAME_OF))].cast("string")
        return F.coalesce(F.when(key.startswith(_VALUE_OF), name), key)

    values = F.map_filter(
        members, lambda key, _: (key != _HAS_STAND_INS) & ~key.startswith(_NAME_OF)
    )
    return F.when(
        F.map_contains_key(members, _HAS_STAND_INS),
        F.transform_keys(values, restore_key),
    ).otherwise(members)


def _wrap_with_sentinel(json: Column) -> Column:
    """Wrap the JSON in an array, followed by a sentinel, to detect trailing content that parsers would ignore.
    The sentinel holds the input's hash, so the input itself cannot spoof it."""
    return F.concat(
        F.lit("["),
        json,
        F.lit(',{"<end>":'),
        F.xxhash64(json).cast("string"),
        F.lit("}]"),
    )


def _truncate_deep_json(json: Column) -> Column:
    """Truncate excess nesting; return null unless the input is one valid object. Validation materializes no values."""

    def is_valid(options: dict[str, str]) -> Column:
        parsed = F.from_json(
            _wrap_with_sentinel(json), "array<struct<`<end>`: bigint>>", options
        )
        return F.get(parsed, 1)["<end>"] == F.xxhash64(json)

    is_shallow = is_valid(
        _PERMISSIVE_JSON_OPTIONS | {"maxNestingDepth": str(_MAX_NESTING_DEPTH)}
    )
    text = F.when(is_shallow, json).when(
        is_valid(_PERMISSIVE_JSON_OPTIONS),
        truncate_nesting(json, _MAX_NESTING_DEPTH, _JSON_STRING),
    )
    return F.when(json.rlike(r"\A\s*+\{"), text)


def parse_object(json: Column) -> Column:
    """Parse JSON into a struct whose VARIANT `document` field is null unless the input is one complete, valid object.

    Input that Spark's default parser rejects is retried without length and depth limits. A valid object too large
    for a VARIANT is returned as a string in the `oversized` field instead, to be parsed entry by entry.
    """

    def build_result(document: Column, oversized: Column) -> Column:
        return F.struct(document.alias("document"), oversized.alias("oversized"))

    def parse_without_limits(text: Column) -> Column:
        parsed = F.get(
            F.from_json(
                F.concat(F.lit("["), text, F.lit("]")),
                "array<variant>",
                _PERMISSIVE_JSON_OPTIONS,
            ),
            0,
        )
        return let(
            parsed,
            lambda document: build_result(document, F.when(document.isNull(), text)),
        )

    def unwrap_object(wrapper: Column) -> Column:
        has_sentinel = F.try_variant_get(
            wrapper, "$[1]['<end>']", "bigint"
        ) == F.xxhash64(json)
        result = build_result(
            F.when(has_sentinel & is_object(wrapper, "$[0]"), node(wrapper, "$[0]")),
            F.lit(None),
        )
        fallback = let(
            let(_replace_long_keys(json), _truncate_deep_json), parse_without_limits
        )
        return F.when(wrapper.isNull(), fallback).otherwise(result)

    return let(F.try_parse_json(_wrap_with_sentinel(json)), unwrap_object)


def projection_schema(schema: StructType) -> str:
    """Build a DDL struct type that selects only the schema's top-level fields, each as a separate VARIANT."""
    return f"struct<{', '.join(f'`{name}`: variant' for name in schema.names)}>"


def _parse_at_path(
    oversized: Column, path: str, converters: dict[str, Callable[[Column], Column]]
) -> Column:
    """Parse the value at `path` as the first type that fully matches, then apply that type's converter."""
    if not converters:
        return F.raise_error(
            "An oversized JSON payload has another shape than declared, or one huge declared value."
        )
    (data_type, convert), *fallbacks = converters.items()
    segments = path.split(".")
    for segment in reversed(segments[1:]):
        data_type = f"struct<`{segment}`: {data_type}>"

    def convert_or_fall_back(parsed: Column) -> Column:
        value = parsed
        for segment in segments:
            value = value[segment]
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(), convert(value)
        ).otherwise(_parse_at_path(oversized, path, dict(fallbacks)))

    wrapped = F.concat(F.lit('{"$":'), oversized, F.lit("}"))
    options = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    return let(
        F.from_json(
            wrapped,
            f"`$` {data_type}, {_CORRUPT_RECORD_COLUMN} string",
            _PERMISSIVE_JSON_OPTIONS | options,
        ),
        convert_or_fall_back,
    )


def project_oversized(oversized: Column, data_type: str) -> Column:
    """Parse an oversized object into one VARIANT, pruned to a type built from maps and `projection_schema`."""
    return _parse_at_path(oversized, "$", {data_type: F.to_variant_object})


def get_oversized_elements(oversized: Column, path: str, schema: StructType) -> Column:
    """Like `get_array_elements`, but parse each element separately, keeping at least the schema's fields."""
    return _parse_at_path(
        oversized,
        path,
        {
            f"array<{projection_schema(schema)}>": lambda records: F.transform(
                records, lambda record: F.to_variant_object(record)
            ),
            "array<variant>": lambda values: values,
        },
    )


def _deduplicate_keys(pairs: Column) -> Column:
    def get_last_positions(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda entry, i: ~entry.key.eqNullSafe(F.get(sorted_keys, i + 1).key),
        )["place"]

    sorted_keys = F.sort_array(
        F.transform(pairs, lambda pair, pos: F.struct(pair.key, pos.alias("place")))
    )
    is_unique = F.size(F.array_distinct(pairs["key"])) == F.size(pairs)
    return F.when(is_unique, pairs).otherwise(
        F.transform(let(sorted_keys, get_last_positions), lambda pos: pairs[pos])
    )


def get_oversized_entries(oversized: Column, schema: StructType) -> Column:
    """Return the `key` and `value` of each entry in an oversized object, parsed as in `get_oversized_elements`."""

    def to_variants(records: Column) -> Column:
        return F.transform_values(
            records, lambda _, record: F.to_variant_object(record)
        )

    converters = {
        f"map<string, {projection_schema(schema)}>": to_variants,
        "map<string, variant>": _restore_long_keys,
    }
    return let(
        F.map_entries(_parse_at_path(oversized, "$", converters)), _deduplicate_keys
    )


def node(document: Column, path: str) -> Column:
    """Return the VARIANT at a JSON path."""
    return document if path == "$" else F.try_variant_get(document, path, "variant")


def get_array_elements(document: Column, path: str) -> Column:
    """Return the elements of the array at `path`, or null if there is no array."""
    return F.try_variant_get(document, path, "array<variant>")


def entries(document: Column, path: str = "$") -> Column:
    """Return the object at `path` as a map with long keys restored, or null if there is no object."""
    return let(
        F.try_variant_get(document, path, "map<string, variant>"), _restore_long_keys
    )


def is_object(document: Column, path: str = "$") -> Column:
    """Check whether the value at `path` is a JSON object."""
    return F.try_variant_get(document, path, "struct<>").isNotNull()


def extract_field(document: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at `path` if its type matches. Digit strings count as numbers; array strings are kept as is."""

    def read_as(target_type: str) -> Column:
        return F.try_variant_get(document, path, target_type)

    def has_variant_type(type_name: str) -> Column:
        return F.schema_of_variant(node(document, path)) == type_name

    declared_type = data_type.simpleString()
    match data_type:
        case StringType():
            return F.when(
                has_variant_type("STRING"), F.nullif(read_as("string"), F.lit(""))
            )
        case BooleanType():
            return F.when(has_variant_type("BOOLEAN"), read_as("boolean"))
        case IntegralType():
            return F.when(
                read_as("string").rlike(_DIGITS) | has_variant_type("BIGINT"),
                read_as(declared_type),
            )
        case FractionalType():
            text = read_as("string")
            is_numeric = text.rlike(_DIGITS) | (
                text.rlike(r"\A-?[0-9]") & ~has_variant_type("STRING")
            )
            return F.when(is_numeric, null_if_non_finite(text.try_cast(declared_type)))
        case ArrayType():
            return F.transform(
                get_array_elements(document, path),
                lambda element: _listed(element, "$", data_type.elementType),
            )
        case _:
            return read_as(declared_type)


def _listed(element: Column, path: str, data_type: DataType) -> Column:
    """Extract a value inside an array, keeping empty strings and accepting numbers as strings (common for IDs)."""
    match data_type:
        case StringType():
            variant_type = F.schema_of_variant(node(element, path))
            return F.when(
                variant_type.rlike("^(?:STRING|BIGINT|DECIMAL|DOUBLE)"),
                F.try_variant_get(element, path, "string"),
            )
        case StructType():
            fields = (
                _listed(element, f"{path}.{field.name}", field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
            return F.when(is_object(element, path), F.struct(*fields))
    return extract_field(element, path, data_type)


def leaves(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every leaf (non-struct) field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), leaf_type)
                for path, leaf_type in leaves(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def flatten_fields(document: Column, schema: StructType) -> list[Column]:
    """Return one column per leaf field, named by its underscore-joined path. Arrays are not exploded."""
    return [
        extract_field(document, "$." + ".".join(path), data_type).alias("_".join(path))
        for path, data_type in leaves(schema)
    ]


def flatten_schema(schema: StructType) -> StructType:
    """Return the schema of the columns produced by `flatten_fields`."""
    return StructType(
        [StructField("_".join(path), data_type) for path, data_type in leaves(schema)]
    )


def unflatten_fields(schema: StructType, prefix: str = "") -> list[Column]:
    """Rebuild the schema's nested fields from the columns produced by `flatten_fields`."""

    def build_column(field: StructField) -> Column:
        if isinstance(field.dataType, StructType):
            return F.struct(*unflatten_fields(field.dataType, f"{prefix}{field.name}_"))
        return F.col(prefix + field.name)

    return [build_column(field).alias(field.name) for field in schema]
