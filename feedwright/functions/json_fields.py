"""Strictly typed field extraction from lines that should each contain one JSON object.

On its own, ``from_json`` coerces numbers to strings, accepts single quotes, and ignores anything
after the first object, so it would accept mistyped fields and concatenated records. Here a line is
valid only if it is exactly one object. A field that is missing or has the wrong JSON type is read
as null without affecting the other fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a JSON string and captures its content. Scanning left to right, a match never starts inside a string.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_WHITESPACE = " \t\r\n"
_MAX_EPOCH_MILLIS = 253_402_300_799_999
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_STRING_MARKER = "s"


@dataclass(frozen=True)
class JsonField:
    """Specification for extracting the value at the dot-separated ``path``.

    The value is parsed as the SQL type ``parsed_as`` and converted by ``from_parsed``. If parsing fails,
    ``from_text`` is the fallback. It receives strings prefixed with a marker, and other values as JSON text.
    """

    path: str
    parsed_as: str
    from_text: Callable[[Column], Column]
    from_parsed: Callable[[Column], Column] = lambda value: value


def integer(path: str) -> JsonField:
    """Define a 64-bit integer field. Numbers with a fraction or exponent are read as null."""
    return JsonField(path, "BIGINT", _parse_integer)


def number(path: str) -> JsonField:
    return JsonField(
        path,
        "DOUBLE",
        lambda text: F.when(text.rlike("^-?[0-9]"), text.try_cast("double")),
    )


def timestamp_field(path: str) -> JsonField:
    """Define a timestamp field stored as integer epoch milliseconds, limited to the years 1970 to 9999."""
    return JsonField(
        path,
        "BIGINT",
        lambda text: _millis_to_timestamp(_parse_integer(text)),
        _millis_to_timestamp,
    )


def string(path: str) -> JsonField:
    """Define a string field. Any JSON value casts to string, so cast via binary, which accepts only strings."""
    return JsonField(
        path,
        "VARIANT",
        _parse_string,
        lambda value: F.try_variant_get(value, "$", "binary").cast("string"),
    )


def strings(path: str) -> JsonField:
    """Define a string array field. Non-string elements are read as null."""
    return JsonField(
        path,
        "VARIANT",
        lambda text: F.when(
            text.startswith("["),
            F.transform(F.from_json(text, "array<string>"), _parse_string),
        ),
        lambda value: F.try_variant_get(value, "$", "array<binary>").cast(
            "array<string>"
        ),
    )


def extract_json_fields(
    df: DataFrame, text: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Add ``is_object`` and the given ``fields`` from the JSON column ``text``. Duplicate keys use the last value.

    The parser skips all other fields, so request only those needed. Each line is wrapped in an array
    and followed by a sentinel containing its hash. The line is a single complete value only if the
    sentinel is parsed as the second element. Spark flags both malformed JSON and type mismatches as
    corrupt records. Those few lines are reparsed for the sentinel alone, so that validity does not
    depend on the requested fields. Their values are then read as text, which avoids type mismatches.
    """
    line, sentinel = F.col(text), F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"_sealed":['),
        line,
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )

    def parse_with_types(types: Mapping[str, str]) -> Column:
        return F.from_json(
            wrapped_json,
            f"_sealed ARRAY<{_build_struct_ddl(types | {'_seal': 'BIGINT'})}>, faulty STRING",
            _STRICT_JSON_OPTIONS,
        )

    def has_sentinel(parsed: Column) -> Column:
        return F.get(parsed["_sealed"], 1)["_seal"].eqNullSafe(sentinel)

    typed_struct = parse_with_types(
        {field.path: field.parsed_as for field in fields.values()}
    )
    parsed_df = df.withColumn(
        "_parsed",
        F.when(F.ltrim(line, F.lit(_WHITESPACE)).startswith("{"), typed_struct),
    )
    parsed = F.col("_parsed")
    is_corrupt = F.col("_parsed.faulty").isNotNull()
    marked_json = F.regexp_replace(line, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    # Wrapping the rarely used fallback in a lambda evaluates it once and keeps it out of codegen.
    fallback = F.transform(
        F.array(_parse_object_members(marked_json, _get_top_level_keys(fields))),
        lambda root: _extract_fallback_values(root, fields),
    )[0]
    reparsed_df = parsed_df.withColumn(
        "_reread", F.when(is_corrupt & has_sentinel(parse_with_types({})), fallback)
    )
    objects_df = evaluate_once(
        reparsed_df,
        _typed=F.when(~is_corrupt & has_sentinel(parsed), F.get(parsed["_sealed"], 0)),
        _reread=F.col("_reread"),
    )
    values = (
        F.coalesce(
            field.from_parsed(F.col(f"_typed.{field.path}")), F.col("_reread")[name]
        ).alias(name)
        for name, field in fields.items()
    )
    is_object = F.col("_typed").isNotNull() | F.col("_reread").isNotNull()
    return objects_df.select(*df.columns, is_object.alias("is_object"), *values)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown inlines an expression into every filter that moves below a projection. These
    filters cannot be pushed below a generator, so the columns are emitted by a single-row generator.
    """
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(row))
    )


def _get_top_level_keys(fields: Mapping[str, JsonField]) -> list[str]:
    return sorted(
        {"_seal", *(field.path.partition(".")[0] for field in fields.values())}
    )


def _extract_fallback_values(root: Column, fields: Mapping[str, JsonField]) -> Column:
    values = []
    for name, field in fields.items():
        top_key, *nested_keys = field.path.split(".")
        raw_value = root[_STRING_MARKER + top_key]
        for key in nested_keys:
            raw_value = F.when(
                raw_value.startswith("{"), _parse_object_members(raw_value, [key])
            )[_STRING_MARKER + key]
        values.append(field.from_text(raw_value).alias(name))
    return F.struct(*values)


def _parse_object_members(marked_json: Column, keys: Iterable[str]) -> Column:
    return F.from_json(
        marked_json, ", ".join(f"`{_STRING_MARKER}{key}` STRING" for key in keys)
    )


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("long"))


def _millis_to_timestamp(millis: Column) -> Column:
    return F.when(millis.between(0, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def _parse_string(text: Column) -> Column:
    return F.when(
        text.startswith(_STRING_MARKER), F.substr(text, F.lit(len(_STRING_MARKER) + 1))
    )


def _build_struct_ddl(types_by_path: Mapping[str, str]) -> str:
    members: dict[str, dict[str, str]] = {}
    for path, sql_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        members.setdefault(key, {})[subpath] = sql_type
    field_ddls = (
        f"`{key}`: {nested_types.get('') or _build_struct_ddl(nested_types)}"
        for key, nested_types in members.items()
    )
    return f"STRUCT<{', '.join(field_ddls)}>"
