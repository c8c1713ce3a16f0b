"""Profile the field paths and JSON types found in a feed's raw lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.json_fields import extract_json_fields
from feedwright.functions.text import fingerprint
from feedwright.storage import materialize

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Each pattern resumes at the end of its previous match and consumes whole strings, so it never matches inside one.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}(?=\s*+:))*+){_STRING}'
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)[-+.0-9eE]++'
_TYPES_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    "": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
}
_MAX_LEVELS_PER_PASS = 16


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first/last seen times for each dotted ``path`` and ``json_type``.

    Lines are first normalised and grouped by JSON structure, as a feed has few distinct structures.
    These are flattened level by level, which avoids exploding every line by its number of fields and
    keeps all steps in the JVM even if every line has different keys. Each pass expands twice as many
    levels as the previous one, up to 16, so deep nesting needs few checkpoints. Arrays are not expanded,
    and duplicate lines count once. A key repeated within an object is counted under each of its types.
    """
    objects_df = extract_json_fields(
        lines_df.select("line_id", "received_at", "rsvp"), "rsvp", {}
    ).filter("is_object")
    normalised_df = objects_df.select(
        "line_id", "received_at", _normalise_json_values(F.col("rsvp")).alias("value")
    ).distinct()
    structures_df = normalised_df.groupBy("value").agg(
        *_build_summary_aggregates(F.count("*"), "received_at", "received_at")
    )
    pending_df = structures_df.withColumns(
        {"skeleton": fingerprint("value"), "path": F.lit(None).cast("string")}
    )
    pass_dfs = []
    while not pass_dfs or not pending_df.isEmpty():
        for _ in range(min(2 << len(pass_dfs), _MAX_LEVELS_PER_PASS)):
            pending_df = _expand_nested_objects(pending_df)
        expanded_df = materialize(pending_df)
        pass_dfs.append(
            expanded_df.filter(~_is_unexpanded_object() & F.col("path").isNotNull())
        )
        pending_df = expanded_df.filter(_is_unexpanded_object())
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPES_BY_FIRST_CHARACTER.items() for item in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring("value", 1, 1)), F.lit("null")
    )
    fields = (
        reduce(DataFrame.unionByName, pass_dfs)
        .withColumn("json_type", json_type)
        .drop("value")
        .distinct()
    )
    return fields.groupBy("path", "json_type").agg(
        *_build_summary_aggregates(F.sum("n_lines"), "first_seen", "last_seen")
    )


def _is_unexpanded_object() -> Column:
    return F.coalesce(F.col("value").like("{_%"), F.lit(False))


def _expand_nested_objects(fields: DataFrame) -> DataFrame:
    """Flatten one level of nesting, adding a row for each member of an unexpanded object.

    The parent row keeps only its opening brace as its value. All other rows are unchanged.
    """

    def build_field_struct(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    entries = F.map_entries(F.from_json("value", "map<string, string>"))
    members = F.transform(
        entries,
        lambda entry: build_field_struct(
            F.concat_ws(".", "path", entry.key), entry.value
        ),
    )
    expanded = F.when(
        _is_unexpanded_object(),
        F.concat(F.array(build_field_struct(F.col("path"), F.lit("{"))), members),
    )
    unchanged = F.array(build_field_struct(F.col("path"), F.col("value")))
    return fields.select(
        *fields.drop("path", "value").columns, F.inline(expanded.otherwise(unchanged))
    )


def _normalise_json_values(json_col: Column) -> Column:
    """Strip leading whitespace from a JSON object and replace string values with ``""`` and numbers with 0."""
    with_empty_strings = F.regexp_replace(
        F.ltrim(json_col, F.lit(" \t\r\n")), _UP_TO_STRING_VALUE, '$1""'
    )
    return F.regexp_replace(with_empty_strings, _UP_TO_NUMBER, r"$1\0")


def _build_summary_aggregates(n_lines: Column, first: str, last: str) -> list[Column]:
    return [
        n_lines.alias("n_lines"),
        F.min(first).alias("first_seen"),
        F.max(last).alias("last_seen"),
    ]
