from __future__ import annotations

import io
import json
from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.functions.alphanumeric import (
    generate_alphanumeric_for_key,
    counter_string,
    generate_counter_strings,
    random_alphanumeric,
)
from feedwright.functions.clock import ingest_timestamp, add_seconds, utc_date
from feedwright.functions.json_fields import (
    integer,
    number,
    extract_json_fields,
    string,
    strings,
)
from feedwright.functions.text import decode_utf8, is_keep_alive, split_lines
from feedwright.operators.records import as_alpha_records, as_rsvp_records
from feedwright.operators.rsvps import FIELDS, parse_lines, parse_rsvps
from feedwright.schemas import SchemaError
from tests.support import (
    assert_uniform_characters,
    get_executed_plan,
    collect_multiset,
    create_df,
)

quick_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def test_seeded_strings_have_known_values(spark):
    values_df = spark.range(3).select(random_alphanumeric(5, F.col("id"), seed=42))
    assert [value for (value,) in values_df.collect()] == ["iarS3", "bR3UP", "5obtr"]


@pytest.mark.parametrize("length", [0, 1, 16, 17, 40])
def test_seeded_strings_depend_only_on_seed_key_and_length(spark, length):
    key = F.col("id")
    fixed_length_col = random_alphanumeric(length, key, 7)
    per_row_length_col = random_alphanumeric((key * 0 + length).cast("int"), key, 7)
    actual = collect_multiset(
        spark.range(-5, 45, numPartitions=7).select(
            key, fixed_length_col.alias("a"), per_row_length_col.alias("b")
        )
    )
    assert actual == Counter(
        (i, *[generate_alphanumeric_for_key(40, i, 7)[:length]] * 2)
        for i in range(-5, 45)
    )


@pytest.mark.parametrize("length", [0, 5, 40])
def test_null_key_returns_null(spark, length):
    assert (
        spark.range(1)
        .select(random_alphanumeric(length, F.lit(None).cast("long")))
        .first()[0]
        is None
    )


@pytest.mark.parametrize("keyed", [False, True])
def test_characters_are_uniformly_distributed(spark, keyed):
    random_col = random_alphanumeric(5, F.col("id") if keyed else None)
    assert_uniform_characters(
        [text for (text,) in spark.range(20_000).select(random_col).collect()], length=5
    )


def test_rejects_negative_length():
    with pytest.raises(ValueError, match="negative"):
        random_alphanumeric(-1)


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_overlap_timestamp = datetime(2024, 11, 3, 4, 45, 7, 179_575, UTC)
    pre_epoch_timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    timestamps_df = create_df(
        spark,
        "clock TIMESTAMP",
        [(dst_overlap_timestamp,), (pre_epoch_timestamp,), (None,)],
    )
    result_df = timestamps_df.select(
        ingest_timestamp("clock").alias("second"),
        utc_date("clock").alias("day"),
        (F.unix_seconds(add_seconds("clock", -86_400)) - F.unix_seconds("clock")).alias(
            "moved"
        ),
    )
    assert collect_multiset(result_df) == Counter(
        (timestamp.replace(microsecond=0), day, -86_400)
        for timestamp, day in [
            (dst_overlap_timestamp, date(2024, 11, 3)),
            (pre_epoch_timestamp, date(1969, 12, 31)),
        ]
    ) + Counter([(None,) * 3])


@quick_settings
@given(
    st.lists(
        st.text("a \n\r\x0c\x85\u2028\ufeff\U0001f600", max_size=8),
        min_size=100,
        max_size=100,
    )
)
def test_split_lines_matches_python_universal_newlines(spark, bodies):
    df = create_df(spark, "body STRING", [(body,) for body in bodies])
    for body, lines in df.select("body", split_lines(F.col("body"))).collect():
        assert (lines or []) == [
            line.removesuffix("\n") for line in io.StringIO(body, newline=None)
        ]


@quick_settings
@given(st.lists(st.binary(max_size=8), min_size=200, max_size=200))
def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark, samples):
    df = create_df(spark, "data BINARY", [(data,) for data in samples])
    for data, text in df.select("data", decode_utf8(F.col("data"))).collect():
        assert text == data.decode(errors="replace")


def test_keep_alive_matches_only_null_empty_or_space_and_tab_lines(spark):
    lines_df = create_df(
        spark,
        "line STRING",
        [(line,) for line in (None, "", " \t ", "\n", "\u00a0", " x")],
    )
    assert [flag for (flag,) in lines_df.select(is_keep_alive("line")).collect()] == [
        True
    ] * 3 + [False] * 3


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (integer, {"2": 2, "-0": 0, "9223372036854775807": 2**63 - 1}),
        (
            number,
            {
                text: float(text)
                for text in ["2", "-0", str(2**63 - 1), str(2**63), "2.0", "2e0"]
            },
        ),
        (string, {'"2"': "2", '""': "", '"NaN"': "NaN", '"\\u00e9"': "é"}),
        (
            strings,
            {
                "[]": [],
                '["a",1,null,["b"],{},true,"a"]': [
                    "a",
                    None,
                    None,
                    None,
                    None,
                    None,
                    "a",
                ],
            },
        ),
    ],
)
def test_json_type_mismatch_returns_null_without_affecting_other_fields(
    spark, field, expected
):
    values = [
        "2",
        "-0",
        "9223372036854775807",
        "9223372036854775808",
        "2.0",
        "2e0",
        '"2"',
        '""',
        '"\\u00e9"',
        '"NaN"',
    ]
    values += ["true", "null", "{}", '{"c":1}', "[]", '["a",1,null,["b"],{},true,"a"]']
    rows = [
        (value, f'{{"a":{{"b":{value},"c":7}},"parent":{value},"d":8}}')
        for value in values
    ]
    fields = {
        "b": field("a.b"),
        "c": integer("a.c"),
        "child": field("parent.x"),
        "d": integer("d"),
    }
    parsed_df = extract_json_fields(
        create_df(spark, "value STRING, line STRING", rows), "line", fields
    )
    assert dict(parsed_df.select("value", "b").dropna().collect()) == expected
    assert collect_multiset(parsed_df.select("c", "child", "d")) == {
        (7, None, 8): len(values)
    }


def test_line_must_be_exactly_one_json_object(spark):
    valid_lines = [
        "{}",
        ' \t{"a":1}\r\n',
        '{"a":"x"}',
        '{"_seal":"x"}',
        '{"a":1,"a":2}',
    ]
    # Synthetic truncated, concatenated and non-standard JSON.
    invalid_lines = [
        None,
        "",
        "1",
        "[{}]",
        "{}{}",
        "{},{}",
        "{},1",
        "{}]",
        "{}]}",
        '{}],"x":[{}',
        "{} x",
        '{"a":1',
        "{'a':1}",
    ]
    invalid_lines += [
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"b":01}',
        '{"b":"\t"}',
        '{"b":"\\x"}',
        "\ufeff{}",
        "\x0c{}",
    ]
    lines_df = create_df(
        spark, "line STRING", [(text,) for text in valid_lines + invalid_lines]
    )
    parsed_df = extract_json_fields(lines_df, "line", {"a": integer("a")})
    assert collect_multiset(parsed_df.filter("is_object").select("line")) == Counter(
        (text,) for text in valid_lines
    )
    assert parsed_df.filter("NOT is_object AND a IS NOT NULL").isEmpty()


@quick_settings
@example([(8, 1, "a")])
@given(
    st.lists(
        st.tuples(
            st.integers(0, 99),
            st.integers(0, 3),
            st.text('{}[]",:\\ 1.e-a', max_size=3),
        ),
        min_size=300,
    )
)
def test_validation_of_corrupted_lines_matches_strict_json_parser(spark, mutations):
    line = '{"a":1,"m":{"b":-20,"s":"x\\"y"},"t":["p",2],"skipped":{"u":[1.5e3,{"v":null}],"w":"z"},"last":true}'
    mutated_lines = [
        line[:offset] + inserted + line[offset + n_removed :]
        for offset, n_removed, inserted in mutations
    ]
    fields = {
        "a": integer("a"),
        "b": integer("m.b"),
        "s": string("m.s"),
        "t": strings("t"),
    }
    for row in extract_json_fields(
        create_df(spark, "line STRING", [(text,) for text in mutated_lines]),
        "line",
        fields,
    ).collect():
        try:
            value = json.loads(row.line)
        except ValueError:
            value = None
        assert row.is_object == isinstance(value, dict), row.line
        if row.is_object:
            assert row.a == (
                value["a"] if type(value.get("a")) is int else None
            ), row.line


# Synthetic lines with duplicate keys, mapped to the expected (rsvp_id, guests, topics, group_id).
DUPLICATE_KEY_CASES = {
    '{"rsvp_id":1,"mtime":5,"guests":"2","x":1,"x":2}': (1, None, None, None),
    '{"rsvp_id":1,"mtime":5,"guests":2,"group":{"group_topics":["a",{"k":1,"k":2}],"group_id":3}}': (
        1,
        2,
        ["a", None],
        3,
    ),
    '{"rsvp_id":"x","rsvp_id":7,"mtime":5,"guests":2,"guests":[3]}': (
        7,
        None,
        None,
        None,
    ),
    '{"rsvp_id":1,"mtime":5,"group":{"group_id":3},"group":4,"guests":1,"guests":2}': (
        1,
        2,
        None,
        None,
    ),
    '{"rsvp_id":1,"mtime":5,"group":{"group_id":3,"group_topics":["\\"s"]},"guests":1,"guests":null}': (
        1,
        None,
        ['"s'],
        3,
    ),
}


def test_duplicate_keys_use_last_value_and_verdict_is_independent_of_selected_fields(
    spark,
):
    lines_df = create_df(
        spark, "rsvp STRING", [(text,) for text in DUPLICATE_KEY_CASES]
    )
    parsed_df = parse_lines(lines_df).select(
        "rsvp", "rsvp_id", "guests", "topics", "group_id"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == DUPLICATE_KEY_CASES
    for fields in ([], ["guests"], ["topics"], FIELDS):
        assert collect_multiset(parse_lines(lines_df, fields).select("verdict")) == {
            ("ok",): len(DUPLICATE_KEY_CASES)
        }


@pytest.mark.parametrize("length", [0, 5, 17])
def test_counter_strings_match_between_jvm_and_numpy(spark, length):
    counters = [*range(3_000), 2**62]
    values_df = create_df(spark, "n BIGINT", [(n,) for n in counters]).select(
        "n", counter_string(length, F.col("n"), 7)
    )
    expected = generate_counter_strings(length, np.array(counters), 7).to_pylist()
    assert dict(values_df.collect()) == dict(zip(counters, expected))
    assert_uniform_characters(expected, length)


def test_filtered_query_parses_each_line_once(spark, odd_dir):
    rsvps_df = parse_rsvps(
        spark.read.parquet(f"{odd_dir}/feed_lines.parquet"), ["guests"]
    )
    plan = get_executed_plan(rsvps_df.filter(F.col("guests") > 0).select("rsvp_id"))
    assert plan.count("StructField(guests,LongType") == 1


def test_record_columns_are_resolved_by_name(spark):
    timestamp = datetime(2024, 1, 1, 0, 0, 7, 179_575, UTC)
    df = create_df(
        spark, "extra INT, value STRING, timestamp TIMESTAMP", [(1, "a", timestamp)]
    )
    assert collect_multiset(as_alpha_records(df)) == Counter([(1_704_067_207, "a")])


@pytest.mark.parametrize(
    "schema",
    [
        "timestamp TIMESTAMP",
        "timestamp BIGINT, rsvp STRING",
        "timestamp TIMESTAMP, rsvp INT",
    ],
)
def test_missing_column_or_wrong_type_raises_schema_error(spark, schema):
    with pytest.raises(SchemaError):
        as_rsvp_records(create_df(spark, schema, []))
