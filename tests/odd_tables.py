"""Small test tables with dirty data and skew: one feed holds over a third of the rows.

All names, lines and corrupted texts are synthetic. Values are low-cardinality so that
ties, duplicates and boundary cases occur often.
"""

from __future__ import annotations

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import START, create_arrow_table, timestamp_at

FEEDS = ["main", "main", "main", "Main", "a/b=c", "café ", "", "\U0001f600", "\uffee"]
LARGE_INT = 2**40
START_MS = int(START.timestamp() * 1000)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t ",
        "null",
        "NULL",
        "\\N",
        "%N",
        "%0A",
        "100%25",
        "#comment",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
    ),
    *(
        "  pad  ",
        'q"c,\\z',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "nul\0",
        "\0",
        "\ufeffmarked",
        "café",
        "cafe\u0301",
    ),
    *("\u2028\x85\x0c", "\U0001f600", "x" * 70_000, "%\n", "%%00", "%EF%BB%BF"),
]

INVALID_RSVPS = [
    '{"rsvp_id":1,"mtime":1709856000000}{"rsvp_id":2,"mtime":1709856000000}',
    '{"rsvp_id":1,"mtime":1709856000000},{"rsvp_id":2,"mtime":1709856000000}',
    '{"rsvp_id":1,"mtime":1709856000000}] trailing',
    '{"rsvp_id":1,"mtime":1709856000000',
    '[{"rsvp_id":1,"mtime":1709856000000}]',
    "{'rsvp_id':1,'mtime':1709856000000}",
    '{"rsvp_id":"1","mtime":1709856000000}',
    '{"rsvp_id":1.0,"mtime":1709856000000}',
    '{"rsvp_id":1e2,"mtime":1709856000000}',
    '{"rsvp_id":true,"mtime":1709856000000}',
    '{"rsvp_id":9223372036854775808,"mtime":1709856000000}',
    '{"rsvp_id":1,"mtime":-1}',
    '{"rsvp_id":1,"mtime":253402300800000}',
    '{"RSVP_ID":1,"mtime":1709856000000}',
    '{"a.b":1,"a":{"b":2,"":{"c":{"d":{"e":null}}},"list":[{"hidden":1}]},"k\\u00e9y":false}',
    "{}",
    "7",
]


def write_all_tables(output_dir: Path) -> None:
    for table in BUILDERS:
        pq.write_table(
            create_arrow_table(table, rows(table)), output_dir / f"{table}.parquet"
        )


def rows(table: str) -> list[tuple]:
    rng = random.Random(table)
    table_rows = BUILDERS[table](rng)
    rng.shuffle(table_rows)
    return table_rows


def _with_duplicates(rng: random.Random, originals: list[tuple]) -> list[tuple]:
    return (
        originals
        + rng.sample(originals, len(originals) // 10)
        + originals[:1] * (len(originals) // 3)
    )


def _random_timestamp(
    rng: random.Random, step: int, n_steps: int, first: float = 0
) -> datetime | None:
    """Return a timestamp on or just after a step boundary to test exact limits, or occasionally None."""
    return (
        None
        if rng.random() < 0.06
        else timestamp_at(
            first + step * rng.randrange(n_steps) + rng.choice([0, 0, 0, 1e-6, 0.5])
        )
    )


def _offset(rng: random.Random) -> int:
    return rng.choice([0, 0, 0, 0, LARGE_INT]) + rng.randrange(-3, 150)


def _random_rsvp_json(rng: random.Random) -> str:
    def maybe_corrupt(value: object) -> object:
        return (
            value
            if rng.random() < 0.9
            else rng.choice([None, "2", 2.0, 2.5, True, [1], {"x": 1}, 2**64, 7])
        )

    topics = [
        "go",
        " Go ",
        "GO",
        "Été",
        "\tgo",
        "",
        " ",
        None,
        3,
        ["go"],
        *"abcdefghijkl",
    ]
    community_id = rng.randrange(6)
    fields = {
        "response": maybe_corrupt(
            rng.choice(["yes", "yes", "yes", "yes", "no", "waitlist", "YES"])
        ),
        "guests": maybe_corrupt(rng.choice([0, 0, 0, 2, -1])),
        "member": maybe_corrupt(
            {"member_id": maybe_corrupt(community_id * 10 + rng.randrange(8))}
        ),
        "event": maybe_corrupt(
            {
                "event_id": maybe_corrupt(rng.randrange(3)),
                "event_name": maybe_corrupt(rng.choice(['"quoted"', "é\n"])),
                "time": maybe_corrupt(
                    rng.choice([START_MS, 0, -5, 253402300799999, 253402300800000])
                ),
            }
        ),
        "group": maybe_corrupt(
            {
                "group_id": maybe_corrupt(community_id * 10 + rng.randrange(5) - 20),
                "group_name": maybe_corrupt("\U0001f600"),
                "group_city": maybe_corrupt(rng.choice(["Ara", "ara"])),
                "group_country": maybe_corrupt(rng.choice(["xa", "xb"])),
                "group_topics": maybe_corrupt(rng.choices(topics, k=rng.randrange(7))),
            }
        ),
        "venue": maybe_corrupt(
            {"lat": maybe_corrupt(-0.125), "lon": maybe_corrupt(1e-7)}
        ),
    }
    included_fields = [field for field in fields.items() if rng.random() < 0.95]
    mtime = (
        START_MS
        + 86_400_000 * rng.choice([0, 0, 1, 3])
        + 300_000 * rng.randrange(-4, 10)
        + rng.choice([0, 0, 1])
    )
    included_fields += [
        ("rsvp_id", rng.choice([0, rng.randrange(200), rng.randrange(200)])),
        ("mtime", mtime),
    ]
    rng.shuffle(included_fields)
    return (
        rng.choice(["", "", " \t"])
        + json.dumps(dict(included_fields), ensure_ascii=rng.random() < 0.5)
        + rng.choice(["", " "])
    )


def _build_feed_lines(rng: random.Random) -> list[tuple]:
    texts = [_random_rsvp_json(rng) for _ in range(400)]
    texts += rng.sample(texts, 80) + EDGE_CASE_TEXTS * 2 + INVALID_RSVPS
    ids = rng.sample(range(-50, 5_000), len(texts))
    return _with_duplicates(
        rng,
        [
            (i, rng.choice(FEEDS), _random_timestamp(rng, 1_800, 150), text)
            for i, text in zip(ids, texts)
        ],
    )


def _random_log_timestamp(rng: random.Random) -> datetime | None:
    return _random_timestamp(rng, 43_200, 16, first=-7 * 86_400)


def _build_feed_log(rng: random.Random) -> list[tuple]:
    payloads = [None, "", "a", "A", "a ", "é"]
    records = [
        (
            rng.choice(FEEDS),
            _offset(rng),
            _random_log_timestamp(rng),
            rng.choice(payloads),
        )
        for _ in range(700)
    ]
    single_record_feeds = [
        ("negative", -2, timestamp_at(0), "x"),
        ("timeless", 0, None, "x"),
        ("uncommitted", 3, timestamp_at(0), "x"),
    ]
    return _with_duplicates(
        rng, records + single_record_feeds + [("prompt", 0, timestamp_at(0), "x")]
    )


def _build_feed_positions(rng: random.Random) -> list[tuple]:
    return [
        ("main", 9),
        ("Main", None),
        ("a/b=c", 2 * LARGE_INT),
        ("", -3),
        ("trimmed", 41),
        ("idle", -1),
        ("negative", -5),
    ]


def _build_feed_commits(rng: random.Random) -> list[tuple]:
    commits = [
        (
            rng.choice([*FEEDS, "no log"]),
            seq,
            rng.choice([None, -2, seq // 3, seq // 3, seq // 4]),
            _random_log_timestamp(rng),
        )
        for seq in range(-3, 300)
    ]
    recent_commits = [
        ("main", 1_000 + seq, rng.randrange(3), _random_timestamp(rng, 300, 12))
        for seq in range(30)
    ]
    return _with_duplicates(
        rng,
        commits
        + recent_commits
        + [("prompt", 0, 0, timestamp_at(0)), ("unreadable", 0, None, None)],
    )


def _build_feed_batches(rng: random.Random) -> list[tuple]:
    def random_offset_range() -> tuple[int | None, int | None]:
        start = rng.choice(
            [None, _offset(rng), rng.randrange(-1, 20), rng.randrange(-1, 20)]
        )
        return start, rng.choice(
            [
                None,
                _offset(rng),
                *((start or 0) + rng.randrange(-1, 5) for _ in range(6)),
            ]
        )

    ranges = [
        (rng.choice(FEEDS), *random_offset_range(), _random_log_timestamp(rng))
        for _ in range(200)
    ]
    ranges += [
        ("main", None, rng.randrange(4), _random_timestamp(rng, 300, 12))
        for _ in range(40)
    ]
    ranges += [
        ("chained", offset - 1, offset, timestamp_at(0)) for offset in range(30)
    ] + [("main", -LARGE_INT, 2**62, None)]
    return [(batch_id, *fields) for batch_id, fields in enumerate(ranges)]


def _build_feed_responses(rng: random.Random) -> list[tuple]:
    fragments = [
        "a",
        "\n{}\n",
        " ",
        "\n",
        "\r",
        "\r\n",
        "\n\r",
        "\ufeff",
        "\u2028",
        "\x85",
        "\x0c",
        "\U0001f600",
    ]
    bodies = [
        None,
        "",
        "\n",
        "\r\n",
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(150)),
    ]
    statuses = [200, 200, 204, 299, 199, 300, 503, None]
    return [
        (
            i,
            rng.choice(FEEDS),
            _random_timestamp(rng, 60, 9),
            rng.choice(statuses),
            body,
        )
        for i, body in enumerate(bodies)
    ]


def _build_feed_chunks(rng: random.Random) -> list[tuple]:
    fragments = [
        b"a",
        b"\n",
        b"\r",
        b"\r\n",
        b"\r\n",
        "é".encode(),
        "\U0001f600".encode(),
        b"\xff",
        b"\xe2\x82",
        b"\0",
    ]
    chunks = []
    for connection_id in range(25):
        body, payloads = (
            b"".join(
                rng.choices(
                    fragments, k=300 if connection_id == 0 else rng.randrange(12)
                )
            ),
            [],
        )
        while body:
            size = rng.choice([0, 1, 1, 2, 5])
            payloads.append(body[:size] or rng.choice([b"", None]))
            body = body[size:]
        missing_seq = (
            rng.randrange(len(payloads) + 1) if connection_id % 4 == 1 else None
        )
        chunks += [
            (connection_id, seq, "main", _random_timestamp(rng, 1, 99), payload)
            for seq, payload in enumerate(payloads)
            if seq != missing_seq
        ]
    return _with_duplicates(
        rng, chunks + [(99, -1, "main", None, b"x\n"), (98, 0, "main", None, None)]
    )


def _build_archive_lines(rng: random.Random) -> list[tuple]:
    def format_archive_timestamp(ts: datetime) -> str:
        if rng.random() < 0.4:
            ts = datetime.fromtimestamp(0, UTC) + timedelta(
                milliseconds=int(ts.timestamp())
            )
        offset_minutes, zone = rng.choice([(0, "Z"), (330, "+05:30"), (-300, "-05:00")])
        return (ts + timedelta(minutes=offset_minutes)).isoformat(
            timespec="milliseconds"
        )[:23] + zone

    log_records = [
        (feed, ts, payload)
        for feed, _, ts, payload in rows("feed_log")
        if ts and payload is not None
    ]
    lines = [
        (feed, json.dumps({"timestamp": format_archive_timestamp(ts), "rsvp": text}))
        for feed, ts, text in rng.sample(log_records, 400)
    ]
    edge_case_timestamps = [
        *(
            "2024-02-30T00:00:00.000Z",
            "2024-02-29T23:59:59.999-00:00",
            "2024-03-05T24:00:00.000Z",
        ),
        *(
            "2024-03-05T00:00:60.000Z",
            "2024-03-05T00:08:10Z",
            "2024-03-05 00:08:10.000Z",
            "2024-03-05T00:08:10.000",
        ),
        *(
            "2024-03-05T00:08:10.000Z\n",
            "2024-03-05T00:08:10.000+25:00",
            "2024-03-05T00:08:10.000z",
            5,
            None,
        ),
        *(
            "1970-01-01T00:00:00.000Z",
            "1970-01-01T00:30:00.000+01:00",
            "1971-01-01T00:30:00.000+01:00",
        ),
        *(
            "1971-01-01T00:00:00.000Z",
            "1582-10-10T00:00:00.000Z",
            "9999-12-31T00:00:00.000Z",
        ),
    ]
    edge_case_lines = [
        json.dumps({"timestamp": ts, "rsvp": "x"}) for ts in edge_case_timestamps
    ]
    valid_prefix = '{"timestamp":"2024-03-05T00:08:10.000Z"'
    edge_case_lines += [
        json.dumps({"rsvp": text, "timestamp": "2024-03-05T00:08:10.000Z", "x": 1})
        for text in EDGE_CASE_TEXTS
    ]
    edge_case_lines += [
        None,
        "",
        "[]",
        valid_prefix,
        valid_prefix + "}",
        valid_prefix + ',"rsvp":5}',
        valid_prefix + ',"RSVP":"x"}',
        f' {valid_prefix},"rsvp":""}} ',
    ]
    edge_case_lines += [f'{valid_prefix},"rsvp":"x"}}' * 2]
    lines += [("main", line) for line in edge_case_lines]
    return [
        (0 if i >= 400 else rng.randrange(20), i, feed, line)
        for i, (feed, line) in enumerate(lines)
    ]


def _build_archive_manifest(rng: random.Random) -> list[tuple]:
    return _with_duplicates(
        rng,
        [
            (file_id, FEEDS[file_id % 6], _random_log_timestamp(rng))
            for file_id in [*range(16), 77]
        ],
    )


def _build_source_specs(rng: random.Random) -> list[tuple]:
    formats = [
        "random_alpha",
        "random_alpha",
        "Random_ALPHA",
        "rsvp_feed",
        "RSVP_feed",
        "random_alpha ",
        "",
        None,
    ]
    lengths = [None, "5", "5", "+3", "-0", "0", "007", "40", "-1"]
    lengths += ["5.0", " 5", "5\n", "", "\u0665", "2147483648", "9" * 30]
    definitions = [(name, length, None) for name in formats for length in lengths]
    definitions += itertools.product(formats[2:4], [None, "x", "5"], ["", "a INT"])
    counts = [None, -1, 0, 1, 2, 3, 700]
    specs = [
        (i, *definition, _random_timestamp(rng, 1, 9), rng.choice(counts))
        for i, definition in enumerate(definitions)
    ]
    max_length_spec = (900, "random_alpha", "2147483647", None, None, 0)
    high_volume_spec = (901, "random_alpha", "1", None, timestamp_at(0.9), 40_000)
    return [*specs, max_length_spec, high_volume_spec]


def _build_alpha_records(rng: random.Random) -> list[tuple]:
    values = [
        None,
        "",
        "abc",
        "aaaaa",
        "Zz019",
        "zz019",
        "abcd ",
        "abcdé",
        "abcd\n",
        "0123456",
    ]
    timestamps = [
        None,
        timestamp_at(7.179575),
        *(datetime.fromtimestamp(seconds, UTC) for seconds in (1_704_067.207, -0.5)),
    ]
    records = [
        (
            rng.choice([1, rng.randrange(16), 5_000]),
            rng.choice(timestamps),
            rng.choice(values),
        )
        for _ in range(400)
    ]
    return records + [(6_000, None, None), (6_001, None, "")]


BUILDERS = {
    "feed_lines": _build_feed_lines,
    "feed_log": _build_feed_log,
    "feed_positions": _build_feed_positions,
    "feed_commits": _build_feed_commits,
    "feed_batches": _build_feed_batches,
    "feed_responses": _build_feed_responses,
    "feed_chunks": _build_feed_chunks,
    "archive_lines": _build_archive_lines,
    "archive_manifest": _build_archive_manifest,
    "source_specs": _build_source_specs,
    "alpha_records": _build_alpha_records,
}
