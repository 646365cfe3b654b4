"""Generate small test tables that cover edge cases.

All content, including the posts, contact details and corrupted lines, is synthetic.
Timestamps are coarse-grained so that rows often fall exactly on window ends, deadlines and session
gaps. The surrounding hours include a local midnight and a daylight saving time transition.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 3, 10, 7, tzinfo=UTC)
USERS = ["hot"] * 5 + [None, "", "ann", "Ann", "ann ", "a", "bo_1", "\U0001f600", "～"]
TEAMS = ["hot"] * 3 + [None, "", "red", "Red", 'b"l\\ue']
SCORES = [
    *range(20),
    None,
    None,
    -3,
    -700,
    -2_000,
    250,
    500,
    1_200,
    2**31 - 1,
    -(2**31),
]
TEXTS = [
    "",
    " ",
    "\n",
    ",; ",
    ",a,,b;; ",
    "the Thing and band, thinking\r\nit's 'quoted'\rStraße ŉ\n\nlast\n",
    "éte İz Kelvin snake_case 42 \U00020000\U00020001 ΐ",
    "#tag #Tag #tag#more ##x # #t b\t#\U0001f600 #～ @ann_12x @Bo_3 @c_4",
    "#t1 #t2 #t3 #t4 #t5 #t6 #t7 #t8 #t9 #ta #tb #tc",
    "extraordinarily unremarkable " + "\U00020000" * 9,
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DELAYS = [0] * 8 + [-1.5, 0.5, 1, 2, 5, 10, 30, 60, 65, 120, 150, 1440, 1500]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write one ``<table>.parquet`` per table."""
    builders = [
        game_actions,
        game_messages,
        chat_posts,
        traffic_lines,
        edit_lines,
        feed_lines,
        weather_days,
        news_events,
        country_codes,
        player_profiles,
        profile_lines,
        cell_mutations,
        documents,
    ]
    for builder in builders:
        random = Random(seed)
        table = builder(random)
        shuffled = table.take(random.sample(range(table.num_rows), table.num_rows))
        pq.write_table(shuffled, output_dir / f"{builder.__name__}.parquet")


def _table(rows: list[tuple], **column_types: pa.DataType | str) -> pa.Table:
    return pa.table(
        [list(column) for column in zip(*rows)], schema=pa.schema(column_types)
    )


def _build_lines_table(lines: list[str]) -> pa.Table:
    return _table(list(enumerate(lines)), line_id="int64", line="string")


def _times(random: Random) -> tuple[datetime, datetime]:
    event_time = START + timedelta(
        minutes=random.choice([1, 5, 30]) * random.randrange(9)
        + 60 * random.randrange(2)
    )
    jitter = timedelta(microseconds=random.choice([0] * 8 + [1, -1, 1_000]))
    arrival_time = event_time + timedelta(minutes=random.choice(_DELAYS))
    return (
        (event_time + jitter, arrival_time)
        if random.random() < 0.5
        else (event_time, arrival_time + jitter)
    )


def _generate_json_lines(
    random: Random, count: int, fields: dict[str, tuple[list[str], list[str]]]
) -> list[str]:
    """Generate JSON lines whose fields are mostly typical values and occasionally edge cases or missing."""

    def make_line() -> str:
        values = {
            name: random.choice(value_pools[random.random() < 0.07])
            for name, value_pools in fields.items()
        }
        return (
            "{"
            + ",".join(f'"{name}": {value}' for name, value in values.items() if value)
            + "}"
        )

    invalid_lines = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{make_line()}]",
        make_line()[:-9],
        make_line() + " x",
        make_line() + make_line(),
    ]
    return (
        [make_line() for _ in range(count)]
        + invalid_lines
        + [
            make_line() + "]",
            f"{make_line()},{make_line()}",
            f" {make_line()}\t",
            "{'a': 1}",
        ]
    )


def game_actions(random: Random) -> pa.Table:
    rows = []
    for delivery_id in range(700):
        event_time, arrival_time = _times(random)
        event_time = random.choice(
            [event_time] * 40 + [None, event_time + timedelta(hours=3)]
        )
        payload = random.choice(USERS), random.choice(TEAMS), random.choice(SCORES)
        rows.append(
            (
                2**60 + delivery_id,
                random.randrange(300),
                *payload,
                event_time,
                arrival_time,
            )
        )
    rows += [(-delivery_id, *row[1:]) for delivery_id, row in enumerate(rows[:20])]
    payload_columns = {"user_name": "string", "team": "string", "score": "int32"}
    return _table(
        rows,
        delivery_id="int64",
        action_id="int64",
        **payload_columns,
        event_time=_TIMESTAMP_TYPE,
        arrival_time=_TIMESTAMP_TYPE,
    )


def game_messages(random: Random) -> pa.Table:
    rows = []
    for message_id in range(500):
        event_time, arrival_time = _times(random)
        millis = str(int(event_time.timestamp() * 1000))
        iso = f"{event_time:%Y-%m-%dT%H:%M:%S}"
        score = random.choice(
            [
                *map(str, range(20)),
                "900",
                "+7",
                "-0",
                " 5\t",
                "4.5",
                "",
                "2147483648",
                "٣",
            ]
        )
        played_at = random.choice(
            [millis] * 30
            + ["0", "28800000", "28800001", "-5", "9" * 18, "9" * 20, "x", ""]
        )
        fields = [
            random.choice(USERS) or " ",
            random.choice(TEAMS) or "\x01",
            score,
            played_at,
            "later",
            "extra",
        ]
        edge_case_timestamps = [
            None,
            "",
            f" {millis}",
            f"{millis}\n",
            "1" * 14,
            "9" * 13,
            "0",
            iso,
            "2024-02-30T10:00:00Z",
        ]
        timestamp = random.choice(
            [millis] * 50
            + [f"{iso}Z", f"{iso}.9999999+00:30", f"{iso}.5-23:59"] * 3
            + edge_case_timestamps
        )
        rows.append(
            (
                message_id,
                ",".join(fields[: random.choice([5] * 20 + [0, 3, 4, 6])]),
                timestamp,
                arrival_time,
            )
        )
    return _table(
        rows + rows[:30],
        message_id="int64",
        line="string",
        timestamp_ms="string",
        arrival_time=_TIMESTAMP_TYPE,
    )


def chat_posts(random: Random) -> pa.Table:
    rows = []
    for post_id in range(150):
        event_time, arrival_time = _times(random)
        rows.append(
            (
                post_id,
                random.choice(USERS),
                random.choice(TEXTS),
                random.choice([event_time] * 20 + [None]),
                arrival_time,
            )
        )
    timestamp_columns = {"event_time": _TIMESTAMP_TYPE, "arrival_time": _TIMESTAMP_TYPE}
    return _table(
        rows + rows[:15],
        post_id="int64",
        author="string",
        body="string",
        **timestamp_columns,
    )


def traffic_lines(random: Random) -> pa.Table:
    def sample_value(typical_values: list[str], edge_cases: list[str]) -> str:
        return random.choice(edge_cases if random.random() < 0.08 else typical_values)

    rows = []
    for line_id in range(500):
        event_time, arrival_time = _times(random)
        timestamp = sample_value(
            [f"{event_time:%m/%d/%Y %H:%M:%S}"],
            ["", "02/30/2024 07:00:00", "3/10/2024 07:00:00", "timestamp"],
        )
        station = random.choice(["1", "1", "2", "3", ""])
        freeway = random.choice(["9", "9", "5", ""])
        location = [station, freeway, "N", sample_value(["ML"], ["OR"])]
        totals = [
            "5",
            "100",
            sample_value(["3", "40", "999999999"], ["0", "-1", "", "+2", "1234567890"]),
            "0.1",
        ]
        fields = [
            timestamp,
            *location,
            *totals,
            sample_value(["50", "50.0", "61.5", "-2"], ["", "1e3", ".5", "NaN"]),
        ]
        for _ in range(8):
            fields += [
                "10",
                sample_value(["7", "9", "0", "-1"], ["", "x"]),
                sample_value(["0.25"], [""]),
                "60.5",
                "0",
            ]
        fields = random.choice(
            [fields] * 20 + [fields[:47] + [""] * 3, fields[:48], fields[:10], []]
        )
        file_name = "district" + random.choice(
            [".csv", ".csv.gz", ".csv.bz2", ".csv.zip", ".csv.deflate", " 2+%.csv"]
        )
        rows.append((line_id, file_name, ",".join(fields), arrival_time))
    return _table(
        rows,
        line_id="int64",
        file_name="string",
        line="string",
        arrival_time=_TIMESTAMP_TYPE,
    )


def edit_lines(random: Random) -> pa.Table:
    month_end = 1_675_209_600
    period_end = 647 * 30 * 86_400
    timestamps = [
        str(boundary + 1_800 * step)
        for boundary in (month_end, period_end, 0)
        for step in range(-12, 8)
    ]
    fields = {
        "title": (['"Page"', r'"é\n\"\\😀"', '""'], ["7", "null", ""]),
        "revision_id": (
            ["1", "-9223372036854775808"],
            ['"1"', "1.0", "1e2", "9223372036854775808", "null"],
        ),
        "contributor_username": (
            ['"Bot"', '"bot"', '"B\\u006ft"', '""', '"Ann"', '"Bo"'],
            ["null", "", "5"],
        ),
        "timestamp": (
            timestamps,
            ['"1675209600"', "1675209600000", "1675209600.0", "null", ""],
        ),
        "is_minor": (["true", "false"], ['"true"', "1", "null"]),
        "comment": (['"fix"', ""], ["[]", "{}"]),
        "Title": ([""], ['{"nested": [1, {"title": 2}]}']),
    }
    return _build_lines_table(_generate_json_lines(random, 200, fields))


def feed_lines(random: Random) -> pa.Table:
    names = ["Ann", "ann", "Ann ", "", 'B"o\\', "Cy"]
    values = ["x@example.test", "", 'a"b\\', "a\tb", "555-0100"]
    rows = [
        (
            feed,
            random.choice(names[offset:])
            + random.choice(["\t", "\t", "\t\t", " "])
            + random.choice(values),
        )
        for offset, feed in enumerate(["email", "phone", "snailmail"])
        for _ in range(15)
    ]
    team_scores = [
        json.dumps([team, goals])
        for team in ("A", "a", "é", "")
        for goals in (0, 1, -1, 2**31 - 1)
    ]
    edge_case_scores = [
        '["A", "1"]',
        '["A", null]',
        '["A", 1, 2]',
        '["A"]',
        "[1, 1]",
        '["A", 2147483648]',
        '["A", 1.0]',
        "",
    ]
    matches = _generate_json_lines(
        random,
        150,
        {
            "host": (team_scores, edge_case_scores),
            "guest": (team_scores, [*edge_case_scores, '"A"', "{}"]),
        },
    )
    rows += [("matches", line) for line in matches]
    rows += [
        ("routes", line)
        for line in ["1\tnorth", "2\tnorth", "3", "1\tsouth\twest", "\tnowhere", "2\t"]
    ]
    return _table(
        [(line_id, *row) for line_id, row in enumerate(rows)],
        line_id="int64",
        feed="string",
        line="string",
    )


def weather_days(random: Random) -> pa.Table:
    choices = [
        [1, 1, 2, 2**60 + 1],
        ["2023"] * 9 + [None, "NA"],
        ["7", "07", "7", "1", "13", "", None, "+7", "7 ", "1234567890"],
        ["1", "31", "99", "1", ""],
        ["99.5", "100.2", "-3", "-0.0", "41.25", "5", None, "NA", "1e2", "5.", " 7"],
        [0.0, 6.6, 14.5, -1.25, None, math.nan, math.inf, -math.inf],
        [True, False, None],
    ]
    string_columns = dict.fromkeys(
        ["obs_year", "obs_month", "obs_day", "mean_temp"], "string"
    )
    rows = [tuple(map(random.choice, choices)) for _ in range(300)]
    return _table(
        rows,
        station_number="int64",
        **string_columns,
        mean_wind_speed="float64",
        tornado="bool",
    )


def news_events(random: Random) -> pa.Table:
    boundaries = [
        (2023, 3, 12, 8),
        (2023, 11, 6, 8),
        (2023, 1, 1, 0),
        (2024, 4, 1, 7),
        (2023, 7, 15, 7),
        (1969, 12, 29, 8),
    ]
    urls = [
        "http://a.test",
        "https://a.test:80/x/?q=1",
        "http://a.test?",
        "http://a.test/\n",
        " http://a.test",
    ]
    choices = [
        ["20230101", "", None],
        [
            None,
            "",
            " ",
            " Upper Lopeia ",
            "<b>&amp;\"'</b>",
            "Lopeia Lopeia",
            "a\r\nb",
            "bell\x07",
            "x%_y",
            "😀",
        ],
        [None, "", "AA", "aa", "BB", "CC", "DD", "ZZ"],
        [None, "HTTP://a.test", "]]></event>", *urls],
        [None, 0, 1, 2, 5, 5, 20, 60, 2**40],
        [None, math.nan, math.inf, 0.0, -1.5, 2.25, 7.0],
        [
            None,
            *(
                datetime(*boundary, tzinfo=UTC) - timedelta(microseconds=offset)
                for boundary in boundaries
                for offset in (0, 1)
            ),
        ],
    ]
    rows = [(event_id, *map(random.choice, choices)) for event_id in range(250)]
    string_columns = dict.fromkeys(
        ["sqldate", "actor1name", "actiongeo_countrycode", "sourceurl"], "string"
    )
    return _table(
        rows + rows[:20],
        event_id="int64",
        **string_columns,
        num_mentions="int64",
        avg_tone="f8",
        date_added=_TIMESTAMP_TYPE,
    )


def country_codes(_: Random) -> pa.Table:
    rows = [
        ("AA", "Lopeia"),
        ("BB", "Upper Lopeia"),
        ("BB", None),
        ("CC", None),
        ("DD", "%_"),
        ("DD", "%_"),
    ]
    return _table(
        [*rows, (None, "a"), ("", ""), ("EE", "\U0001f600"), ("FF", "\r\nb")],
        fipscc="str",
        humanname="str",
    )


def player_profiles(random: Random) -> pa.Table:
    phone_type = pa.struct({"area_code": pa.int64(), "local_number": pa.int64()})
    columns = {
        "customer_identifier": (
            "string",
            [None, "", *(f"C{number}" for number in range(30)), "c1", "C1 "],
        ),
        "user_name": ("string", ["hot", "ann", "", "nobody", "\U0001f600"]),
        "full_name": ("string", [None, "", "Ann Lee"]),
        "tier": (
            "string",
            [None, "", "free", "Free", "pro", "trial/eu", "none", "İ\U0001f600"],
        ),
        "age": ("int64", [None, 24, 25, 25, 59, 60, 2**31]),
        "lifetime_points": (
            "int64",
            [None, 0, 1, 1_000_000, 1_000_001, -(2**31), 2**62 + 1],
        ),
        "balance": (
            "float64",
            [None, 0.1, -4.92, 16779034.26, 1e-7, math.nan, -math.inf],
        ),
        "is_active": ("bool", [None, True, True, False]),
        "joined_on": ("date32", [None, date(2015, 1, 1), date(1969, 12, 31)]),
        "updated_at": (
            _TIMESTAMP_TYPE,
            [START.replace(microsecond=micros) for micros in (0, 200_000, 123_450, 1)],
        ),
        "avatar": ("binary", [None, b"", b"\xff", bytes(range(200))]),
        "phone_number": (phone_type, [None, (None, None), (109, None), (109, 5550100)]),
        "children": (pa.list_(pa.string()), [[], ["b", "a", "b"], [None, ""]]),
        "notes": ("string", [None, "", 'two\r\n"lines" ']),
    }
    rows = []
    for version in range(120):
        row = {name: random.choice(values) for name, (_, values) in columns.items()}
        rows.append(
            tuple(
                (
                    row
                    | {
                        "updated_at": row["updated_at"]
                        + timedelta(seconds=10 * version)
                    }
                ).values()
            )
        )
    return _table(
        rows + rows[:10],
        **{name: data_type for name, (data_type, _) in columns.items()},
    )


def profile_lines(random: Random) -> pa.Table:
    edge_case_integers = [
        "null",
        '"+7"',
        '"007"',
        "31.5",
        "3.0",
        '"x"',
        '" 1"',
        str(2**31),
        f'"{2**63}"',
        "true",
    ]
    phones = ['{"area_code":121,"local_number":"5"}', '{"area_code":null}', "{}", ""]
    fields = {
        "customer_identifier": (
            [f'"C{number}"' for number in range(15, 90)],
            ['""', "null", "5", ""],
        ),
        "user_name": (['"ann"', '"\\u00fc"'], ["null", "1"]),
        "full_name": (['"Ann Lee"', '""'], ["null", "", "[]"]),
        "tier": (['"free"', '"pro"', ""], ["null", "false"]),
        "age": (['"31"', "-4", ""], edge_case_integers),
        "lifetime_points": (['"1268"', "0"], edge_case_integers),
        "balance": (
            ["34.77", '"-0.02"', "5", "1e3", '"2E-2"', ""],
            ["null", '"NaN"', '"+1"', '"1."', "true"],
        ),
        "is_active": (
            ["true", "true", "false", ""],
            ["null", '"TRUE"', '"yes"', '"false"', "0"],
        ),
        "joined_on": (['"2019-04-10"', '"soon"'], ["20190410"]),
        "phone_number": (phones, ["null", '"5"', "[]"]),
        "children": (
            ['["b","a"]', "[]", ""],
            ["null", '"none"', '["a",null]', "[1]", '{"area_code":"x"}'],
        ),
        "Notes": ([""], ['"unknown"']),
    }
    lines = _generate_json_lines(random, 300, fields)
    return _build_lines_table(lines + lines[:5])


def cell_mutations(random: Random) -> pa.Table:
    choices = [
        [
            "dune",
            "dune#",
            "hub#totals",
            "hub#totals",
            "marsh",
            "marsh#",
            "",
            "\U0001f600",
        ],
        ["set_cell"] * 40
        + ["delete_column"] * 4
        + ["delete_family", "delete_family", "delete_row", "touch"],
        ["stats"] * 25 + ["info", ""] * 8 + [None],
        ["wins", "motto", ""] * 15 + [None],
        [START + timedelta(days=days) for days in range(3)] * 15 + [None],
        [b"", b"\x00", b"one", b"two"] * 10 + [None],
    ]
    rows = [
        (i, i // 3 + random.randrange(2) * (i % 30 < 9), *map(random.choice, choices))
        for i in range(500)
    ]
    string_columns = dict.fromkeys(
        ["row_key", "mutation", "column_family", "qualifier"], "string"
    )
    return _table(
        rows,
        mutation_id="int64",
        group_id="int64",
        **string_columns,
        cell_time=_TIMESTAMP_TYPE,
        cell_value="binary",
    )


def documents(random: Random) -> pa.Table:
    chunk_boundary_texts = [
        "x " * 511 + "x" + suffix
        for suffix in ("", "\n", "\r", "\r\n", "\r\ny", "é\n", "\n\n", "\r\r\n")
    ]
    texts = [
        None,
        *TEXTS,
        *TEXTS,
        *chunk_boundary_texts,
        "word " * 199 + "straddling " + "é\U00020000 " * 900,
    ]
    rows = [
        (doc_id, text, random.choice(["src0", "src1", "src10", "Src2", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    return _table(rows, doc_id="int64", text="string", source="string")
