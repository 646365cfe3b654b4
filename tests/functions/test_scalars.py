from datetime import UTC, datetime

from pyspark.sql import functions as F

from sluiceway.functions import numbers, text, times
from sluiceway.functions.columns import pack, unpack
from tests.comparison import collect_rows


def assert_cases(spark, function, cases, input_type="string"):
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"place int, value {input_type}"
    )
    actual = sorted(collect_rows(input_df.select("place", function(F.col("value")))))
    assert dict(zip(cases, (result for _, result in actual))) == cases


def test_tokenizers(spark):
    sample = "It's #Café_2 #x#y İ"
    assert_cases(
        spark,
        text.letter_words,
        {sample: ["It", "s", "Café", "x", "y", "İ"], None: None},
    )
    assert_cases(spark, text.ascii_words, {sample: ["It's", "Caf", "x", "y"]})
    assert_cases(spark, text.index_terms, {sample: ["it", "s", "caf", "_2", "x", "y"]})
    assert_cases(spark, text.hashtags, {sample: ["Café_2", "x#y"], "# #": []})


def test_lines(spark):
    assert_cases(
        spark,
        text.lines,
        {"": [], "\n": [""], "a\r\nb\rc\n\nd e": ["a", "b", "c", "", "d e"]},
    )


def test_string_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    hashes = {
        "": 0,
        "ab": 3105,
        "\U0001f600": 1772899,
        "polygenelubricants": -(2**31),
        None: None,
    }
    assert_cases(spark, text.string_hash, hashes)


def test_formatting_renders_nulls(spark):
    assert_cases(
        spark,
        lambda value: text.format_delimited(value, F.lit(1), delimiter="\t"),
        {"a": "a\t1", None: "null\t1"},
    )
    assert_cases(
        spark, text.printed_members, {(1, None): "1,null", (): ""}, "array<int>"
    )


def test_strict_number_parsing_and_floor_division(spark):
    cases = {
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7\n": None,
        "4.0": None,
        "": None,
    }
    assert_cases(
        spark,
        lambda value: numbers.parse_number(value, numbers.SIGNED_INTEGER, "int"),
        cases,
    )
    quotients = {number: number // 10 for number in (-1, -10, 9, 2**62 + 9)}
    assert_cases(spark, lambda value: numbers.floor_div(value, 10), quotients, "long")


def test_parse_message_time(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid_cases = {
        "1709208000000": noon,
        "2024-02-29T12:00:00.5Z": noon.replace(microsecond=500_000),
        "2024-02-29T17:30:00.1239+05:30": noon.replace(microsecond=123_000),
        "2024-02-28T12:01:00-23:59": noon,
    }
    invalid_inputs = [
        "2023-02-29T12:00:00Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T12:00:00",
        "-1",
        "1" * 14,
        "soon",
    ]
    assert_cases(
        spark, times.parse_message_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamps_are_parsed_and_formatted_in_given_time_zone(spark):
    # 02:30 on this date falls in a DST gap in the session time zone.
    instant = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    pattern = "MM/dd/yyyy, HH:mm"
    formatted = "03/10/2024, 02:30"
    assert_cases(
        spark,
        lambda value: times.parse_time(value, pattern),
        {formatted: instant, "3/10/2024, 02:30": None},
    )
    assert_cases(
        spark,
        lambda value: times.format_time(value, pattern),
        {instant: formatted, None: None},
        "timestamp",
    )
    assert_cases(
        spark,
        lambda value: times.format_time(value, "HH:mm", "Asia/Kolkata"),
        {instant: "08:00"},
        "timestamp",
    )


def test_pack_unpack_round_trip(spark):
    schema = (
        "struct<at: timestamp, data: binary, big: long, ratio: double, text: string>"
    )
    values = [
        (
            datetime(1969, 1, 2, 3, 4, 5, 678_901, UTC),
            b"\xff",
            2**62 + 1,
            float("inf"),
            "",
        ),
        (None,) * 5,
    ]
    assert_cases(
        spark,
        lambda value: unpack(pack(value), schema),
        dict(zip(values, values)),
        schema,
    )
