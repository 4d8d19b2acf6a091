import json
import random
import unicodedata
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.support.compare import rows
from tests.support.tables import millis
from tunemart.functions import cleaning, clock, text
from tunemart.functions.json_values import explode_keys, parse_objects


@pytest.fixture
def evaluate(spark):
    def apply(function, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return apply


def test_round_epoch_millis_rounds_half_to_even(evaluate):
    values = [0, 499, 500, 501, 1500, 2500, 10**14 - 500, 10**14 - 1500]
    assert evaluate(clock.round_epoch_millis, "bigint", values) == [
        0,
        0,
        0,
        1,
        2,
        2,
        10**11,
        10**11 - 2,
    ]


def test_out_of_range_timestamps_return_null(evaluate):
    for function in (clock.event_time, clock.event_date):
        assert (
            evaluate(function, "bigint", [None, -1, 10**14, 2**63 - 1, -(2**63)])
            == [None] * 5
        )


def test_calendar_fields_match_python_datetime(evaluate):
    rng = random.Random(0)
    edge_cases = [
        "2024-12-29 23:59:59.600",
        "2021-01-03 12:00:00",
        "2024-03-10 02:30:00",
        "2024-02-29 00:00:00",
    ]
    values = [*map(millis, edge_cases), *(rng.randrange(10**14) for _ in range(300))]

    def build_calendar_struct(value):
        time = clock.event_time(value)
        fields = clock.calendar_fields(time).values()
        return F.struct(
            clock.format_timestamp(time), clock.floor_time(time, 3600), *fields
        )

    times = [
        datetime.fromtimestamp(round(value / 1000), UTC).replace(tzinfo=None)
        for value in values
    ]
    assert [
        tuple(row) for row in evaluate(build_calendar_struct, "bigint", values)
    ] == [
        (
            str(t),
            t.replace(minute=0, second=0),
            t.hour,
            t.day,
            t.isocalendar().week,
            t.month,
            t.year,
            t.weekday() < 5,
        )
        for t in times
    ]


def test_utc_to_local_repeats_local_time_at_dst_fall_back(evaluate):
    values = [millis("2024-11-03 05:30:00"), millis("2024-11-03 06:30:00")]
    local = evaluate(
        lambda value: clock.utc_to_local(clock.event_time(value), "America/New_York"),
        "bigint",
        values,
    )
    assert local == [datetime(2024, 11, 3, 1, 30)] * 2


def test_parse_identifier_accepts_only_ascii_digits(evaluate):
    values = ["007", "0", "9" * 18, "1" * 19, "", " 7", "7\n", "+7", "7.0", "٣", None]
    assert (
        evaluate(cleaning.parse_identifier, "string", values)
        == [7, 0, 10**18 - 1] + [None] * 8
    )


def test_falsy_values_become_null_by_type(spark):
    df = spark.createDataFrame(
        [
            ("", 0, Decimal(0), False),
            ("0", 1, Decimal("0.5"), True),
            (" ", -1, None, None),
        ],
        "text string, whole int, fraction decimal(3,1), flag boolean",
    )
    cleaned_df = df.select(
        *(
            cleaning.falsy_to_null(F.col(field.name), field.dataType)
            for field in df.schema
        )
    )
    assert rows(cleaned_df) == [
        (None, None, None, None),
        (" ", -1, None, None),
        ("0", 1, Decimal("0.5"), True),
    ]


def test_only_outer_quotes_are_stripped(evaluate):
    assert evaluate(cleaning.strip_quotes, "string", ['""a "b" c"', '"""', ' "a"']) == [
        'a "b" c',
        "",
        ' "a',
    ]


def test_normal_form_normalizes_case_whitespace_and_unicode(evaluate):
    values = [" CAFÉ \t\r\n Noir ", "Café", "İ ΟΔΟΣ", "a b", "가", "Å", " "]
    expected = ["café noir", "café", "i̇ οδος", "a b", "가", "å", ""]
    assert evaluate(text.normal_form, "string", [*values, None]) == [*expected, None]
    assert all(unicodedata.is_normalized("NFC", value) for value in expected)


def test_file_path_helpers(evaluate):
    paths = [
        "a.json",
        "a/b/_c.json",
        ".a/b.json",
        "a/.b.json",
        ".json",
        "a.JSON",
        "a.json.bak",
    ]
    assert evaluate(text.is_json_file, "string", paths) == [True] * 3 + [False] * 4
    assert evaluate(text.folder_name, "string", paths[:3]) == ["", "a/b", ".a"]


def _is_single_json_object(source):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(source, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_malformed_json_detection_matches_python(spark):
    # Synthetic inputs, intentionally malformed.
    sources = [
        "{}{}",
        "{},{}",
        "{}]}",
        '{},{"_end_of_text":0}]}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "null",
        "[{}]",
    ]
    rng = random.Random(0)
    for _ in range(5000):
        chars = list(
            '{"a": "x\\"y", "b": [1, {"a": -2.5e3}], "c": false, "d": "\\u00e9"}'
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 2)] = rng.choices(
                "{}[]\",:\\ \t\n01e.-/'", k=rng.randint(0, 1)
            )
        sources.append("".join(chars))
    df = spark.createDataFrame([(source,) for source in sources], "source string")
    expected = sorted((source,) for source in sources if _is_single_json_object(source))

    parsed = parse_objects(df, "source", ["a", "c"])
    assert rows(parsed.rows.filter(parsed.is_object), "source") == expected
    assert rows(explode_keys(df, "source").filter("key IS NULL"), "source") == expected


def test_json_values_preserve_type_and_precision(spark):
    expected = {
        "0": (None, None, 0, None),
        '"0"': ("0", "0", None, Decimal(0)),
        "-0.0": (None, None, None, None),
        "false": (None, None, None, None),
        '"false"': ("false", "false", None, None),
        '""': (None, "", None, None),
        "null": (None, None, None, None),
        '12, "b": "12"': ("12", None, 12, Decimal(12)),
        '"\\u00312"': ("12", "12", None, Decimal(12)),
        '"x", "a": 3': ("3", None, 3, Decimal(3)),
        "9" * 45: ("9" * 45, None, None, None),
        "0.1000000000000000015": (
            "0.1000000000000000015",
            None,
            None,
            Decimal("0.100000000000000002"),
        ),
        "1e400": ("1e400", None, None, None),
        "1e-400": ("1e-400", None, None, Decimal(0)),
        "0.00E+5": (None, None, None, None),
        '12345678.50, "b": "\\"1.5"': (
            "12345678.50",
            None,
            None,
            Decimal("12345678.5"),
        ),
        '[1, "2"], "b": 0.5': ('[1,"2"]', None, None, None),
        '"x: 1.50 \\" -3"': ('x: 1.50 " -3', 'x: 1.50 " -3', None, None),
        '"1,5"': ("1,5", "1,5", None, None),
    }
    sources = [(value, f'{{"A": 1, "a": {value}}}') for value in expected]
    df = spark.createDataFrame(sources, "value string, source string")
    parsed = parse_objects(df, "source", ["a"])
    field = parsed["a"]
    number = cleaning.parse_number(
        field.text_if_set(), cleaning.SCIENTIFIC_PATTERN, DecimalType(38, 18)
    )
    columns = [field.text_if_set(), field.string(), field.whole_number(), number]
    result_df = parsed.rows.select("value", *columns)
    assert {value: tuple(rest) for value, *rest in result_df.collect()} == expected


def test_duplicate_json_key_uses_type_of_last_occurrence(spark):
    source = '{"a": 1, "b": {"x": 1, "x": 2}, "a": "1", "": [], "c": null, "d": "true", "e": true}'
    keys_df = explode_keys(
        spark.createDataFrame([(source,)], "source string"), "source"
    ).filter("key IS NOT NULL")
    assert rows(keys_df, "key", "json_type") == [
        ("", "array"),
        ("a", "string"),
        ("b", "object"),
        ("c", "null"),
        ("d", "string"),
        ("e", "boolean"),
    ]
