"""Test staging with synthetic raw records, many of which are intentionally invalid."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import executed_plan, is_staging_empty, rows
from tunemart.sources.files import read_documents, read_lines
from tunemart.staging.delimited import build_delimited_stager
from tunemart.staging.logs import build_json_stager, build_log_stager
from tunemart.staging.songs import build_song_stager
from tunemart.staging.stager import (
    Stager,
    build_schema,
    build_python_transformer,
    json_files_to_raw_input,
    lines_to_raw_input,
)


@pytest.fixture
def raw(spark):
    def make_raw_df(*texts):
        lines = [("a.json", line_no, text) for line_no, text in enumerate(texts, 1)]
        return spark.createDataFrame(
            lines, "file_path string, line_no bigint, raw_text string"
        )

    return make_raw_df


def make_play_json(user='"7"', ts="1500", extra_fields=""):
    return f'{{"page": "NextSong", "userId": {user}, "ts": {ts}{extra_fields}}}'


def test_build_schema_requires_list_or_mapping_of_strings():
    assert build_schema(["a", "b"]).simpleString() == "struct<a:string,b:string>"
    for invalid_columns in ("a", {"a"}, None, [1], {"a": int}):
        with pytest.raises(TypeError):
            build_schema(invalid_columns)


def test_build_schema_maps_sql_types_to_spark_types(spark):
    schema = build_schema(
        {"a": "TEXT", "b": "INTEGER", "c": "DECIMAL", "d": "TIMESTAMP", "e": "BOOLEAN"}
    )
    assert (
        schema.simpleString()
        == "struct<a:string,b:int,c:decimal(38,18),d:timestamp_ntz,e:boolean>"
    )


def test_numeric_columns_preserve_fractional_digits(raw):
    stager = build_json_stager("prices", {"a": "NUMERIC", "b": "dec", "c": "FLOAT"})
    staged = stager.stage(raw('{"a": 1.5, "b": 2.5, "c": 0.1}'))
    assert rows(staged.accepted, "a", "b", "c") == [
        (Decimal("1.5"), Decimal("2.5"), 0.1)
    ]


def test_non_utf8_file_is_quarantined(spark, tmp_path):
    for encoding in ("utf-8", "latin-1"):
        (tmp_path / f"{encoding}.json").write_bytes(
            '{"title": "Café"}'.encode(encoding)
        )
    transformer = build_python_transformer(
        ["title"], lambda path, text: [text.split('"')[3:4]]
    )
    stagers = build_json_stager("titles", ["title"]), Stager(
        "titles", ["title"], transformer
    )
    for raw_df in (
        json_files_to_raw_input(read_documents(spark, str(tmp_path))),
        lines_to_raw_input(read_lines(spark, str(tmp_path))),
    ):
        for staged in (stager.stage(raw_df) for stager in stagers):
            assert rows(staged.accepted, "file_path", "title") == [
                ("utf-8.json", "Café")
            ]
            assert rows(staged.rejected, "file_path", "reason") == [
                ("latin-1.json", "malformed")
            ]


def test_each_log_line_is_staged_dropped_or_quarantined(raw):
    valid_lines = [
        make_play_json(),
        make_play_json(user="8", ts="0"),
        make_play_json(user='"0"'),
    ]
    dropped_lines = [
        make_play_json(user="0"),
        make_play_json(user='""'),
        make_play_json(user="false", ts="null"),
        '{"page": "Home", "userId": "x"}',
        "{}",
    ]
    expected_rejections = {
        " \t": "blank",
        make_play_json()[:-1]: "malformed",
        make_play_json() + make_play_json(): "malformed",
        make_play_json(user="7.0", ts="null"): "bad_user",
        make_play_json(user="true"): "bad_user",
        make_play_json(ts='"1500"'): "bad_ts",
        make_play_json(ts="1500.0"): "bad_ts",
        make_play_json(ts="-1"): "bad_ts",
        make_play_json(ts=str(10**14)): "bad_ts",
    }
    staged = build_log_stager().stage(
        raw(*valid_lines, *dropped_lines, *expected_rejections)
    )
    assert rows(staged.accepted, "line_no", "user_id", "start_time") == [
        (1, 7, datetime(1970, 1, 1, 0, 0, 2)),
        (2, 8, datetime(1970, 1, 1)),
        (3, 0, datetime(1970, 1, 1, 0, 0, 2)),
    ]
    assert dict(rows(staged.rejected, "raw_text", "reason")) == expected_rejections


def test_staged_timestamps_use_configured_time_zone(raw):
    accepted_df = (
        build_log_stager("Asia/Tokyo")
        .stage(raw(make_play_json(ts="1735657200000")))
        .accepted
    )
    assert rows(accepted_df, "start_time", "year", "week") == [
        (datetime(2025, 1, 1), 2025, 1)
    ]


def test_each_line_is_parsed_once(raw):
    plan = executed_plan(build_log_stager().stage(raw(make_play_json())).accepted)
    assert plan.count("from_json(StructField(items") == 1


def test_song_stager_validates_numeric_fields(raw):
    valid = [
        '{"year": "1999", "duration": "1.5e2"}',
        '{"year": 0, "duration": 0.0}',
        '{\n"year": "0", "Duration": 5\n}',
    ]
    invalid = [
        '{"year": 1999.0}',
        '{"year": 2147483648}',
        '{"year": " "}',
        '{"duration": "3:41"}',
        '{"duration": 1e20}',
    ]
    staged = build_song_stager().stage(raw(*valid, *invalid))
    assert rows(staged.accepted, "line_no", "year", "duration") == [
        (1, 1999, 150),
        (2, None, None),
        (3, 0, None),
    ]
    assert dict(rows(staged.rejected, "raw_text", "reason")) == dict.fromkeys(
        invalid, "bad_number"
    )


def test_delimited_stager_parses_and_validates_lines(raw):
    stager = build_delimited_stager(
        "songs", {"title": "text", "duration": "decimal(3,1)"}
    )
    staged = stager.stage(
        raw(' "a\\ \t-1.25', "\t", "", "a", "a\t1\t", "a\t1e1", "a\t99.95")
    )
    assert rows(staged.accepted, "title", "duration") == [
        (None, None),
        (' "a\\ ', Decimal("-1.3")),
    ]
    assert [reason for _, reason in rows(staged.rejected, "line_no", "reason")] == [
        "blank",
        "field_count",
        "field_count",
        "bad_number",
        "bad_number",
    ]


def test_load_publishes_target_and_quarantine_tables(raw, warehouse):
    stager = build_json_stager("flags", {"isOn": "boolean"})
    loaded_df = stager.load(
        raw('{"isOn": false}', "oops", '{"isOn": "maybe"}', "{}"),
        warehouse,
        numbered=True,
    )
    assert (stager.table_name, stager.columns) == ("flags", ["is_on"])
    assert (
        rows(loaded_df)
        == rows(warehouse.read("flags"))
        == [(1, "a.json", 1, False), (2, "a.json", 4, None)]
    )
    assert rows(warehouse.read("flags_quarantine"), "line_no", "reason") == [
        (2, "malformed"),
        (3, "bad_value"),
    ]


def test_stager_supports_python_transformer(raw):
    def count_down(path, text):
        return (
            (number, None if number == 1 else "more")
            for number in range(int(text), 0, -1)
        )

    columns = {"number": "bigint", "note": "text"}
    staged = Stager(
        "counts", columns, build_python_transformer(list(columns), count_down)
    ).stage(raw("2", "0", "x"))
    assert rows(staged.accepted, "line_no", "number", "note") == [
        (1, 1, None),
        (1, 2, "more"),
    ]
    assert rows(staged.rejected, "reason", "raw_text") == [("ValueError", "x")]


def test_python_transformer_receives_path_and_can_emit_many_rows_per_file(spark, raw):
    tokenizer = build_python_transformer(
        ["source", "word"], lambda path, text: ((path, word) for word in text.split())
    )
    stager = Stager("words", {"source": "text", "word": "int"}, tokenizer)
    text = " ".join(map(str, range(1, 100_001)))
    with stager.scope(raw(text), view="words", numbered=True):
        assert (
            spark.sql(
                "SELECT count(*) FROM words WHERE id = word AND source = 'a.json'"
            ).first()[0]
            == 100_000
        )


def test_row_ids_follow_input_order_when_transformer_shuffles(raw):
    def shuffle_lines(lines_df):
        return lines_df.repartition(3, "raw_text").selectExpr("*", "raw_text AS number")

    with Stager("numbers", {"number": "int"}, shuffle_lines).scope(
        raw(*map(str, range(1, 30))), numbered=True
    ) as staged:
        assert rows(staged.accepted, "id", "number") == [
            (number, number) for number in range(1, 30)
        ]


def test_staging_is_cleaned_up_when_load_fails(spark, raw):
    with pytest.raises(ZeroDivisionError), build_log_stager().scope(
        raw(make_play_json()), view="staged_plays"
    ):
        assert spark.sql("SELECT user_id FROM staged_plays").first()[0] == 7
        assert not is_staging_empty(spark)
        raise ZeroDivisionError
    assert is_staging_empty(spark) and not spark.catalog.tableExists("staged_plays")
