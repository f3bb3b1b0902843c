"""Tests for column expressions, using hand-written cases and Python reference implementations."""

from datetime import UTC, date, datetime, timedelta, timezone
from itertools import product

from pyspark.sql.functions import lit, struct

from rollcall.functions import batches, csv_text, dates, identifiers, text
from tests.support import format_csv_line, edit_distance, make_df


def evaluate(spark, expression, inputs):
    """Evaluate an expression over column ``x`` and return a dict of input to result."""
    return dict(
        make_df(spark, "x string", [(x,) for x in inputs])
        .select("x", expression)
        .collect()
    )


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_dates_are_repaired_without_calendar_validation(spark):
    cases = {
        None: (None, None, False),
        "19800304": ("1980-03-04", None, True),
        "1980/03/04": ("1980-03-04", None, True),
        "1980-03": ("1980-03-01", "day", True),
        "1980": ("1980-01-01", "month_day", True),
        "800304": ("8003-04-01", "day", True),
        "15821010": ("1582-10-10", None, True),
        "0000": ("0000-01-01", "month_day", False),
        "19000229": ("1900-02-29", None, False),
        "04/03/1980": ("0403-19-80", None, False),
        "19803": ("1980-3-", None, False),
        "1980034": ("1980-03-4", None, False),
        "198003041230": ("1980-03-041230", None, False),
        "UNKNOWN": ("--", None, False),
        "١٩٨٠": ("--", None, False),
        " ": ("--", None, False),
    }
    repaired = dates.repair_date("x")
    imputed_part = dates.get_imputed_part(text.extract_digits("x"))
    is_valid = dates.try_parse_date(repaired).isNotNull()
    assert evaluate(spark, struct(repaired, imputed_part, is_valid), cases) == cases


def test_extract_batch_date_uses_only_first_match(spark):
    cases = {
        "reply_registry_audit_file_2024-02-29_0001.csv": date(2024, 2, 29),
        "registry_audit_file_x registry_audit_file_2024-01-02": date(2024, 1, 2),
        "registry_audit_file_2023-02-29 registry_audit_file_2024-01-02": None,
        "clinic list 2024-01-02": None,
    }
    assert evaluate(spark, batches.extract_batch_date("x"), cases) == cases


def test_nhs_number_validation_errors(spark):
    cases = {
        "9434765919": None,
        "943 476,5919": None,
        None: "blank",
        " ,": "blank",
        "943476591": "format",
        "943-476-5919": "format",
        "9434765919\n": "format",
        "٩434765919": "format",
        "9999999999": "filler",
        "9434765918": "check_digit",
    }
    assert evaluate(spark, identifiers.get_nhs_number_error("x"), cases) == cases


def test_names_are_upper_cased_by_full_unicode_rules_and_not_trimmed(spark):
    cases = {"Strauß": "STRAUSS", " zoë ": " ZOË ", None: ""}
    assert evaluate(spark, text.upper_or_empty("x"), cases) == cases


def test_is_one_edit_apart_matches_brute_force(spark):
    def is_single_edit(a, b):
        transpositions = (
            a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)
        )
        return a != b and (edit_distance(a, b) == 1 or b in transpositions)

    pairs_df = make_df(
        spark,
        "a string, b string",
        list(product(generate_strings("aé😀", 4), repeat=2)),
    )
    for a, b, actual in pairs_df.select(
        "a", "b", text.is_one_edit_apart("a", "b")
    ).collect():
        assert actual == is_single_edit(a, b), (a, b)


def test_record_formatting_and_parsing_match_csv_module(spark):
    values = [string or None for string in generate_strings('a ,"\\#\r\0', 3)]
    values_df = make_df(spark, "x string", [(value,) for value in values])
    lines_df = values_df.withColumn(
        "line", csv_text.format_record(["x", None, "x", "x"])
    )
    parsed = csv_text.parse_record("line", {"first": 0, "inner": 2, "last": 3}, width=4)
    round_trip_df = lines_df.select("*", parsed, csv_text.count_fields("line"))
    for value, line, fields, field_count in round_trip_df.collect():
        assert line == format_csv_line([value, None, value, value])
        assert (*fields, field_count) == (value, None, value, value, None, 4)


def test_parser_handles_malformed_quoting_and_large_fields(spark):
    # Synthetic lines, deliberately corrupted for this test.
    lines = ['"', 'a,"b', 'a,"b"c,d', 'a,b"c,d', 'a,"' + 'x,""' * 50_000 + '"']
    result_col = struct(
        csv_text.parse_record("x", {"a": 0}, 2), csv_text.count_fields("x")
    )
    field_counts = [count for _, count in evaluate(spark, result_col, lines).values()]
    assert field_counts == [1, 2, 3, 3, 2]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    noon = datetime(2024, 6, 1, 12, 0, 0, 5)
    offset_time = noon.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=-7)))
    timestamp_cols = [
        *map(dates.time_literal, [noon, offset_time]),
        dates.to_utc_timestamp_ntz(lit(offset_time)),
    ]
    assert tuple(spark.range(1).select(*timestamp_cols).first()) == (noon, noon, noon)
