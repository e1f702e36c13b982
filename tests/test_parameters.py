"""Tests for SQL script parameters and statement splitting."""

from datetime import date, datetime

import pytest

from tablehaul import monthly_windows
from tablehaul.plans.parameters import (
    substitute_placeholders,
    parse_parameters,
    resolve_parameters,
)
from tablehaul.plans.sql_text import split_statements


def test_parse_parameters_splits_key_and_value_on_first_hyphen():
    assert parse_parameters(" day - 2020-01-01,n--5, empty-") == {
        "day": "2020-01-01",
        "n": "-5",
        "empty": "",
    }
    assert parse_parameters(" ") == {}


@pytest.mark.parametrize("text", ["a", "a-1,", "a-1, b", "-1"])
def test_parse_parameters_rejects_malformed_string(text):
    with pytest.raises(ValueError):
        parse_parameters(text)


def test_default_parameters_cover_full_date_range():
    defaults = {
        "from_date": "1776-07-04",
        "to_date": "9999-12-31",
        "batch_id": "-1",
        "batch_no": "-1",
    }
    assert resolve_parameters() == defaults
    assert resolve_parameters({"to_date": None}, from_date="", batch_id=0) == defaults


def test_arguments_override_parameters_and_batch_no_matches_batch_id():
    assert resolve_parameters("batch_id-7, batch_no-8")["batch_no"] == "7"
    resolved = resolve_parameters(
        {"batch_id": 7, "from_date": "x"}, datetime(2020, 1, 2, 3, 4), batch_id=9
    )
    assert (resolved["from_date"], resolved["batch_id"], resolved["batch_no"]) == (
        "2020-01-02 03:04:00",
        "9",
        "9",
    )


@pytest.mark.parametrize(
    ("given", "used"),
    [
        ("2024-06-01T02:00:59.999999", "2024-06-01 02:00:59"),
        ("2024-06-01T02:00:59.5Z", None),
        ("2024-06-01T02:00:59", None),
        ("2024-06-01 02:00:59.5", None),
    ],
)
def test_whole_seconds_truncates_only_fractional_iso_from_date(given, used):
    resolved = resolve_parameters(from_date=given, to_date=given, whole_seconds=True)
    assert (resolved["from_date"], resolved["to_date"]) == (used or given, given)
    assert resolve_parameters(from_date=given)["from_date"] == given


def test_placeholders_are_substituted_in_order_and_case_sensitively():
    assert (
        substitute_placeholders("'$[?a]' $[?a]", {"a": "<$[?b]>", "b": r"\1", "A": "x"})
        == r"'<\1>' <\1>"
    )
    assert substitute_placeholders("1 -- $[?retired]", {}) == "1 -- $[?retired]"
    with pytest.raises(ValueError, match="'b'"):
        substitute_placeholders("$[?a]", {"b": "1", "a": "$[?b]"})


@pytest.mark.parametrize(
    "statements",
    [
        [],
        ["SELECT ';', \"a;b\", `c;d`", r"SELECT 'it\'s;', 'it''s;', r'\'", "SELECT 2"],
        [
            "SELECT /*+ REBALANCE */ 1 -- it's; fine\n + 1",
            "SELECT /* a; /* nested; */ b; */ 2",
        ],
        [
            "SELECT CASE WHEN w.end > 0 THEN 1 END, begin FROM t",
            "SELECT (begin + end), 1 AS end FROM t",
            "SELECT 3",
        ],
        [
            "BEGIN DECLARE EXIT HANDLER FOR DIVIDE_BY_ZERO BEGIN SELECT 1; END; SELECT 1 / 0; END",
            "SELECT 2",
        ],
        [
            "BEGIN IF true THEN SELECT 1; END IF; CASE WHEN true THEN BEGIN SELECT 2; END; END CASE; END",
            "SELECT 3",
        ],
        ["BEGIN", "SELECT 1", "BEGIN TRANSACTION", "COMMIT"],
    ],
)
def test_split_statements_splits_only_on_top_level_semicolons(statements):
    script = (
        "-- first; comment\n" + " ;\n;".join(statements) + " -- no semicolon at the end"
    )
    assert [statement.text for statement in split_statements(script)] == statements


def test_monthly_windows_split_on_month_boundaries():
    windows = monthly_windows(date(2024, 1, 20), date(2024, 3, 1), first_batch_id=5)
    assert [(str(w.from_date), str(w.to_date), w.batch_id) for w in windows] == [
        ("2024-01-20", "2024-02-01", 5),
        ("2024-02-01", "2024-03-01", 6),
    ]
    assert monthly_windows(date(2024, 3, 1), date(2024, 1, 1)) == []
