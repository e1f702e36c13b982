from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from tablehaul.functions import text, times
from tablehaul.functions.names import column, to_sql_literal
from tablehaul.session import report_frame

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120000)


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_scrub_replaces_each_line_break_and_tab_with_a_space(spark):
    assert (
        evaluate_expression(spark, text.scrub(lit(" a\r\nb\tc\vd\fe ")))
        == " a  b c d\fe "
    )


def test_truncate_to_bytes_never_splits_multibyte_character(spark):
    truncated = array(
        *(
            text.truncate_to_bytes(lit("aé€😀z"), width)
            for width in (0, 2, 3, 9, 10, 11, None)
        )
    )
    assert evaluate_expression(spark, truncated) == [
        "",
        "a",
        "aé",
        "aé€",
        "aé€😀",
        "aé€😀z",
        "aé€😀z",
    ]


def test_truncate_to_bytes_preserves_invalid_utf8(spark):
    latin1 = lit(b"caf\xe9 au lait").cast("string")
    assert (
        evaluate_expression(spark, text.truncate_to_bytes(latin1, 8).cast("binary"))
        == b"caf\xe9 au "
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.none() | st.text("aé€😀\n\t ", max_size=12), min_size=30),
    width=st.integers(0, 16),
)
def test_clean_matches_scrub_followed_by_byte_truncation(spark, values, width):
    def reference_clean(value):
        return value and value.replace("\n", " ").replace("\t", " ").encode()[
            :width
        ].decode(errors="ignore")

    df = report_frame(spark, [(value,) for value in values], "value string")
    for value, cleaned in df.select("value", text.clean(col("value"), width)).collect():
        assert cleaned == reference_clean(value)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    in_gap = times.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    before_gap = times.timestamp_ntz_literal(datetime(2024, 3, 10, 1))
    assert evaluate_expression(spark, times.hour_start(in_gap)) == datetime(
        2024, 3, 10, 2
    )
    assert (
        evaluate_expression(spark, times.micros_between(before_gap, in_gap))
        == 5_400_120_000
    )
    assert evaluate_expression(spark, times.epoch_seconds(in_gap)) == 1_710_037_800
    assert (
        evaluate_expression(
            spark,
            times.epoch_seconds(
                times.timestamp_ntz_literal(datetime(1969, 12, 31, 23, 59, 59, 5))
            ),
        )
        == -1
    )


def test_zoned_timestamp_converts_to_utc_timestamp_ntz(spark):
    zoned_timestamp = lit("2024-03-10 04:30:00.12+02:00").cast("timestamp")
    assert (
        evaluate_expression(spark, times.to_utc_timestamp_ntz(zoned_timestamp))
        == DST_GAP_TIMESTAMP
    )


def test_time_of_day_parses_only_valid_hh_mm_ss(spark):
    parsed = transform(
        lit(["05:30:01", "24:00:00", "5:30:00", "05:30", "05:30:00\n"]),
        times.time_of_day,
    )
    assert evaluate_expression(spark, parsed) == [
        datetime(1970, 1, 1, 5, 30, 1),
        None,
        None,
        None,
        None,
    ]


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    assert spark.range(1).toDF("a.b `c`").select(column("a.b `c`")).first()[0] == 0
    raw_value = "it's \\n ${spark.master}"
    assert spark.sql(f"SELECT {to_sql_literal(raw_value)}").first()[0] == raw_value
