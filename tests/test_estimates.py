"""Validate sketches against exact results, and models against a reference fit and held-out deliveries."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, isnotnull
from pyspark.sql.types import StructType

from tablehaul import TextFormat
from tablehaul.jobs import estimates
from tablehaul.operators import anomalies, sketches
from tablehaul.operators.forecast import forecast_daily_rows
from tablehaul.operators.lines import parse_lines
from tests.expected import to_multiset, get_data_dir, connect_duckdb


@pytest.fixture(params=["larger", "odd"])
def tables(request, odd_tables):
    return get_data_dir("sf0.1") if request.param == "larger" else odd_tables


def assert_near_rank(sorted_values, estimate, quantile):
    """Assert that ``estimate`` is in ``sorted_values`` with a rank error of at most 0.2% plus one row."""
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert (
        lower_rank <= (quantile + 0.002) * len(sorted_values) + 1
        and upper_rank >= (quantile - 0.002) * len(sorted_values) - 1
    )


def test_distinct_key_estimates_are_within_five_percent(spark, tables):
    exact = connect_duckdb(tables).sql("""
        SELECT coalesce(load_day, 'all'), count(*), count(DISTINCT visit_id), count(DISTINCT user_id)
        FROM (SELECT *, coalesce(CAST(created_on::DATE AS VARCHAR), 'undated') AS load_day FROM facility_visits)
        GROUP BY ROLLUP (load_day)
        """)
    estimated = estimates.distinct_keys_per_load_day(spark, tables).collect()
    for actual, expected in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_read_ranges_are_balanced(spark, tables):
    ids = [
        row[0]
        for row in connect_duckdb(tables)
        .sql("SELECT visit_id FROM facility_visits ORDER BY 1")
        .fetchall()
    ]
    boundaries = sorted(estimates.visit_read_ranges(spark, tables).collect())
    assert [(boundary.cut_no, boundary.row_total) for boundary in boundaries] == [
        (i, len(ids)) for i in range(1, 32)
    ]
    assert boundaries == sorted(boundaries, key=lambda boundary: boundary.upper_id)
    for boundary in boundaries:
        assert_near_rank(ids, boundary.upper_id, boundary.cut_no / 32)


def test_arrival_lag_percentiles_are_observed_values_within_rank_error(spark, tables):
    exact = connect_duckdb(tables).sql("""
        SELECT channel, list(lag ORDER BY lag)
        FROM (SELECT channel, epoch_us(created_on) - epoch_us(visited_at) AS lag FROM facility_visits)
        WHERE lag IS NOT NULL GROUP BY channel
        """)
    lags = dict(exact.fetchall())
    estimated = estimates.arrival_lags(spark, tables).collect()
    assert to_multiset(row[:2] for row in estimated) == to_multiset(
        (channel, pct) for channel in lags for pct in (50, 95, 99)
    )
    for row in estimated:
        assert row.lag_rows == len(lags[row.channel])
        assert_near_rank(lags[row.channel], row.lag_micros, row.pct / 100)


def test_finds_all_hot_keys_and_excludes_rare_keys(spark, tables):
    estimated = estimates.hot_visit_keys(spark, tables).collect()
    for column in ("user_id", "facility_id"):
        counts = Counter(
            row[0]
            for row in connect_duckdb(tables)
            .sql(f"SELECT {column} FROM facility_visits")
            .fetchall()
        )
        total, hot_keys = counts.total(), {
            row.key_value: row for row in estimated if row.column_name == column
        }
        assert {
            key
            for key, count in counts.items()
            if key is not None and count >= 0.01 * total
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert (
                key is not None
                and counts[key] >= 0.005 * total
                and row.row_total == total
            )
            assert abs(row.row_estimate - counts[key]) <= max(0.001 * total, 1)


def test_sketches_handle_empty_and_all_null_input(frame):
    nulls_df = frame([("a", None)], "day string, id bigint")
    for df, expected in [
        (nulls_df, [("a", 1, 0), ("all", 1, 0)]),
        (nulls_df.limit(0), [("all", 0, 0)]),
    ]:
        assert to_multiset(
            sketches.estimate_distinct(df, "day", {"ids": "id"}, "all")
        ) == to_multiset(expected)
        assert sketches.estimate_range_boundaries(df, "id", 4).collect() == []
        assert sketches.find_hot_keys(df, ["id"], 0.01).collect() == []


def test_forecast_matches_reference_least_squares_fit(frame):
    rng = random.Random(5)
    start = datetime(2024, 1, 3)
    counts = [rng.choice([0, day // 4 + 3 * (day % 7 == 2), 2]) for day in range(40)]
    rows = [
        (1, start + timedelta(days=day, hours=23))
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    loads_df = frame(
        [*rows, (None, start), (9, start), (1, None)], "site int, at timestamp_ntz"
    )
    date_bounds = [start.date() + timedelta(days=offset) for offset in (0, 31, 40)]
    forecast = sorted(
        forecast_daily_rows(
            loads_df, frame([(1,), (2,)], "site int"), "site", "at", *date_bounds
        ).collect()
    )

    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(40)],
        dtype=float,
    )
    predictions = (
        design_matrix[31:]
        @ np.linalg.lstsq(design_matrix[:31], counts[:31], rcond=None)[0]
    )
    assert [row.actual_rows for row in forecast] == counts[31:] + [0] * 9
    assert [row.expected_rows for row in forecast] == pytest.approx(
        [*predictions, *[0] * 9]
    )
    with pytest.raises(ValueError):
        forecast_daily_rows(
            loads_df,
            loads_df,
            "site",
            "at",
            date(2024, 1, 1),
            date(2024, 1, 8),
            date(2024, 2, 1),
        )


def test_flags_only_anomalous_held_out_deliveries(frame):
    rng = random.Random(7)

    # All deliveries are synthetic; each anomalous held-out delivery differs from the baseline in one respect.
    def generate_delivery(
        name,
        sender="till",
        size_factor=1.0,
        bad_line_rate=0.02,
        null_rate=0.05,
        amount_scale=1,
    ):
        for _ in range(round(rng.gauss(300, 25) * size_factor)):
            payer = "None" if rng.random() < null_rate else "7"
            line = (
                "?"
                if rng.random() < bad_line_rate
                else f"{payer}|{rng.lognormvariate(3, 0.6) * amount_scale:.2f}"
            )
            yield name, sender, datetime(2024, 6, 1), line

    def build_lines_df(*deliveries):
        rows = [line for lines in deliveries for line in lines]
        return frame(
            rows,
            "file_url string, sender string, delivered_at timestamp_ntz, line_text string",
        )

    def extract_features(lines_df):
        parsed_df = parse_lines(
            lines_df,
            StructType.fromDDL("payer int, amount decimal(12,2)"),
            TextFormat(),
        )
        return anomalies.delivery_traits(parsed_df, ["amount"])

    history_df = build_lines_df(
        *(generate_delivery(f"past {day}") for day in range(25)),
        generate_delivery("past fault", size_factor=9, bad_line_rate=0.9),
    )
    held_out_df = build_lines_df(
        *(generate_delivery(f"normal {day}") for day in range(20)),
        generate_delivery("size", size_factor=0.3),
        generate_delivery("bad_lines", bad_line_rate=0.3),
        generate_delivery("nulls:payer", null_rate=0.5),
        generate_delivery("level:amount", amount_scale=100),
        generate_delivery("stranger", sender="kiosk"),
    )
    scores_df = anomalies.score_deliveries(
        extract_features(held_out_df),
        anomalies.fit_baseline(extract_features(history_df)),
    )
    flagged = dict(scores_df.filter("unusual").select("file_url", "trait").collect())
    assert flagged == {
        name: name for name in ["size", "bad_lines", "nulls:payer", "level:amount"]
    } | {"stranger": None}
    assert (
        anomalies.exclude_anomalous_files(held_out_df, scores_df)
        .agg(count_distinct("file_url"))
        .first()[0]
        == 20
    )


def test_flags_mostly_malformed_files_despite_background_errors(spark):
    scores = estimates.anomalous_deliveries(spark, get_data_dir("sf0.01")).collect()
    corrupt_files = [row for row in scores if row.bad_lines > row.line_count / 2]
    assert corrupt_files and all(
        row.unusual and row.trait == "bad_lines" for row in corrupt_files
    )
    assert sum(row.unusual for row in scores) <= 0.05 * len(scores)


def test_every_delivered_file_is_scored(spark, tables):
    expected = (
        connect_duckdb(tables)
        .sql("SELECT file_url, count(*), true FROM feed_lines GROUP BY file_url")
        .fetchall()
    )
    scores_df = estimates.anomalous_deliveries(spark, tables)
    assert to_multiset(
        scores_df.select("file_url", "line_count", isnotnull("score"))
    ) == to_multiset(expected)


def test_screened_load_excludes_exactly_the_anomalous_files(spark):
    scores = estimates.anomalous_deliveries(spark, get_data_dir("sf0.01")).collect()
    loaded_counts_df = (
        estimates.screened_charges(spark, get_data_dir("sf0.01"))
        .groupBy("file_url")
        .count()
    )
    assert dict(loaded_counts_df.collect()) == {
        row.file_url: row.line_count - row.bad_lines
        for row in scores
        if not row.unusual
    }
