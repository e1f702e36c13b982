"""Tests for mart and audit jobs, using small datasets with hand-computed expected results."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablehaul import run_sql
from tablehaul.jobs import audits, marts
from tablehaul.jobs.membership import SCRIPTS_DIR, create_seeded_warehouse
from tablehaul.session import session_settings
from tablehaul.sinks.warehouse import TableDraft
from tests.expected import to_multiset, get_query_plan

NOON = datetime(2024, 3, 10, 12)
JUNE = datetime(2024, 6, 5)


@pytest.fixture
def tables(sample_tables, tmp_path):
    """Return a function that writes the given tables as Parquet, leaving other columns null and other tables empty."""

    def write_tables(**table_data):
        for path in Path(sample_tables).glob("*.parquet"):
            columns, *rows = table_data.get(path.stem, [""])
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            schema = pa.schema(
                field.with_nullable(True) for field in pq.read_schema(path)
            )
            pq.write_table(pa.Table.from_pylist(records, schema), tmp_path / path.name)
        return str(tmp_path)

    return write_tables


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_visit_preferences_as_of_join_handles_ties_nulls_and_skew(
    spark, tables, monkeypatch
):
    columns = "user_id preference_type_id preference_value created_on modified_on"
    version_by_visit = {
        (1, minutes_after_noon(-1)): (None, None),
        (1, NOON): (NOON, "yes"),
        (1, minutes_after_noon(29)): (NOON, "yes"),
        (1, minutes_after_noon(9000)): (minutes_after_noon(30), None),
        (1, None): (None, None),
        (None, JUNE): (None, None),
        (2, JUNE): (None, None),
    }
    version_by_visit |= {
        (9, minutes_after_noon(offset)): (
            minutes_after_noon(offset // 100 * 100),
            str(offset // 100),
        )
        for offset in range(0, 20_000, 7)
    }
    data_dir = tables(
        facility_visits=[
            "visit_id user_id visited_at",
            *((0, *visit) for visit in [*version_by_visit] * 2),
        ],
        preference_types=[
            "preference_type_id preference_name",
            (1, "News"),
            (2, "Other"),
        ],
        landed_preferences=[
            columns,
            (1, 1, "no", NOON, None),
            (1, 1, None, NOON, None),
            (2, 2, "other", NOON, None),
        ],
        preference_deltas=[
            columns,
            *[
                (1, 1, "yes", minutes_after_noon(-50), NOON),
                (1, 1, None, None, minutes_after_noon(30)),
                (None, 1, "nobody", NOON, None),
            ],
            (2, 1, "timeless", None, None),
            *(
                (9, 1, str(step), minutes_after_noon(100 * step), None)
                for step in range(200)
            ),
        ],
    )
    input_tables = [
        "facility_visits",
        "landed_preferences",
        "preference_deltas",
        "preference_types",
    ]
    plans, original_add = [], TableDraft.add
    monkeypatch.setattr(
        TableDraft,
        "add",
        lambda draft, df: plans.append(get_query_plan(df)) or original_add(draft, df),
    )
    warehouse = create_seeded_warehouse(spark, data_dir, *input_tables)
    run_sql(
        warehouse, SCRIPTS_DIR / "visit_preferences.sql", params="preference_name-News"
    )
    expected = [
        (0, *visit, *version) for visit, version in version_by_visit.items()
    ] * 2
    assert to_multiset(warehouse.table("visit_preferences").read()) == to_multiset(
        expected
    )
    (plan,) = plans
    assert plan.split("\n\n")[0].count(".facility_visits") == 2


def test_current_visits_keeps_latest_record_and_breaks_ties_by_fee(spark, tables):
    rows = [
        (1, Decimal(9), NOON, None),
        (1, Decimal(2), NOON, JUNE),
        (1, Decimal(3), NOON, JUNE),
        *[(2, None, None, None)] * 2,
    ]
    current_df = marts.current_visits(
        spark, tables(facility_visits=["visit_id fee created_on modified_on", *rows])
    )
    assert to_multiset(current_df.select("visit_id", "fee")) == to_multiset(
        [(1, 3), (2, None)]
    )


def test_preference_history_starts_new_period_only_when_value_changes(spark, tables):
    changes = [
        (7, 1, value, minutes_after_noon(offset))
        for offset, value in {
            0: "a",
            5: "a",
            70: "a",
            80: None,
            200: None,
            300: "a",
        }.items()
    ]
    data_dir = tables(
        preference_deltas=[
            "user_id preference_type_id preference_value modified_on",
            *changes,
            (7, 2, "b", NOON),
        ],
        preference_types=[
            "preference_type_id is_maintain_history",
            (1, True),
            (2, False),
        ],
    )
    expected_periods = [
        (1, "a", NOON, minutes_after_noon(80)),
        (2, None, minutes_after_noon(80), minutes_after_noon(300)),
        (3, "a", minutes_after_noon(300), None),
    ]
    assert to_multiset(marts.preference_history(spark, data_dir)) == to_multiset(
        (7, 1, *period) for period in expected_periods
    )


def test_typed_preferences_casts_values_into_typed_columns(spark, tables):
    cases = {
        (1, " TRUE "): ("ok", True, None, None),
        (2, "-12"): ("ok", None, -12, None),
        (2, "1.5"): ("invalid", None, None, None),
        (3, "2024-02-29"): ("ok", None, None, date(2024, 2, 29)),
        (3, "2023-02-29"): ("invalid", None, None, None),
        (3, "None"): ("missing", None, None, None),
        (4, "x"): ("unknown_type", None, None, None),
    }
    data_dir = tables(
        user_preferences=["preference_type_id preference_value", *cases],
        preference_types=[
            "preference_type_id value_data_type",
            (1, "Bool"),
            (2, "int"),
            (3, "DATE"),
        ],
    )
    assert to_multiset(marts.typed_preferences(spark, data_dir)) == to_multiset(
        (None, input_row[0], *expected, None) for input_row, expected in cases.items()
    )


def test_summaries_aggregate_by_account_month_and_day(spark, tables):
    visits = [
        (1, 7, 2, NOON, Decimal(5)),
        (1, 7, 2, NOON, Decimal(5)),
        (2, 7, 1, JUNE, Decimal(-1)),
        (3, 7, 1, None, None),
    ]
    data_dir = tables(
        facility_visits=["visit_id user_id facility_id visited_at fee", *visits],
        user_accounts=["user_id", (7,), (8,)],
        user_preferences=[
            "user_id preference_type_id is_active",
            (8, 1, True),
            (8, 1, True),
            (8, 2, False),
        ],
        facility_budgets=[
            "facility_id budget_date planned_fees",
            (2, date(2024, 2, 15), Decimal(4)),
        ],
        facilities=["facility_id", (2,)],
    )
    assert to_multiset(marts.user_summary(spark, data_dir)) == to_multiset(
        [(7, 3, 9, JUNE, 1, 0), (8, 0, 0, None, None, 1)]
    )
    assert to_multiset(marts.budget_variance(spark, data_dir)) == to_multiset(
        [
            (2, date(2024, 2, 1), 4, 0, -4, -4),
            (2, date(2024, 3, 1), 0, 10, 10, 6),
            (1, date(2024, 6, 1), 0, -1, -1, -1),
        ]
    )
    metrics_by_date = {
        row.visit_date: row[2:]
        for row in marts.facility_calendar(spark, data_dir).collect()
    }
    march_metrics = [metrics_by_date[date(2024, 3, day)] for day in (9, 10, 16, 17)]
    assert len(metrics_by_date) == 182 and march_metrics == [
        (0, 0, None),
        (2, 2, NOON.date()),
        (0, 2, NOON.date()),
        (0, 0, NOON.date()),
    ]


def test_corrected_visit_refreshes_both_old_and_new_visit_dates(spark, tables):
    day1, day2, day3 = (NOON + timedelta(days=offset) for offset in range(3))
    rows = [
        (1, day1, None),
        (1, day2, JUNE),
        (2, day2, None),
        (3, day3, None),
        (4, None, JUNE),
    ]
    daily_df = marts.refreshed_visit_days(
        spark, tables(facility_visits=["visit_id visited_at modified_on", *rows])
    )
    assert to_multiset(
        daily_df.select("visit_date", "visit_rows", "batch_id")
    ) == to_multiset(
        [
            (day2.date(), 2, 1719799200),
            (day3.date(), 1, 1717207200),
            (None, 1, 1719799200),
        ]
    )


def test_account_surrogate_keys_are_contiguous_across_partitions_and_batches(
    spark, tables
):
    data_dir = tables(
        user_accounts=[
            "user_id created_on",
            *((10 * i, NOON) for i in range(1, 41)),
            (15, JUNE),
            (25, None),
        ],
        facility_visits=[
            "visit_id user_id",
            *((0, user_id) for user_id in (10, 400, 25, 17, None)),
        ],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        fact_df = marts.visits_with_account_keys(spark, data_dir).select(
            "user_id", "account_key", "added_batch", "is_placeholder"
        )
    assert to_multiset(fact_df) == to_multiset(
        [
            (10, 1, 1, False),
            (400, 40, 1, False),
            (17, 42, 2, True),
            (25, 43, 2, False),
            (None,) * 4,
        ]
    )


def test_account_audits_detect_discrepancies_when_row_counts_match(spark, tables):
    balance = Decimal(5)
    audit_values = ("crm", NOON, NOON)
    source_rows = [
        (1, 1, balance),
        (2, 1, balance),
        (3, 1, balance),
        (4, None, balance),
        (6, 1, None),
    ]
    landed_rows = [
        (1, 1, balance, 1),
        (2, 1, Decimal(4), 1),
        (4, None, balance, 1),
        (4, None, balance, 1),
        (5, None, None, 2),
    ]
    data_dir = tables(
        user_accounts=["user_id home_facility_id balance", *source_rows],
        landed_accounts=[
            "user_id home_facility_id balance etl_run_id etl_source_system_cd etl_row_create_dts etl_row_update_dts",
            *((*row, *audit_values) for row in landed_rows),
        ],
        facility_visits=["visit_id user_id", (1, 1), (2, 9), (3, 9), (4, None)],
    )
    assert all(row.passed for row in audits.count_checks(spark, data_dir).collect())
    assert to_multiset(audits.count_checks_by_facility(spark, data_dir)) == to_multiset(
        [(1, 4, 2, 0.5, False, 6), (None, 1, 3, -2, True, -5)]
    )
    assert to_multiset(audits.mismatched_accounts(spark, data_dir)) == to_multiset(
        [
            (2, "changed", 1, "balance"),
            (3, "missing", 0, ""),
            (4, "repeated", 2, ""),
            (5, "deleted", 1, ""),
            (6, "missing", 0, ""),
        ]
    )
    assert to_multiset(audits.orphaned_foreign_keys(spark, data_dir)) == to_multiset(
        [("facility_visits", "user_id", 9, 2)]
    )
    assert to_multiset(
        audits.rows_per_run(spark, data_dir).select(
            "etl_run_id", "row_count", "row_share"
        )
    ) == to_multiset([(1, 4, 0.8), (2, 1, 0.2)])


def test_preference_audits_report_data_quality_metrics_and_missed_rows(spark, tables):
    columns = "user_id preference_type_id preference_value"
    source_rows = [
        (1, 1, "a\tb"),
        (1, 1, "a\tb"),
        (2, 1, "None"),
        (2, 1, "é" * 51),
        (3, 1, None),
        (None, 1, None),
    ]
    data_dir = tables(
        user_preferences=[columns, *source_rows],
        landed_preferences=[columns, (1, 1, "a b"), (2, 1, "é" * 50)],
    )

    def run_source_audit(audit_job):
        return (
            audit_job(spark, data_dir)
            .filter("table_name = 'user_preferences'")
            .drop("table_name")
        )

    assert run_source_audit(audits.key_quality).collect() == [(6, 1, 3, 2, 1, 2)]
    assert ("preference_value", 100, 4, 2, 1, 1, 2, 102) in to_multiset(
        run_source_audit(audits.text_losses)
    )
    assert ("user_id", 6, 1, 3, 2) in to_multiset(
        run_source_audit(audits.column_profiles)
    )
    missed_df = audits.missed_preferences(spark, data_dir).select(
        "user_id", "preference_value", "reason"
    )
    assert to_multiset(missed_df) == to_multiset(
        [(2, "None", "outdated"), (3, None, "never_loaded")]
    )


def test_missed_preferences_keeps_duplicates_and_distinguishes_null_from_empty_string(
    spark, tables
):
    columns = "user_id preference_type_id preference_value"
    previous_day = NOON - timedelta(days=1)
    landed_rows = [
        (1, 1, None),
        (1, 1, None),
        (2, 1, ""),
        (3, 1, "a"),
        (3, 1, "b"),
        (None, 0, "x"),
        (0, None, "x"),
    ]
    matched_rows = [(1, 1, None), (2, 1, ""), (3, 1, "a"), (3, 1, "b")]
    source_rows = [
        *(
            (*row, NOON, None)
            for row in [*matched_rows, (None, 1, "y"), (4, None, "y")]
        ),
        *[(1, 1, "", previous_day, NOON)] * 2,
        (2, 1, None, None, None),
        (3, 1, "c\n", NOON, previous_day),
        (3, 1, "next run", NOON, JUNE),
        (0, 0, "x", None, previous_day),
    ]
    data_dir = tables(
        user_preferences=[f"{columns} created_on modified_on", *source_rows],
        landed_preferences=[columns, *landed_rows],
    )
    assert to_multiset(audits.missed_preferences(spark, data_dir)) == to_multiset(
        [
            *[(1, 1, "", NOON, "outdated")] * 2,
            (2, 1, None, None, "outdated"),
            (3, 1, "c\n", NOON, "outdated"),
            (0, 0, "x", previous_day, "never_loaded"),
        ]
    )


def test_missed_preferences_prunes_unused_columns_before_shuffle(spark, tables):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(audits.missed_preferences(spark, tables()))
    shuffled_columns = [
        re.findall(r"(\w+)#", exchange_input)
        for exchange_input in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]
    assert max(shuffled_columns, key=len) == [
        "user_id",
        "preference_type_id",
        "preference_value",
        "last_change",
    ]
