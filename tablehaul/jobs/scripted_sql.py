"""DuckDB queries for the expected results of the SQL script jobs."""

from tablehaul.jobs.exports_sql import value_field_sql
from tablehaul.jobs.membership_sql import (
    NIGHTLY_START,
    audit_columns_sql,
    changed,
    money,
    scrub_sql,
)

VISITS_OF_TWO_CHANNELS = """
SELECT visit_id, visited_at, channel AS var, TIMESTAMP '2024-06-01 07:00:00' AS from_date, 4711 AS batch_no
FROM facility_visits
WHERE channel IN ('app', 'kiosk') AND visited_at >= TIMESTAMP '2024-06-01 07:00:00'
"""

ACTIVE_SETTINGS = """
SELECT preference_type_id, preference_name, count(*) AS setting_rows, count(DISTINCT user_id) AS user_count,
       count(DISTINCT preference_value) AS value_count, 12 AS batch_id
FROM user_preferences p JOIN preference_types USING (preference_type_id)
WHERE p.is_active
GROUP BY 1, 2
HAVING count(*) >= 2
"""

FEES_BY_DIMENSION = f"""
SELECT channel AS dim_value, count(*) AS row_count, {money("sum(fee)")} AS fees, '2024-03-01' AS from_day
FROM facility_visits
WHERE fee > -15 AND visited_at >= TIMESTAMP '2024-03-01'
GROUP BY channel
"""


def _facility_days_sql(from_date: str, to_date: str) -> str:
    return f"""(
        SELECT CAST(visited_at AS DATE) AS visit_date, facility_id, count(*) AS visit_rows, {money("sum(fee)")} AS fees
        FROM facility_visits
        WHERE visited_at >= TIMESTAMP '{from_date}' AND visited_at < TIMESTAMP '{to_date}'
        GROUP BY ALL)"""


SINGLE_BATCH_VISITS = f"SELECT *, 9 AS batch_id, 9 AS batch_no FROM {_facility_days_sql('2024-05-01', '2024-06-01')}"

BACKFILLED_FACILITY_DAYS = f"""
SELECT *, if(visit_date BETWEEN DATE '2024-03-20' AND DATE '2024-04-09', 7, month(visit_date)::INTEGER) AS batch_id
FROM {_facility_days_sql("2024-01-01", "2024-07-01")}
"""

ALL_TIME_ACCOUNTS = f"""
SELECT CAST(date_trunc('month', created_on) AS DATE) AS created_month, count(*) AS account_count,
       {money("sum(balance)")} AS balance_total, '1776-07-04' AS from_date, '9999-12-31' AS to_date, -1 AS batch_no
FROM user_accounts
WHERE created_on >= TIMESTAMP '1776-07-04' AND created_on < TIMESTAMP '9999-12-31'
GROUP BY 1
"""

PREFERENCES_IN_SCHEDULER_WINDOW = """
SELECT user_id, preference_type_id, modified_on, '2024-06-01 02:00:00' AS from_date,
       '2024-06-15T12:30:00.250000' AS to_date
FROM user_preferences
WHERE modified_on > TIMESTAMP '2024-06-01 02:00:00' AND modified_on <= TIMESTAMP '2024-06-15 12:30:00.25'
"""

FACILITY_USAGE_AFTER_FAILURE = """
SELECT facility_id, if(count(visit_id) > 0, 'used', 'idle') AS kind, count(visit_id) AS visit_rows, 2 AS batch_id
FROM facility_visits FULL JOIN facilities USING (facility_id)
WHERE facility_id IS NOT NULL
GROUP BY facility_id
"""

CLEANED_ACCOUNTS = f"""
SELECT * EXCLUDE (blanked) REPLACE (
    if(blanked, NULL, email) AS email,
    if(blanked, {NIGHTLY_START}, etl_row_update_dts) AS etl_row_update_dts,
    if(blanked, 1719799200, etl_run_id) AS etl_run_id
)
FROM (SELECT *, NOT contains(email, '@') AS blanked FROM landed_accounts)
WHERE (is_active = 0 AND coalesce(modified_on, created_on) < TIMESTAMP '2022-01-01') IS NOT TRUE
"""

ACCOUNT_ACTIVITY = """
SELECT user_id,
       CASE WHEN landed IS NULL THEN 'not landed'
            WHEN visits IS NULL THEN if(is_active = 0, 'closed', 'idle')
            WHEN fees >= 100 THEN 'high'
            WHEN fees > 0 THEN 'low'
            ELSE 'none'
       END AS band,
       coalesce(visits, 0) AS visit_rows, if(landed, coalesce(settings, 0), 0) AS setting_rows,
       1719799200::BIGINT AS batch_id
FROM (SELECT user_id, true AS landed, max(is_active) AS is_active FROM landed_accounts GROUP BY user_id)
FULL JOIN (
    SELECT user_id, count(*) AS visits, sum(fee) AS fees
    FROM facility_visits
    WHERE user_id IS NOT NULL AND visited_at >= TIMESTAMP '2024-04-01' AND visited_at < TIMESTAMP '2024-07-01'
    GROUP BY user_id
) USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS settings FROM landed_preferences GROUP BY user_id) USING (user_id)
"""

MERGED_ACCOUNTS = f"""
WITH source AS (
    SELECT user_id, display_name, email, home_facility_id, balance, CAST(is_active AS SMALLINT) AS is_active,
           created_on, modified_on, {audit_columns_sql()}
    FROM user_accounts
)
SELECT * FROM landed_accounts SEMI JOIN (FROM source WHERE NOT {changed()}) USING (user_id)
UNION ALL
SELECT s.* REPLACE (t.etl_source_system_cd AS etl_source_system_cd, t.etl_row_create_dts AS etl_row_create_dts)
FROM (FROM source WHERE {changed()}) s JOIN landed_accounts t USING (user_id)
UNION ALL
SELECT * FROM source ANTI JOIN landed_accounts USING (user_id)
"""

MONTHLY_STATEMENT_LINES = f"""
SELECT concat_ws(
    chr(9), user_id, {value_field_sql(scrub_sql("display_name"))}, strftime(visited_at, '%Y-%m-01'), count(*),
    {money("sum(fee)")}, 31
) AS line_text
FROM facility_visits JOIN user_accounts USING (user_id)
WHERE visited_at >= TIMESTAMP '2024-01-01' AND visited_at < TIMESTAMP '2024-07-01'
GROUP BY user_id, display_name, strftime(visited_at, '%Y-%m-01')
"""
