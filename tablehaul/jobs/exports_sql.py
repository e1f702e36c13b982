"""DuckDB reference queries for the export jobs."""

from tablehaul.jobs.membership_sql import changed, scrub_sql

AUDIT_FIELDS = "'2024-07-01 02:00:00', '2024-07-01 02:00:00', '1719799200'"


def value_field_sql(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'None')"


def timestamp_field_sql(expr: str) -> str:
    return value_field_sql(
        f"replace(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
    )


PREFERENCE_LINES = f"""
SELECT concat_ws(
    chr(9), {value_field_sql("user_id")}, {value_field_sql("preference_type_id")}, {value_field_sql(scrub_sql("preference_value"))},
    {value_field_sql("is_active::INTEGER")}, {timestamp_field_sql("created_on")}, {timestamp_field_sql("modified_on")},
    {value_field_sql(scrub_sql("modified_by"))}, 'crm', {AUDIT_FIELDS}
) AS line_text
FROM user_preferences
"""

PIPE_DELIMITED_VISIT_CHANGES = f"""
WITH exports AS (
    SELECT *, count(*) FILTER (contains(text, '|')) OVER (PARTITION BY export_name) AS clashing_rows
    FROM (
        SELECT visit_id, unnest(['channels', 'remarks']) AS export_name, unnest([channel, remark]) AS text
        FROM facility_visits WHERE {changed()}
    )
)
SELECT export_name, concat_ws('|', visit_id, {value_field_sql(scrub_sql("text"))}, '', {AUDIT_FIELDS}) AS line_text,
       clashing_rows
FROM exports WHERE clashing_rows = 0
UNION ALL
SELECT DISTINCT export_name, NULL, clashing_rows FROM exports WHERE clashing_rows > 0
"""

ACCOUNTS_CSV_ROUND_TRIP = f"""
SELECT user_id, nullif({scrub_sql("display_name")}, 'None') AS display_name, balance,
       nullif({scrub_sql("notes")}, 'None') AS notes, modified_on
FROM user_accounts
"""
