"""Expected results of the single-step jobs, as DuckDB SQL queries."""

from tablehaul.jobs.charges_sql import QUOTED_LINES, UNQUOTED_LINES
from tablehaul.jobs.exports_sql import timestamp_field_sql, value_field_sql
from tablehaul.jobs.membership_sql import audit_columns_sql, cut, scrub_sql

SCANNED_VISITS = "SELECT * FROM facility_visits"

SOURCE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, count(*) AS src_cnt FROM {table}"
    for table in ["user_accounts", "user_preferences", "facility_visits"]
)

VISITS_CHANGED_SINCE = """
SELECT visit_id, user_id, facility_id, fee FROM facility_visits
WHERE visited_at > TIMESTAMP '2024-06-15 00:00:00' OR modified_on > TIMESTAMP '2024-06-15 00:00:00'
"""

SELECTED_VISIT_FIELDS = "SELECT visit_id, visited_at, fee FROM facility_visits"

RENAMED_PREFERENCE_FIELDS = (
    "SELECT user_id AS account_id, preference_value AS setting FROM user_preferences"
)

VISITS_WITH_RESERVED_NAME = (
    "SELECT visit_id, facility_id AS v_partition FROM facility_visits"
)

VISITS_WITH_AUDIT_COLUMNS = (
    f"SELECT visit_id, fee, {audit_columns_sql('')} FROM facility_visits"
)

PREFERENCE_FLAGS_AS_NUMBERS = """
SELECT user_id, preference_type_id, CAST(is_active AS SMALLINT) AS is_active FROM user_preferences
"""

SCRUBBED_NOTES = f"SELECT user_id, {scrub_sql('notes')} AS notes FROM user_accounts"

TRUNCATED_ACCOUNT_TEXT = f"""
SELECT user_id, {cut("display_name", 40)} AS display_name, {cut("email", 80)} AS email, {cut("notes", 2000)} AS notes
FROM user_accounts
"""

SERIALIZED_ACCOUNTS = f"""
SELECT {value_field_sql("user_id")} AS user_id, {value_field_sql(scrub_sql("display_name"))} AS display_name,
       {value_field_sql("birth_date")} AS birth_date, {value_field_sql("monthly_fee")} AS monthly_fee,
       {value_field_sql("is_active::INTEGER")} AS is_active, hex(row_version) AS row_version,
       {timestamp_field_sql("modified_on")} AS modified_on
FROM user_accounts
"""

PREFERENCES_WITHOUT_NULL_MARKERS = """
SELECT user_id, preference_type_id, nullif(preference_value, 'None') AS preference_value FROM user_preferences
"""

PARSED_FEED_DATES = " UNION ALL ".join(
    f"SELECT file_url, line_no, charge_date, posted_at FROM {lines_sql}"
    for lines_sql in (UNQUOTED_LINES, QUOTED_LINES)
)
