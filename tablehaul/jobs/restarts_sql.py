"""DuckDB queries for the expected results of the failure recovery jobs."""

from tablehaul.jobs.membership_sql import (
    PREFERENCE_JOIN_CONDITION,
    changed,
    checked,
    upsert_sql,
)

INTERRUPTED_FULL_RUN = " UNION ALL ".join(
    f"""
    SELECT {attempt} AS attempt, '{table}' AS source_table, count(*) AS row_count,
           min({run_id}::BIGINT) AS min_run_id, max({run_id}::BIGINT) AS max_run_id
    FROM {table} WHERE {attempt} = 2 OR '{table}' = 'user_accounts'
    """
    for attempt, run_id in [(1, 1719799200), (2, 1719802800)]
    for table in ["user_accounts", "facility_visits", "user_preferences"]
)


def _after_upsert_sql(target: str, run_id: int) -> str:
    return f"""
    WITH delta AS (
        SELECT user_id, preference_type_id, {run_id}::BIGINT AS etl_run_id FROM user_preferences WHERE {changed()}
    ),
    merged AS ({upsert_sql(target, PREFERENCE_JOIN_CONDITION)})
    {checked("merged", target, "user_preferences")}
    """


INTERRUPTED_UPSERT = f"""
WITH stopped AS (SELECT user_id, preference_type_id, etl_run_id FROM landed_preferences),
restarted AS ({_after_upsert_sql("stopped", 1719802800)}),
repeated AS ({_after_upsert_sql("restarted", 1719806400)})
SELECT attempt, etl_run_id, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL OR preference_type_id IS NULL) AS null_key_rows
FROM (SELECT 1 AS attempt, * FROM stopped UNION ALL SELECT 2, * FROM restarted UNION ALL SELECT 3, * FROM repeated)
GROUP BY ALL
"""
