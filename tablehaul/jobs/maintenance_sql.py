"""DuckDB reference queries for the maintenance jobs."""

from tablehaul.jobs.membership_sql import (
    PREFERENCE_JOIN_CONDITION,
    audit_columns_sql,
    preference_columns_sql,
    upsert_sql,
)

REFRESHED_PREFERENCES = (
    f"SELECT {preference_columns_sql()}, {audit_columns_sql()} FROM user_preferences"
)

UPSERTED_PREFERENCES = f"""
WITH delta AS (SELECT {preference_columns_sql()}, {audit_columns_sql()} FROM preference_deltas)
{upsert_sql("landed_preferences", PREFERENCE_JOIN_CONDITION)}
"""

APPENDED_PREFERENCES = f"""
SELECT * FROM landed_preferences UNION ALL SELECT {preference_columns_sql()}, {audit_columns_sql()} FROM preference_deltas
"""

PREFERENCES_WITHOUT_CHANGED_KEYS = f"""
SELECT * FROM landed_preferences t WHERE NOT EXISTS (SELECT 1 FROM preference_deltas d WHERE {PREFERENCE_JOIN_CONDITION})
"""

PURGED_PREFERENCES = f"""
SELECT * FROM landed_preferences t
WHERE user_id IS NULL OR preference_type_id IS NULL OR EXISTS (SELECT 1 FROM user_preferences d WHERE {PREFERENCE_JOIN_CONDITION})
"""

UPSERT_PREVIEW = f"""
SELECT user_id, preference_type_id,
       CASE WHEN user_id IS NULL OR preference_type_id IS NULL THEN 'null_key'
            WHEN deleted_rows > 0 THEN 'replace'
            ELSE 'insert'
       END AS action,
       inserted_rows, deleted_rows
FROM (
    SELECT *, (SELECT count(*) FROM landed_preferences t WHERE {PREFERENCE_JOIN_CONDITION}) AS deleted_rows
    FROM (SELECT user_id, preference_type_id, count(*) AS inserted_rows FROM preference_deltas GROUP BY ALL) d
)
"""

REPLAYED_EXTRACTS = f"""
WITH every_row AS (
    SELECT user_id, preference_type_id, TIMESTAMP '-infinity' AS came_at FROM landed_preferences
    UNION ALL SELECT user_id, preference_type_id, extracted_at FROM preference_deltas
),
lives AS (
    SELECT came_at,
           (SELECT min(extracted_at) FROM preference_deltas d
            WHERE {PREFERENCE_JOIN_CONDITION} AND extracted_at > came_at) AS went_at
    FROM every_row t
)
SELECT CAST(row_number() OVER (ORDER BY extracted_at) AS INTEGER) AS step_no, extracted_at, inserted_rows,
       (SELECT count(*) FROM lives WHERE went_at = extracted_at) AS deleted_rows,
       (SELECT count(*) FROM lives
        WHERE came_at <= extracted_at AND coalesce(went_at > extracted_at, true)) AS target_rows
FROM (SELECT extracted_at, count(*) AS inserted_rows FROM preference_deltas GROUP BY ALL)
"""
