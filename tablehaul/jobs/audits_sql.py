"""DuckDB reference queries for the audit jobs."""

from tablehaul.jobs.charges_sql import MANIFEST_ENTRIES
from tablehaul.jobs.membership_sql import (
    PREFERENCE_JOIN_CONDITION,
    account_columns_sql,
    changed,
    clean_text_sql,
    cut,
    money,
    preference_columns_sql,
    scrub_sql,
    shortfall_ratio_sql,
)

COUNT_CHECKS = f"""
SELECT *, src_cnt - tgt_cnt AS diff, {shortfall_ratio_sql()} AS pct_diff, pct_diff <= threshold_pct / 100 AS passed
FROM (
    SELECT 'user_accounts' AS source_table, unnest([1, 4]) AS threshold_pct,
           (SELECT count(*) FROM user_accounts) AS src_cnt, (SELECT count(*) FROM landed_accounts) AS tgt_cnt
    UNION ALL
    SELECT 'user_preferences', unnest([1, 4]),
           (SELECT count(*) FROM user_preferences), (SELECT count(*) FROM landed_preferences)
)
"""

COUNT_CHECKS_BY_FACILITY = f"""
SELECT coalesce(s.home_facility_id, t.home_facility_id) AS home_facility_id,
       coalesce(s.row_count, 0) AS src_cnt, coalesce(t.row_count, 0) AS tgt_cnt, {shortfall_ratio_sql()} AS pct_diff,
       pct_diff <= 0.01::DOUBLE AS passed, {money("coalesce(s.total, 0) - coalesce(t.total, 0)")} AS balance_diff
FROM (SELECT home_facility_id, count(*) AS row_count, sum(balance) AS total FROM user_accounts GROUP BY ALL) s
FULL JOIN (SELECT home_facility_id, count(*) AS row_count, sum(balance) AS total FROM landed_accounts GROUP BY ALL) t
    ON s.home_facility_id IS NOT DISTINCT FROM t.home_facility_id
"""

PREFERENCE_CHECKSUMS = f"""
WITH source AS (SELECT {preference_columns_sql()} FROM user_preferences),
target AS (SELECT * NOT LIKE 'etl%' FROM landed_preferences),
unequal AS ((FROM source EXCEPT ALL FROM target) UNION ALL (FROM target EXCEPT ALL FROM source))
SELECT CAST(created_on AS DATE) AS created_day, count(*) FILTER (side = 'source') AS src_cnt,
       count(*) FILTER (side = 'target') AS tgt_cnt, count(*) FILTER (side = 'unequal') = 0 AS in_sync
FROM (
    SELECT 'source' AS side, created_on FROM source
    UNION ALL SELECT 'target', created_on FROM target
    UNION ALL SELECT 'unequal', created_on FROM unequal
)
GROUP BY 1
"""

_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN bool_or(s.user_id = t.user_id AND s.{name} IS DISTINCT FROM t.{name}) THEN '{name}' END"
    for name in [
        "display_name",
        "email",
        "home_facility_id",
        "balance",
        "is_active",
        "created_on",
        "modified_on",
    ]
)

MISMATCHED_ACCOUNTS = f"""
SELECT user_id,
       CASE WHEN target_rows = 0 THEN 'missing'
            WHEN source_rows = 0 THEN 'deleted'
            WHEN changed_columns <> '' THEN 'changed'
            WHEN target_rows > 1 THEN 'repeated'
       END AS status,
       target_rows, changed_columns
FROM (
    SELECT coalesce(s.user_id, t.user_id) AS user_id, count(s.user_id) AS source_rows, count(t.user_id) AS target_rows,
           concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS changed_columns
    FROM (SELECT {account_columns_sql()} FROM user_accounts) s
    FULL JOIN landed_accounts t ON s.user_id = t.user_id
    GROUP BY 1
)
WHERE status IS NOT NULL
"""

MISSED_PREFERENCES = f"""
SELECT user_id, preference_type_id, preference_value, greatest(created_on, modified_on) AS last_change,
       if(EXISTS (SELECT 1 FROM landed_preferences t WHERE {PREFERENCE_JOIN_CONDITION}), 'outdated', 'never_loaded') AS reason
FROM (SELECT *, {clean_text_sql("preference_value", 100)} AS loaded_as FROM user_preferences) d
WHERE user_id IS NOT NULL AND preference_type_id IS NOT NULL AND NOT {changed()}
  AND NOT EXISTS (
      SELECT 1 FROM landed_preferences t WHERE {PREFERENCE_JOIN_CONDITION} AND t.preference_value IS NOT DISTINCT FROM d.loaded_as
  )
"""

KEY_QUALITY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table} WHERE list_count([{key}]) < len([{key}])) AS null_key_rows,
           count(*) AS key_count, count(*) FILTER (key_rows > 1) AS repeated_keys,
           count(*) FILTER (versions > 1) AS conflicting_keys, coalesce(max(key_rows), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS key_rows, count(DISTINCT whole_row) AS versions
        FROM {table} whole_row WHERE list_count([{key}]) = len([{key}]) GROUP BY {key}
    )
    """
    for table, key in [
        ("facility_visits", "visit_id"),
        ("user_preferences", "user_id, preference_type_id"),
        ("landed_accounts", "user_id"),
        ("landed_preferences", "user_id, preference_type_id"),
    ]
)

TEXT_LOSSES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {width} AS width, count({name}) AS filled_rows,
           count(*) FILTER ({name} <> {scrub_sql(name)}) AS scrubbed_rows,
           count(*) FILTER ({name} = 'None') AS sentinel_rows, count(*) FILTER (strlen({name}) > {width}) AS cut_rows,
           CAST(coalesce(sum(strlen({name}) - strlen({cut(name, width)})), 0) AS BIGINT) AS bytes_lost,
           coalesce(max(strlen({name})), 0) AS max_bytes
    FROM {table}
    """
    for table, name, width in [
        ("user_accounts", "display_name", 40),
        ("user_accounts", "email", 80),
        ("user_accounts", "notes", 2000),
        ("user_preferences", "preference_value", 100),
        ("user_preferences", "modified_by", 50),
        ("facility_visits", "channel", 20),
        ("facility_visits", "remark", 200),
    ]
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})) AS top_value_rows
    FROM {table}
    """
    for table, columns in [
        (
            "facility_visits",
            "visit_id user_id facility_id channel visited_at stay_minutes fee remark",
        ),
        (
            "user_preferences",
            "user_id preference_type_id preference_value is_active modified_by",
        ),
    ]
    for name in [*columns.split(), "created_on", "modified_on"]
)

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS missing_id, count(*) AS row_count
    FROM {table} WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT {name} FROM {parent_table}) GROUP BY {name}
    """
    for table, name, parent_table in [
        ("facility_visits", "user_id", "user_accounts"),
        ("facility_visits", "facility_id", "facilities"),
        ("user_preferences", "user_id", "user_accounts"),
        ("user_preferences", "preference_type_id", "preference_types"),
    ]
)

MANIFEST_COVERAGE = f"""
SELECT file_url, coalesce(lines, 0) AS line_count, coalesce(manifests, 0) AS manifest_count,
       coalesce(needed, false) AS mandatory,
       CASE WHEN lines IS NULL THEN 'missing'
            WHEN manifests IS NULL THEN 'unlisted'
            WHEN manifests = 1 THEN 'listed'
            ELSE 'relisted'
       END AS status
FROM (SELECT file_url, count(*) AS lines FROM feed_lines GROUP BY ALL)
FULL JOIN (
    SELECT file_url, count(DISTINCT manifest_url) AS manifests, bool_or(mandatory) AS needed
    FROM {MANIFEST_ENTRIES} WHERE file_url IS NOT NULL GROUP BY ALL
) USING (file_url)
"""

ROWS_PER_RUN = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, etl_source_system_cd, etl_run_id, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM {table}) AS row_share, max(etl_row_update_dts) AS loaded_at,
           max(greatest(created_on, modified_on)) AS newest_change
    FROM {table} GROUP BY etl_source_system_cd, etl_run_id
    """ for table in ["landed_accounts", "landed_preferences"])
