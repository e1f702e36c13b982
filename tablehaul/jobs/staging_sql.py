"""Expected results of the staging jobs, as DuckDB SQL queries."""

from tablehaul.jobs.membership_sql import (
    NIGHTLY_START,
    PREFERENCE_JOIN_CONDITION,
    account_columns_sql,
    audit_columns_sql,
    catalog_width_sql,
    changed,
    checked,
    clean_text_sql,
    money,
    preference_columns_sql,
    scrub_sql,
    shortfall_ratio_sql,
    upsert_sql,
    visit_columns_sql,
)


def _account_width_sql(column_name: str) -> str:
    return catalog_width_sql("dbo", "user_accounts", column_name)


ACCOUNTS_FULL_LOAD = f"""
SELECT user_id, {clean_text_sql("user_guid", 36)} AS user_guid,
       {clean_text_sql("display_name", _account_width_sql("display_name"))} AS display_name,
       {clean_text_sql("email", _account_width_sql("email"))} AS email,
       home_facility_id, referrer_id, tier, CAST(birth_date AS TIMESTAMP) AS birth_date, balance,
       CAST(monthly_fee AS VARCHAR) AS monthly_fee, engagement, CAST(is_active AS SMALLINT) AS is_active,
       {clean_text_sql("notes", _account_width_sql("notes"))} AS notes,
       left(hex(row_version), 16) AS row_version, created_on, modified_on, {audit_columns_sql()}
FROM user_accounts
"""

VISITS_VIA_EXTRACT = f"""
SELECT {visit_columns_sql("nullif(channel, 'None')", "nullif(remark, 'None')")}, {audit_columns_sql("")} FROM facility_visits
"""

SELECTED_ACCOUNT_FIELDS = f"""
SELECT user_id AS account_id, {clean_text_sql("email", 80)} AS email, tier AS v_partition,
       {clean_text_sql("notes", 2000)} AS remarks, {audit_columns_sql()}
FROM user_accounts
"""

DOCUMENTS_WITHOUT_CATALOG = f"""
SELECT doc_id, {clean_text_sql("text", 2000)} AS text, {scrub_sql("lang")} AS lang, {scrub_sql("source")} AS source,
       n_chars, {audit_columns_sql()}
FROM documents
"""

CHANGED_ACCOUNTS = f"""
WITH delta AS (
    SELECT {account_columns_sql(_account_width_sql("display_name"), _account_width_sql("email"))}, {audit_columns_sql()}
    FROM user_accounts WHERE {changed()}
),
merged AS ({upsert_sql("landed_accounts", "d.user_id = t.user_id")})
{checked("merged", "landed_accounts", "user_accounts")}
"""

CHANGED_PREFERENCES_VIA_EXTRACT = f"""
WITH delta AS (
    SELECT {preference_columns_sql("nullif(preference_value, 'None')", "nullif(modified_by, 'None')")}, {audit_columns_sql()}
    FROM user_preferences WHERE {changed()}
),
merged AS ({upsert_sql("landed_preferences", PREFERENCE_JOIN_CONDITION)})
{checked("merged", "landed_preferences", "user_preferences")}
"""

ACCOUNTS_SINCE_LAST_LOAD = f"""
WITH bound AS (SELECT date_trunc('minute', max(etl_row_update_dts) - INTERVAL 24 HOUR) FROM landed_accounts),
delta AS (
    SELECT {account_columns_sql()}, {audit_columns_sql()}
    FROM user_accounts WHERE (FROM bound) IS NULL OR {changed("(FROM bound)")}
),
merged AS ({upsert_sql("landed_accounts", "d.user_id = t.user_id")})
SELECT user_id, balance, modified_on, etl_row_update_dts, etl_run_id, (FROM bound) AS from_date
FROM ({checked("merged", "landed_accounts", "user_accounts")})
"""

RECONCILED_PREFERENCES = f"""
WITH source AS (SELECT {preference_columns_sql()} FROM user_preferences),
target AS (SELECT * NOT LIKE 'etl%' FROM landed_preferences),
unequal AS ((FROM source EXCEPT ALL FROM target) UNION ALL (FROM target EXCEPT ALL FROM source))
SELECT * FROM landed_preferences t ANTI JOIN unequal d ON {PREFERENCE_JOIN_CONDITION.replace("=", "IS NOT DISTINCT FROM")}
UNION ALL
SELECT *, {audit_columns_sql()} FROM source t SEMI JOIN unequal d ON {PREFERENCE_JOIN_CONDITION.replace("=", "IS NOT DISTINCT FROM")}
"""

BOOTSTRAPPED_ORDERS = f"""
SELECT o_orderkey, o_custkey, {scrub_sql("o_orderstatus")} AS o_orderstatus, o_totalprice, o_orderdate,
       {scrub_sql("o_orderpriority")} AS o_orderpriority, {audit_columns_sql("erp", "last_run")}
FROM (
    SELECT *, if(o_orderdate > TIMESTAMP '2000-01-01', TIMESTAMP '2024-07-02 02:00:00', {NIGHTLY_START}) AS last_run
    FROM orders
)
"""

VISITS_BY_MONTH = f"""
WITH settled AS (SELECT *, 1717207200::BIGINT AS etl_run_id FROM facility_visits WHERE NOT {changed()}),
delta AS (SELECT *, 1719799200::BIGINT AS etl_run_id FROM facility_visits WHERE {changed()}),
merged AS ({upsert_sql("settled", "d.visit_id = t.visit_id")})
SELECT visit_id, user_id, visited_at, fee, modified_on, etl_run_id,
       CAST(date_trunc('month', visited_at) AS DATE) AS visit_month
FROM ({checked("merged", "settled", "facility_visits")})
"""

ACCOUNTS_WITH_NEW_COLUMNS = f"""
SELECT user_id, tier, CAST(birth_date AS TIMESTAMP) AS birth_date, balance, CAST(is_active AS SMALLINT) AS is_active,
       {audit_columns_sql()}
FROM user_accounts
"""

COUNT_CHECK_SCENARIOS = f"""
WITH trials(trial, from_date, threshold) AS (
    VALUES (1, TIMESTAMP '2024-06-01 02:00:00', 0.01::DOUBLE),
           (2, TIMESTAMP '2024-06-01 02:00:00', 0.9::DOUBLE),
           (3, TIMESTAMP '2000-01-01 00:00:00', 0.01::DOUBLE)
),
counts AS (
    SELECT trial, threshold, (SELECT count(*) FROM user_accounts) AS src_cnt,
           (SELECT count(*) FROM user_accounts WHERE {changed("from_date")}) AS new_cnt
    FROM trials
)
SELECT trial, src_cnt, new_cnt, src_cnt - new_cnt AS diff, {shortfall_ratio_sql(tgt_cnt="new_cnt")} AS pct_diff,
       pct_diff <= threshold AS published, if(published, new_cnt, (SELECT count(*) FROM landed_accounts)) AS final_cnt
FROM counts
"""

ALL_TABLES_FULL_LOAD = " UNION ALL ".join(
    f"""
    SELECT {table_no} AS table_no, '{source_table}' AS source_table, 'stg_{table}' AS target_table,
           (SELECT CAST(count(*) + 4 AS INTEGER) FROM source_columns
            WHERE table_schema = '{schema}' AND table_name = '{table}') AS column_count,
           count(*) AS src_cnt, count(*) AS tgt_cnt, 0::BIGINT AS diff, max(1719799200::BIGINT) AS etl_run_id
    FROM {table}
    """
    for table_no, source_table, schema, table in [
        (1, "facilities", "public", "facilities"),
        (2, "dbo.[preference_types]", "dbo", "preference_types"),
        (3, "dbo.facility_budgets", "dbo", "facility_budgets"),
        (4, "dbo.user_accounts", "dbo", "user_accounts"),
        (5, "dbo.user_preferences", "dbo", "user_preferences"),
        (6, "dbo.facility_visits", "dbo", "facility_visits"),
    ]
)


def _upsert_counts_sql(
    table_no: int, source: str, target: str, join_condition: str
) -> str:
    return f"""
    SELECT {table_no} AS table_no, '{source}' AS source_table, count(*) AS src_cnt,
           count(*) FILTER ({changed()}) AS delta_rows,
           (SELECT count(*) FROM {target} t
            SEMI JOIN (FROM {source} WHERE {changed()}) d ON {join_condition}) AS deleted_rows,
           (SELECT count(*) FROM {target}) AS old_rows
    FROM {source}
    """


MULTI_TABLE_UPSERT = f"""
WITH counts AS (
    {_upsert_counts_sql(1, "user_accounts", "landed_accounts", "d.user_id = t.user_id")}
    UNION ALL {_upsert_counts_sql(2, "user_preferences", "landed_preferences", PREFERENCE_JOIN_CONDITION)}
    UNION ALL {_upsert_counts_sql(3, "facility_visits", "range(0)", "true")}
    UNION ALL {_upsert_counts_sql(4, "preference_types", "range(0)", "true")}
),
checks AS (SELECT *, old_rows - deleted_rows + delta_rows AS tgt_cnt, {shortfall_ratio_sql()} AS pct_diff FROM counts),
reached AS (
    FROM checks c
    WHERE NOT EXISTS (FROM checks earlier WHERE earlier.table_no < c.table_no AND earlier.pct_diff > 0.01::DOUBLE)
)
SELECT table_no, c.source_table,
       CASE WHEN r.pct_diff IS NULL THEN 'skipped'
            WHEN r.pct_diff > 0.01::DOUBLE THEN 'failed'
            ELSE 'loaded'
       END AS status,
       r.src_cnt, r.delta_rows, r.deleted_rows, r.tgt_cnt, r.pct_diff
FROM checks c LEFT JOIN reached r USING (table_no)
"""

NIGHTLY_REGION_SUMMARY = f"""
SELECT region_name, CAST(visited_at AS DATE) AS visit_date, count(*) AS visit_rows,
       count(DISTINCT user_id) AS user_count, {money("sum(fee)")} AS fees, 1719799200::BIGINT AS batch_id
FROM facility_visits
LEFT JOIN (SELECT facility_id, {clean_text_sql("region_name", 10)} AS region_name FROM facilities) USING (facility_id)
GROUP BY 1, 2
"""
