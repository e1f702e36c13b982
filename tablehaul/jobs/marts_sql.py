"""DuckDB queries for the expected results of the mart jobs."""

from tablehaul.jobs.membership_sql import changed, money, upsert_sql

CURRENT_VISITS = """
SELECT * FROM facility_visits
QUALIFY row_number() OVER (
    PARTITION BY visit_id
    ORDER BY coalesce(modified_on, created_on) DESC NULLS LAST, fee DESC NULLS LAST, stay_minutes DESC NULLS LAST,
             user_id DESC NULLS LAST, facility_id DESC NULLS LAST, channel DESC NULLS LAST, visited_at DESC NULLS LAST,
             remark DESC NULLS LAST, created_on DESC NULLS LAST, modified_on DESC NULLS LAST
) = 1
"""

PREFERENCE_HISTORY = """
WITH changes AS (
    SELECT user_id, preference_type_id, coalesce(d.modified_on, d.created_on) AS valid_from,
           max(preference_value) AS preference_value
    FROM preference_deltas d JOIN preference_types USING (preference_type_id)
    WHERE is_maintain_history AND user_id IS NOT NULL AND valid_from IS NOT NULL
    GROUP BY ALL
),
openings AS (
    SELECT * FROM changes
    WINDOW earlier AS (PARTITION BY user_id, preference_type_id ORDER BY valid_from)
    QUALIFY row_number() OVER earlier = 1 OR lag(preference_value) OVER earlier IS DISTINCT FROM preference_value
)
SELECT user_id, preference_type_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, preference_value,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY user_id, preference_type_id ORDER BY valid_from)
"""

TYPED_PREFERENCES = """
WITH judged AS (
    SELECT p.user_id, p.preference_type_id, trim(preference_value, ' ') AS text,
           translate(value_data_type, 'ABDEILNOT', 'abdeilnot') AS kind,
           CASE WHEN t.preference_type_id IS NULL THEN 'unknown_type'
                WHEN coalesce(text, '') IN ('', 'None') THEN 'missing'
                WHEN kind = 'bool' AND lower(text) NOT IN ('true', 'false', '1', '0') THEN 'invalid'
                WHEN kind = 'int' AND NOT regexp_full_match(text, '-?[0-9]{1,18}') THEN 'invalid'
                WHEN kind = 'date' AND NOT regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'invalid'
                WHEN kind = 'date' AND try_cast(text AS DATE) IS NULL THEN 'invalid'
                ELSE 'ok'
           END AS status
    FROM user_preferences p LEFT JOIN preference_types t ON p.preference_type_id = t.preference_type_id
)
SELECT user_id, preference_type_id, status,
       CASE WHEN status = 'ok' AND kind = 'bool' THEN CAST(text AS BOOLEAN) END AS bool_value,
       CASE WHEN status = 'ok' AND kind = 'int' THEN CAST(text AS BIGINT) END AS int_value,
       CASE WHEN status = 'ok' AND kind = 'date' THEN CAST(text AS DATE) END AS date_value,
       CASE WHEN status = 'ok' AND coalesce(kind, '') NOT IN ('bool', 'int', 'date') THEN text END AS text_value
FROM judged
"""

USER_SUMMARY = f"""
SELECT user_id,
       (SELECT count(DISTINCT visit_id) FROM facility_visits v WHERE v.user_id = a.user_id) AS visit_count,
       (SELECT {money("sum(fee)")} FROM facility_visits v WHERE v.user_id = a.user_id) AS fees,
       (SELECT max(visited_at) FROM facility_visits v WHERE v.user_id = a.user_id) AS last_visit_at,
       (SELECT facility_id FROM facility_visits v WHERE v.user_id = a.user_id AND facility_id IS NOT NULL
        GROUP BY facility_id ORDER BY count(*) DESC, facility_id LIMIT 1) AS top_facility_id,
       (SELECT count(DISTINCT preference_type_id) FROM user_preferences p
        WHERE p.user_id = a.user_id AND p.is_active) AS active_preferences
FROM user_accounts a
"""

VISIT_PREFERENCES = """
WITH versions AS (
    SELECT user_id, coalesce(modified_on, created_on) AS valid_from, max(preference_value) AS preference_value
    FROM (FROM landed_preferences UNION ALL BY NAME FROM preference_deltas)
    WHERE valid_from IS NOT NULL
      AND preference_type_id IN (
          SELECT preference_type_id FROM preference_types WHERE preference_name = 'NewsletterOptIn'
      )
    GROUP BY ALL
)
SELECT visit_id, v.user_id, visited_at, valid_from, preference_value
FROM facility_visits v ASOF LEFT JOIN versions p ON v.user_id = p.user_id AND visited_at >= valid_from
"""

BUDGET_VARIANCE = f"""
SELECT facility_id, CAST(first_day AS DATE) AS month_start, {money("budget")} AS planned, {money("fees")} AS actual,
       {money("actual - planned")} AS variance,
       {money("sum(actual - planned) OVER (PARTITION BY facility_id ORDER BY first_day)")} AS variance_to_date
FROM (
    SELECT facility_id, date_trunc('month', budget_date) AS first_day, sum(planned_fees) AS budget
    FROM facility_budgets GROUP BY ALL
)
FULL JOIN (
    SELECT facility_id, date_trunc('month', visited_at) AS first_day, sum(fee) AS fees FROM facility_visits GROUP BY ALL
) USING (facility_id, first_day)
WHERE facility_id IS NOT NULL AND first_day >= DATE '2024-01-01' AND first_day < DATE '2024-07-01'
"""

FACILITY_CALENDAR = """
WITH daily AS (
    SELECT c.facility_id, visit_date, count(visit_id) AS visit_rows
    FROM (
        SELECT facility_id,
               CAST(unnest(range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS visit_date
        FROM facilities
    ) c
    LEFT JOIN facility_visits v ON c.facility_id = v.facility_id AND visit_date = CAST(visited_at AS DATE)
    GROUP BY ALL
)
SELECT *, CAST(sum(visit_rows) OVER (so_far RANGE INTERVAL 6 DAY PRECEDING) AS BIGINT) AS week_rows,
       max(visit_date) FILTER (visit_rows > 0) OVER so_far AS last_active_date
FROM daily
WINDOW so_far AS (PARTITION BY facility_id ORDER BY visit_date)
"""

REFERRAL_ROOTS = """
WITH RECURSIVE reached AS (
    SELECT user_id, if(referrer_id IS NULL, 'rooted', 'broken') AS status, user_id AS root_id, 0 AS depth
    FROM user_accounts a
    WHERE NOT EXISTS (SELECT 1 FROM user_accounts referrer WHERE referrer.user_id = a.referrer_id)
    UNION ALL
    SELECT a.user_id, status, root_id, depth + 1 FROM user_accounts a JOIN reached r ON a.referrer_id = r.user_id
)
SELECT user_id, coalesce(status, 'cycle') AS status, root_id, depth
FROM user_accounts LEFT JOIN reached USING (user_id)
"""

REFRESHED_VISIT_DAYS = f"""
WITH delta AS (FROM facility_visits WHERE {changed()}),
settled AS (FROM facility_visits WHERE NOT {changed()}),
touched AS (SELECT CAST(visited_at AS DATE) AS visit_date FROM facility_visits SEMI JOIN delta USING (visit_id)),
days AS (
    SELECT CAST(visited_at AS DATE) AS visit_date, facility_id, count(*) AS visit_rows,
           count(DISTINCT user_id) AS user_count, {money("sum(fee)")} AS fees
    FROM ({upsert_sql("settled", "d.visit_id = t.visit_id")})
    GROUP BY ALL
)
SELECT *, CAST(
    if(EXISTS (FROM touched t WHERE t.visit_date IS NOT DISTINCT FROM days.visit_date),
       1719799200, 1717207200) AS BIGINT
) AS batch_id
FROM days
"""

VISITS_WITH_ACCOUNT_KEYS = """
WITH ids AS (SELECT user_id FROM user_accounts UNION SELECT user_id FROM facility_visits WHERE user_id IS NOT NULL),
batches AS (
    SELECT ids.user_id, if(a.created_on <= TIMESTAMP '2024-06-01 02:00:00', 1, 2) AS added_batch,
           a.user_id IS NULL AS is_placeholder
    FROM ids LEFT JOIN user_accounts a ON a.user_id = ids.user_id
),
accounts AS (SELECT row_number() OVER (ORDER BY added_batch, user_id) AS account_key, * FROM batches)
SELECT visit_id, visited_at, fee, account_key, user_id, added_batch, is_placeholder
FROM facility_visits LEFT JOIN accounts USING (user_id)
"""
