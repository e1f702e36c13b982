-- One row per account. Each source is reduced to one row per account before it is joined, and is first
-- grouped by account and a second column, which spreads a very large account over all tasks.
CREATE OR REPLACE TABLE user_summary AS
WITH visits AS (
    SELECT user_id, count(DISTINCT visit_id) AS visit_count, sum(fee) AS fees, max(visited_at) AS last_visit_at
    FROM facility_visits
    GROUP BY user_id
),
top_facilities AS (
    SELECT user_id, min(struct(-visit_rows, facility_id)).facility_id AS top_facility_id
    FROM (
        SELECT user_id, facility_id, count(*) AS visit_rows
        FROM facility_visits
        WHERE facility_id IS NOT NULL
        GROUP BY user_id, facility_id
    )
    GROUP BY user_id
),
preferences AS (
    SELECT user_id, count(DISTINCT preference_type_id) AS active_preferences
    FROM user_preferences
    WHERE is_active
    GROUP BY user_id
)
SELECT user_id,
       coalesce(visit_count, 0) AS visit_count,
       CAST(coalesce(fees, 0) AS DECIMAL(38, 2)) AS fees,
       last_visit_at,
       top_facility_id,
       coalesce(active_preferences, 0) AS active_preferences
FROM user_accounts
LEFT JOIN visits USING (user_id)
LEFT JOIN top_facilities USING (user_id)
LEFT JOIN preferences USING (user_id);
