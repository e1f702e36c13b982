-- Each visit with the version of one preference that was in force for its account at the time.
-- Visits and versions are merged in time order. Each clock hour of an account is merged on its own, starting from the
-- version that the earlier hours left in force, so the largest account is spread over as many tasks as it has hours.
CREATE OR REPLACE TABLE visit_preferences AS
WITH versions AS (
    SELECT user_id, coalesce(modified_on, created_on) AS valid_from, max(preference_value) AS preference_value
    FROM (
        SELECT user_id, preference_type_id, preference_value, created_on, modified_on FROM landed_preferences
        UNION ALL
        SELECT user_id, preference_type_id, preference_value, created_on, modified_on FROM preference_deltas
    )
    SEMI JOIN (
        SELECT preference_type_id FROM preference_types WHERE preference_name = '$[?preference_name]'
    ) USING (preference_type_id)
    WHERE user_id IS NOT NULL AND coalesce(modified_on, created_on) IS NOT NULL
    GROUP BY ALL
),
events AS (
    SELECT *, unix_date(CAST(happened_at AS DATE)) * 24L + hour(happened_at) AS hour_no
    FROM (
        SELECT NULL AS visit_id, user_id, valid_from AS happened_at, struct(valid_from, preference_value) AS version
        FROM versions
        UNION ALL
        SELECT visit_id, user_id, visited_at, NULL FROM facility_visits
    )
),
hour_starts AS (
    SELECT user_id,
           hour_no,
           max(max(version)) OVER (
               PARTITION BY user_id ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS version
    FROM events
    WHERE user_id IS NOT NULL AND happened_at IS NOT NULL
    GROUP BY user_id, hour_no
),
-- Visits without an account or a time meet no version, so each may go anywhere.
merged AS (
    SELECT *,
           max(version) OVER (
               PARTITION BY user_id, hour_no, if(user_id IS NULL OR hour_no IS NULL, visit_id, NULL)
               ORDER BY happened_at
           ) AS in_force
    FROM (
        SELECT * FROM events
        UNION ALL
        SELECT NULL, user_id, version.valid_from, version, hour_no FROM hour_starts WHERE version IS NOT NULL
    )
)
SELECT visit_id, user_id, happened_at AS visited_at, in_force.valid_from, in_force.preference_value
FROM merged
WHERE version IS NULL;
