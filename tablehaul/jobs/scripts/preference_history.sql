-- One row per period in which a preference kept its value.
-- A key can have too many changes for one task. So changes are ordered within each clock hour, and only
-- a one-row summary per hour is ordered across the key's whole history.
CREATE OR REPLACE TABLE preference_history AS
WITH changes AS (
    SELECT user_id,
           preference_type_id,
           changed_at,
           unix_date(CAST(changed_at AS DATE)) * 24L + hour(changed_at) AS hour_no,
           max(preference_value) AS preference_value
    FROM (SELECT *, coalesce(modified_on, created_on) AS changed_at FROM preference_deltas)
    SEMI JOIN (SELECT preference_type_id FROM preference_types WHERE is_maintain_history) USING (preference_type_id)
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
    GROUP BY user_id, preference_type_id, changed_at
),
-- The first change of each hour, and the later ones that bring another value.
openings AS (
    SELECT *, row_number() OVER in_hour AS no_in_hour, lead(changed_at) OVER in_hour AS next_in_hour
    FROM (
        SELECT *, lag(struct(preference_value)) OVER (
                      PARTITION BY user_id, preference_type_id, hour_no ORDER BY changed_at
                  ) <=> struct(preference_value) AS repeats
        FROM changes
    )
    WHERE NOT repeats
    WINDOW in_hour AS (PARTITION BY user_id, preference_type_id, hour_no ORDER BY changed_at)
),
-- An hour continues a period if it starts with the value that the key's previous hour ended with.
hours AS (
    SELECT *, lag(struct(last_value)) OVER (PARTITION BY user_id, preference_type_id ORDER BY hour_no)
                  <=> struct(first_value AS last_value) AS continues
    FROM (
        SELECT user_id, preference_type_id, hour_no,
               count(*) AS opening_rows,
               min(changed_at) AS first_at,
               min(next_in_hour) AS second_at,
               min_by(preference_value, changed_at) AS first_value,
               max_by(preference_value, changed_at) AS last_value
        FROM openings
        GROUP BY ALL
    )
),
links AS (
    SELECT user_id, preference_type_id, hour_no, continues,
           sum(opening_rows - int(continues)) OVER (PARTITION BY user_id, preference_type_id ORDER BY hour_no)
               - opening_rows AS numbered_before,
           min(if(continues, second_at, first_at)) OVER (
               PARTITION BY user_id, preference_type_id ORDER BY hour_no DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS next_after_hour
    FROM hours
)
SELECT user_id,
       preference_type_id,
       int(numbered_before + no_in_hour) AS version_no,
       preference_value,
       changed_at AS valid_from,
       coalesce(next_in_hour, next_after_hour) AS valid_to
FROM openings
JOIN links USING (user_id, preference_type_id, hour_no)
WHERE NOT (continues AND no_in_hour = 1);
