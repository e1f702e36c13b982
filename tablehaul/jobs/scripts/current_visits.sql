-- The row of each visit that changed last. The remaining columns break ties, so the choice is repeatable.
-- Spark keeps only each task's best row per visit before it shuffles, however often a visit repeats.
CREATE OR REPLACE TABLE current_visits AS
SELECT * EXCEPT (place)
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY visit_id
               ORDER BY coalesce(modified_on, created_on) DESC, fee DESC, stay_minutes DESC, user_id DESC,
                        facility_id DESC, channel DESC, visited_at DESC, remark DESC, created_on DESC,
                        modified_on DESC
           ) AS place
    FROM facility_visits
)
WHERE place = 1;
