-- One row per facility and day of the window. Visits are counted first, so the windows span one row per day.
CREATE OR REPLACE TABLE facility_calendar AS
WITH calendar AS (
    SELECT facility_id, visit_date
    FROM facilities
    LATERAL VIEW explode(sequence(DATE '$[?from_date]', DATE '$[?to_date]')) AS visit_date
    WHERE visit_date < DATE '$[?to_date]'
),
visits AS (
    SELECT facility_id, CAST(visited_at AS DATE) AS visit_date, count(*) AS counted
    FROM facility_visits
    WHERE visited_at >= TIMESTAMP_NTZ '$[?from_date]' AND visited_at < TIMESTAMP_NTZ '$[?to_date]'
    GROUP BY ALL
)
SELECT facility_id,
       visit_date,
       coalesce(counted, 0) AS visit_rows,
       sum(coalesce(counted, 0)) OVER (PARTITION BY facility_id ORDER BY visit_date ROWS 6 PRECEDING) AS week_rows,
       max(if(counted > 0, visit_date, NULL)) OVER (PARTITION BY facility_id ORDER BY visit_date) AS last_active_date
FROM calendar
LEFT JOIN visits USING (facility_id, visit_date);
