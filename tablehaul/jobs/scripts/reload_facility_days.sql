-- Replace the window's days in facility_days. The month condition lets the delete skip other partitions.
DELETE FROM facility_days
WHERE visit_month >= trunc(DATE '$[?from_date]', 'month') AND visit_month < DATE '$[?to_date]'
  AND visit_date >= DATE '$[?from_date]' AND visit_date < DATE '$[?to_date]';

INSERT INTO facility_days
SELECT *, $[?batch_id], trunc(visit_date, 'month')
FROM (
    SELECT CAST(visited_at AS DATE) AS visit_date, facility_id, count(*), coalesce(sum(fee), 0)
    FROM facility_visits
    WHERE visited_at >= TIMESTAMP_NTZ '$[?from_date]' AND visited_at < TIMESTAMP_NTZ '$[?to_date]'
    GROUP BY visit_date, facility_id
);
