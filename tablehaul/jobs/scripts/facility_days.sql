-- Visits and fees per facility and day of the window.
SELECT CAST(visited_at AS DATE) AS visit_date,
       facility_id,
       count(*) AS visit_rows,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(38, 2)) AS fees,
       $[?batch_id] AS batch_id,
       $[?batch_no] AS batch_no
FROM facility_visits
WHERE visited_at >= TIMESTAMP_NTZ '$[?from_date]' AND visited_at < TIMESTAMP_NTZ '$[?to_date]'
GROUP BY visit_date, facility_id;
