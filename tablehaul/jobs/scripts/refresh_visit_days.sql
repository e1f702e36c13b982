-- Work out visit_days again for the days that this batch noted in touched_days. All null times count as one day.
-- No touched day is before from_date, which lets the scan skip older months. Running this again changes nothing.
DELETE FROM visit_days s
WHERE EXISTS (SELECT 1 FROM touched_days t WHERE t.batch_id = $[?batch_id] AND t.visit_date <=> s.visit_date);

INSERT INTO visit_days
SELECT CAST(visited_at AS DATE), facility_id, count(*), count(DISTINCT user_id), coalesce(sum(fee), 0), $[?batch_id]
FROM loaded_visits v
SEMI JOIN touched_days t ON t.batch_id = $[?batch_id] AND t.visit_date <=> CAST(v.visited_at AS DATE)
WHERE visit_month >= trunc(DATE '$[?from_date]', 'month') OR visit_month IS NULL
GROUP BY 1, 2;
