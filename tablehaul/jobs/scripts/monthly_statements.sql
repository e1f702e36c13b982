-- Visits and fees per known account and month of the window, for the billing system.
SELECT user_id, display_name, visit_month, visit_rows, fees, $[?batch_id] AS batch_id
FROM (
    SELECT user_id,
           trunc(CAST(visited_at AS DATE), 'month') AS visit_month,
           count(*) AS visit_rows,
           CAST(coalesce(sum(fee), 0) AS DECIMAL(38, 2)) AS fees
    FROM facility_visits
    WHERE visited_at >= TIMESTAMP_NTZ '$[?from_date]' AND visited_at < TIMESTAMP_NTZ '$[?to_date]'
    GROUP BY ALL
)
JOIN user_accounts USING (user_id);
