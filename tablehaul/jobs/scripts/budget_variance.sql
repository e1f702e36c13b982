-- Planned and actual fees per facility and month of the window. The running total spans one row per month.
CREATE OR REPLACE TABLE budget_variance AS
WITH amounts AS (
    SELECT facility_id, budget_date AS day, planned_fees, NULL AS fee
    FROM facility_budgets
    WHERE budget_date >= DATE '$[?from_date]' AND budget_date < DATE '$[?to_date]'
    UNION ALL
    SELECT facility_id, CAST(visited_at AS DATE), NULL, fee
    FROM facility_visits
    WHERE visited_at >= TIMESTAMP_NTZ '$[?from_date]' AND visited_at < TIMESTAMP_NTZ '$[?to_date]'
),
months AS (
    SELECT facility_id,
           trunc(day, 'month') AS month_start,
           coalesce(sum(planned_fees), 0) AS planned,
           coalesce(sum(fee), 0) AS actual
    FROM amounts
    WHERE facility_id IS NOT NULL
    GROUP BY ALL
)
SELECT facility_id,
       month_start,
       CAST(planned AS DECIMAL(38, 2)) AS planned,
       CAST(actual AS DECIMAL(38, 2)) AS actual,
       CAST(actual - planned AS DECIMAL(38, 2)) AS variance,
       CAST(sum(actual - planned) OVER (PARTITION BY facility_id ORDER BY month_start) AS DECIMAL(38, 2))
           AS variance_to_date
FROM months;
