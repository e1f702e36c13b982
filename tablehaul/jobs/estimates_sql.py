"""DuckDB reference query for the volume forecast. The other estimates have error bounds rather than exact results."""

EXPECTED_DAILY_VOLUME = """
WITH daily AS (
    SELECT facility_id, load_date, load_date - DATE '2024-01-01' AS day_no, dayofweek(load_date) AS weekday,
           coalesce(counted, 0) AS actual_rows
    FROM (
        SELECT facility_id,
               CAST(unnest(range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS load_date
        FROM facilities
    )
    LEFT JOIN (
        SELECT facility_id, CAST(created_on AS DATE) AS load_date, count(*) AS counted FROM facility_visits GROUP BY ALL
    ) USING (facility_id, load_date)
),
weekdays AS (
    SELECT facility_id, weekday, avg(day_no) AS mean_day, avg(actual_rows) AS mean_rows,
           sum(regr_sxy(actual_rows, day_no)) OVER (PARTITION BY facility_id)
               / sum(regr_sxx(actual_rows, day_no)) OVER (PARTITION BY facility_id) AS slope
    FROM daily WHERE load_date < DATE '2024-06-01' GROUP BY facility_id, weekday
)
SELECT facility_id, load_date, actual_rows, mean_rows + slope * (day_no - mean_day) AS expected_rows
FROM daily JOIN weekdays USING (facility_id, weekday)
WHERE load_date >= DATE '2024-06-01'
"""
