-- Fees of the visit table src from a day on, for the rows that meet cond, grouped by the column dim.
SELECT CAST($[?dim] AS STRING) AS dim_value,
       count(*) AS row_count,
       CAST(sum(fee) AS DECIMAL(38, 2)) AS fees,
       '$[?day]' AS from_day
FROM $[?src]
WHERE ($[?cond]) AND visited_at >= TIMESTAMP_NTZ '$[?day]'
GROUP BY $[?dim];
