-- Visits per region and day, from the staged tables. Visits without a known facility share the null region.
CREATE OR REPLACE TABLE region_days AS
SELECT f.region_name,
       CAST(v.visited_at AS DATE) AS visit_date,
       count(*) AS visit_rows,
       count(DISTINCT v.user_id) AS user_count,
       CAST(coalesce(sum(v.fee), 0) AS DECIMAL(38, 2)) AS fees,
       CAST($[?batch_id] AS BIGINT) AS batch_id
FROM stg_facility_visits v
LEFT JOIN stg_facilities f USING (facility_id)
GROUP BY ALL;
