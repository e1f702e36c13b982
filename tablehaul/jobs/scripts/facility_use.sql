-- Every facility id that has visits, and every facility of the table sites that has none.
-- The script starts by dropping its table, so a failed run leaves nothing that a rerun would keep.
DROP TABLE IF EXISTS facility_use;

CREATE TABLE facility_use (facility_id BIGINT, kind STRING, visit_rows BIGINT, batch_id INT) USING parquet;

INSERT INTO facility_use
SELECT facility_id, 'used', count(*), $[?batch_id]
FROM facility_visits
WHERE facility_id IS NOT NULL
GROUP BY facility_id;

INSERT INTO facility_use
SELECT facility_id, 'idle', 0, $[?batch_id]
FROM $[?sites]
ANTI JOIN facility_use USING (facility_id);

SELECT * FROM facility_use;
