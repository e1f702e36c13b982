-- Recent visits of the channels var1 and var2; the table is rebuilt, so the script can be run again.
DROP TABLE IF EXISTS channel_visits;

CREATE TABLE channel_visits (
    visit_id BIGINT,
    visited_at TIMESTAMP_NTZ,
    var STRING COMMENT 'the matched channel; case and spaces count',
    from_date TIMESTAMP_NTZ,
    batch_no INT
) USING parquet;

INSERT INTO channel_visits
SELECT visit_id, visited_at, channel, TIMESTAMP_NTZ '$[?from_date]', $[?batch_no]
FROM facility_visits
WHERE channel = '$[?var1]' AND visited_at >= TIMESTAMP_NTZ '$[?from_date]';

INSERT INTO channel_visits
SELECT visit_id, visited_at, channel, TIMESTAMP_NTZ '$[?from_date]', $[?batch_no]
FROM facility_visits
WHERE channel = '$[?var2]' AND visited_at >= TIMESTAMP_NTZ '$[?from_date]';

SELECT * FROM channel_visits;
