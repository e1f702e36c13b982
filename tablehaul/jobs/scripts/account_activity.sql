-- Rate every account by its visits in the window. Needs a function spend_band(fees) in the session.
CREATE OR REPLACE TABLE account_activity AS
SELECT user_id, max(is_active) AS is_active, 0L AS visit_rows, 'idle' AS band
FROM landed_accounts
GROUP BY user_id;

DELETE FROM landed_preferences p
WHERE NOT EXISTS (SELECT 1 FROM account_activity a WHERE a.user_id = p.user_id);

MERGE INTO account_activity a
USING (
    SELECT user_id, count(*) AS visit_rows, sum(fee) AS fees
    FROM facility_visits
    WHERE user_id IS NOT NULL
      AND visited_at >= TIMESTAMP_NTZ '$[?from_date]' AND visited_at < TIMESTAMP_NTZ '$[?to_date]'
    GROUP BY user_id
) v
ON a.user_id = v.user_id
WHEN MATCHED THEN UPDATE SET visit_rows = v.visit_rows, band = spend_band(v.fees)
WHEN NOT MATCHED THEN INSERT (user_id, visit_rows, band) VALUES (v.user_id, v.visit_rows, 'not landed');

UPDATE account_activity SET band = 'closed' WHERE is_active = 0 AND visit_rows = 0;

SELECT assert_true(count_if(band IS NULL) = 0, 'spend_band left accounts unrated') FROM account_activity;

SELECT user_id, band, visit_rows, coalesce(setting_rows, 0) AS setting_rows, CAST($[?batch_id] AS BIGINT) AS batch_id
FROM account_activity
LEFT JOIN (SELECT user_id, count(*) AS setting_rows FROM landed_preferences GROUP BY user_id) USING (user_id);
