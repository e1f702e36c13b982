-- The visits with the key of their account in place of its id.
CREATE OR REPLACE TABLE fact_visits AS
SELECT visit_id, visited_at, fee, account_key, $[?batch_id] AS batch_id
FROM facility_visits
LEFT JOIN dim_account USING (user_id);
