-- Make landed_accounts follow user_accounts: update what changed after from_date, add new accounts, drop deleted ones.
MERGE INTO landed_accounts t
USING (
    SELECT user_id, display_name, email, home_facility_id, balance, CAST(is_active AS SMALLINT) AS is_active,
           created_on, modified_on,
           'crm' AS etl_source_system_cd,
           TIMESTAMP_NTZ '$[?now]' AS etl_row_create_dts,
           TIMESTAMP_NTZ '$[?now]' AS etl_row_update_dts,
           $[?batch_id] AS etl_run_id
    FROM user_accounts
) s
ON t.user_id = s.user_id
WHEN MATCHED AND greatest(s.created_on, s.modified_on) > TIMESTAMP_NTZ '$[?from_date]' THEN UPDATE SET
    display_name = s.display_name, email = s.email, home_facility_id = s.home_facility_id, balance = s.balance,
    is_active = s.is_active, created_on = s.created_on, modified_on = s.modified_on,
    etl_row_update_dts = s.etl_row_update_dts, etl_run_id = s.etl_run_id
WHEN NOT MATCHED THEN INSERT *
WHEN NOT MATCHED BY SOURCE THEN DELETE;
