-- Forget accounts that were closed and last changed before to_date.
DELETE FROM landed_accounts
WHERE is_active = 0 AND coalesce(modified_on, created_on) < TIMESTAMP_NTZ '$[?to_date]';

-- Blank out what cannot be an email address, and record who did it.
UPDATE landed_accounts
SET email = NULL, etl_row_update_dts = '$[?now]', etl_run_id = $[?batch_id]
WHERE email NOT LIKE '%@%';
