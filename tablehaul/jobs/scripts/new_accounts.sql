-- The accounts that were created in each month of the window, and their balance.
SELECT trunc(CAST(created_on AS DATE), 'month') AS created_month,
       count(*) AS account_count,
       CAST(coalesce(sum(balance), 0) AS DECIMAL(38, 2)) AS balance_total,
       '$[?from_date]' AS from_date,
       '$[?to_date]' AS to_date,
       $[?batch_no] AS batch_no
FROM user_accounts
WHERE created_on >= TIMESTAMP_NTZ '$[?from_date]' AND created_on < TIMESTAMP_NTZ '$[?to_date]'
GROUP BY created_month;
