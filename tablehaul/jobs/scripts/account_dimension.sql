-- Give the ids of the query `ids` that dim_account lacks the next account keys, without gaps and in id order.
-- Keys never change, so running this again adds nothing.
CREATE TABLE IF NOT EXISTS dim_account (account_key BIGINT, user_id BIGINT, added_batch INT, is_placeholder BOOLEAN)
USING parquet;

-- The new ids are cut into ranges, which are numbered side by side. No task sorts them all.
CREATE OR REPLACE TABLE new_account_ids AS
SELECT user_id, spark_partition_id() AS id_range
FROM (
    SELECT /*+ REPARTITION_BY_RANGE(user_id) */ user_id
    FROM (SELECT DISTINCT user_id FROM ($[?ids]) WHERE user_id IS NOT NULL)
    ANTI JOIN dim_account USING (user_id)
);

INSERT INTO dim_account
SELECT (SELECT coalesce(max(account_key), 0) FROM dim_account)
           + earlier_ids + row_number() OVER (PARTITION BY id_range ORDER BY n.user_id),
       n.user_id,
       $[?batch_id],
       a.user_id IS NULL
FROM new_account_ids n
JOIN (
    SELECT id_range, sum(count(*)) OVER (ORDER BY id_range) - count(*) AS earlier_ids
    FROM new_account_ids
    GROUP BY id_range
) USING (id_range)
LEFT JOIN user_accounts a ON a.user_id = n.user_id;

DROP TABLE new_account_ids;

-- A placeholder whose account has since arrived keeps its key.
UPDATE dim_account SET is_placeholder = false WHERE is_placeholder AND user_id IN (SELECT user_id FROM user_accounts);
