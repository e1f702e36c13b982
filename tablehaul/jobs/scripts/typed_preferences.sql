-- Each preference value in the column of its declared type, or a status that says why it is in none.
CREATE OR REPLACE TABLE typed_preferences AS
WITH declared AS (
    SELECT p.user_id,
           p.preference_type_id,
           t.kind,
           nullif(nullif(trim(p.preference_value), ''), 'None') AS value
    FROM user_preferences p
    LEFT JOIN (
        SELECT preference_type_id,
               if(lower(value_data_type) IN ('bool', 'int', 'date'), lower(value_data_type), 'text') AS kind
        FROM preference_types
    ) t USING (preference_type_id)
),
typed AS (
    SELECT *,
           CASE WHEN kind = 'bool' AND lower(value) IN ('true', 'false', '1', '0')
                THEN lower(value) IN ('true', '1') END AS bool_value,
           CASE WHEN kind = 'int' AND value RLIKE r'\A-?\d{1,18}\z'
                THEN try_cast(value AS BIGINT) END AS int_value,
           CASE WHEN kind = 'date' AND value RLIKE r'\A\d{4}-\d\d-\d\d\z'
                THEN try_cast(value AS DATE) END AS date_value,
           CASE WHEN kind = 'text' THEN value END AS text_value
    FROM declared
)
SELECT user_id,
       preference_type_id,
       CASE WHEN kind IS NULL THEN 'unknown_type'
            WHEN value IS NULL THEN 'missing'
            WHEN bool_value IS NULL AND int_value IS NULL AND date_value IS NULL AND text_value IS NULL THEN 'invalid'
            ELSE 'ok'
       END AS status,
       bool_value,
       int_value,
       date_value,
       text_value
FROM typed;
