"""DuckDB reference queries for the catalog jobs."""

from tablehaul.jobs.membership_sql import catalog_width_sql, cut

RESOLVED_TABLE_COLUMNS = """
SELECT requested, ordinal_position, column_name, data_type, character_maximum_length, numeric_precision, numeric_scale
FROM source_columns
JOIN (
    VALUES ('dbo.[User_Accounts]', 'dbo', 'user_accounts'),
           ('DBO.facility_visits', 'dbo', 'facility_visits'),
           ('facilities', 'public', 'facilities'),
           ('user_preferences', 'public', 'user_preferences'),
           ('dbo.no_such_table', 'dbo', 'no_such_table')
) wanted(requested, table_schema, table_name) USING (table_schema, table_name)
"""

PLANNED_COLUMNS = """
SELECT table_schema, table_name, column_name, ordinal_position,
       if(lower(column_name) = 'partition', 'v_' || column_name, column_name) AS target_column,
       CASE WHEN data_type IN ('date', 'smalldatetime', 'datetime', 'datetime2', 'timestamp with time zone',
                               'timestamp without time zone', 'time without time zone') THEN 'timestamp_ntz'
            WHEN data_type IN ('bit', 'tinyint', 'smallint', 'int2') THEN 'smallint'
            WHEN data_type IN ('int', 'integer', 'int4') THEN 'int'
            WHEN data_type IN ('bigint', 'int8') THEN 'bigint'
            WHEN data_type IN ('real', 'float4') THEN 'float'
            WHEN data_type IN ('float', 'float8', 'double precision') THEN 'double'
            WHEN data_type IN ('bool', 'boolean') THEN 'boolean'
            WHEN data_type IN ('decimal', 'numeric') THEN
                coalesce('decimal(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')', 'decimal(38,18)')
            ELSE 'string'
       END AS target_type,
       CASE WHEN target_type <> 'string' THEN NULL
            WHEN data_type = 'uuid' THEN 50
            WHEN data_type = 'uniqueidentifier' THEN 36
            WHEN data_type = 'timestamp' THEN 16
            WHEN data_type IN ('char', 'nchar', 'bpchar', 'character', 'varchar', 'nvarchar',
                               'character varying', 'text')
                 AND character_maximum_length >= 0 THEN least(character_maximum_length, 65535)
            ELSE 2000
       END AS width
FROM source_columns
"""

UPCOMING_SCHEMA_CHANGES = """
FROM (
    SELECT table_name, column_name,
           CASE WHEN o.data_type IS NULL THEN 'added'
                WHEN n.data_type IS NULL THEN 'dropped'
                WHEN o.data_type <> n.data_type THEN 'retyped'
                WHEN o.character_maximum_length IS DISTINCT FROM n.character_maximum_length
                     OR o.numeric_precision IS DISTINCT FROM n.numeric_precision
                     OR o.numeric_scale IS DISTINCT FROM n.numeric_scale THEN 'resized'
                WHEN o.ordinal_position <> n.ordinal_position THEN 'moved'
           END AS change_kind,
           o.data_type AS old_type, n.data_type AS new_type,
           o.ordinal_position AS old_position, n.ordinal_position AS new_position
    FROM (FROM source_columns WHERE table_schema = 'dbo') o
    FULL JOIN (FROM source_columns WHERE table_schema = 'dbo_next') n USING (table_name, column_name)
)
WHERE change_kind IS NOT NULL
"""


def _facility_text_sql(column: str) -> str:
    return (
        f"{cut(column, catalog_width_sql('public', 'facilities', column))} AS {column}"
    )


TYPED_FACILITIES = f"""
SELECT facility_id, {cut("site_uuid", 50)} AS site_uuid, {_facility_text_sql("facility_name")},
       {_facility_text_sql("region_name")}, CAST(opened_on AS TIMESTAMP) AS opened_on,
       CASE WHEN regexp_full_match(opens_at, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST('1970-01-01 ' || opens_at AS TIMESTAMP) END AS opens_at,
       floor_area, CAST(tax_rate AS DECIMAL(38, 18)) AS tax_rate, is_open, {_facility_text_sql("profile_text")},
       created_on, modified_on
FROM facilities
"""

CLONED_TARGETS = f"""
WITH planned AS (
    SELECT target_name, ordinal_position AS place, target_column, target_type
    FROM ({PLANNED_COLUMNS})
    JOIN (VALUES ('recreated', 'user_preferences'), ('created', 'facility_visits')) clones(target_name, table_name)
        USING (table_name)
    WHERE table_schema = 'dbo'
    UNION ALL
    SELECT unnest(['recreated', 'created']), 1e10 + place, audit_column, audit_type
    FROM (
        VALUES (1, 'etl_source_system_cd', 'string'), (2, 'etl_row_create_dts', 'timestamp_ntz'),
               (3, 'etl_row_update_dts', 'timestamp_ntz'), (4, 'etl_run_id', 'bigint')
    ) audit(place, audit_column, audit_type)
)
SELECT target_name, CAST(row_number() OVER (PARTITION BY target_name ORDER BY place) AS INTEGER) AS column_no,
       target_column AS column_name, target_type AS column_type, 0::BIGINT AS row_count
FROM planned
UNION ALL
SELECT 'kept', CAST(row_number() OVER () AS INTEGER), column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END,
       (SELECT count(*) FROM landed_accounts)
FROM (DESCRIBE landed_accounts)
"""
