"""DuckDB reference queries for the charge load jobs."""

from tablehaul.jobs.membership_sql import cut

CHARGE_COLUMNS = "charge_id, user_id, charge_date, amount, posted_at, memo"

SPLIT_ON_TABS = "string_split(line_text, chr(9))"
SPLIT_ON_DIALECT_DELIMITER = "string_split(line_text, if(dialect = 'tab', chr(9), '|'))"


def validated_lines_sql(relation: str, split_expr: str) -> str:
    """Build a subquery that splits lines into fields and adds ``field_count``, typed charge columns and ``reason``."""
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rules = {
        "charge_id": ("[0-9]{1,18}", "BIGINT"),
        "user_id": ("[0-9]{1,18}", "BIGINT"),
        "charge_date": (date_pattern, "DATE"),
        "amount": ("-?[0-9]{1,10}([.][0-9]{1,2})?", "DECIMAL(12, 2)"),
        "posted_at": (
            date_pattern + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?",
            "TIMESTAMP",
        ),
    }
    cast_exprs = ", ".join(
        f"CASE WHEN regexp_full_match(f[{i}], '{pattern}') THEN try_cast(f[{i}] AS {sql_type}) END AS {name}"
        for i, (name, (pattern, sql_type)) in enumerate(rules.items(), 1)
    )
    error_cases = " ".join(
        f"WHEN {name} IS NULL AND f[{i}] NOT IN ('None', '') THEN '{name}'"
        for i, name in enumerate(rules, 1)
    )
    return f"""(
        SELECT *, CASE WHEN field_count <> 6 THEN 'field_count' {error_cases} END AS reason
        FROM (
            SELECT *, CAST(len(f) AS INTEGER) AS field_count, {cast_exprs}, {cut("nullif(f[6], 'None')", 80)} AS memo
            FROM (SELECT *, {split_expr} AS f FROM {relation})
        ))"""


TAB_LINES = validated_lines_sql("feed_lines WHERE dialect = 'tab'", SPLIT_ON_TABS)
UNQUOTED_LINES = validated_lines_sql(
    "feed_lines WHERE dialect IN ('tab', 'pipe')", SPLIT_ON_DIALECT_DELIMITER
)

# A field with malformed quoting consumes the rest of the line.
_SPLIT_ON_COMMAS = """[
    if(starts_with(field, '"'), field[2:-2], field)
    FOR field IN regexp_extract_all(line_text || ',', '(?s)("[^"]*"|[^",][^,]*||.*),', 1)
]"""
QUOTED_LINES = validated_lines_sql(
    "feed_lines WHERE dialect = 'quoted'", _SPLIT_ON_COMMAS
)

QUARANTINED_LINES = f"""
SELECT file_url, line_no, line_text, field_count, reason FROM {UNQUOTED_LINES} WHERE reason IS NOT NULL
"""

_DELIMITER_RETRIES = f"""(
    SELECT file_url, line_no, line_text, unnest([';', '|', chr(9)]) AS delimiter, unnest([1, 2, 3]) AS attempt
    FROM ({QUARANTINED_LINES}))"""

RECOVERED_CHARGES = f"""
SELECT file_url, line_no, {CHARGE_COLUMNS}, delimiter
FROM {validated_lines_sql(_DELIMITER_RETRIES, "string_split(line_text, delimiter)")}
WHERE reason IS NULL
QUALIFY attempt = min(attempt) OVER (PARTITION BY file_url, line_no)
"""

MULTI_SOURCE_CHARGES = f"""
SELECT {CHARGE_COLUMNS}, dialect AS etl_source_system_cd, delivered_at AS etl_row_update_dts
FROM {UNQUOTED_LINES}
WHERE reason IS NULL
QUALIFY charge_id IS NULL OR delivered_at = max(delivered_at) OVER (PARTITION BY dialect, charge_id)
"""

MANIFEST_ENTRIES = """(
    SELECT manifest_url, json_extract_string(entry, '$.url') AS file_url,
           coalesce(CAST(json_extract(entry, '$.mandatory') AS VARCHAR) = 'true', false) AS mandatory
    FROM (
        SELECT manifest_url, unnest(json_extract(try_cast(manifest_json AS JSON), '$.entries[*]')) AS entry
        FROM feed_manifests
    ))"""
