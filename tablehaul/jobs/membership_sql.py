"""DuckDB SQL fragments shared by the expected-result queries of several jobs."""

NIGHTLY_START = "TIMESTAMP '2024-07-01 02:00:00'"
PREFERENCE_JOIN_CONDITION = (
    "d.user_id = t.user_id AND d.preference_type_id = t.preference_type_id"
)


def scrub_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '[\n\t\r\x0B]', ' ', 'g')"


def cut(expr: str, width: int | str) -> str:
    """Return SQL that truncates ``expr`` to at most ``width`` UTF-8 bytes without splitting a character.

    It takes ``width + 1`` bytes, then drops the character that contains the extra byte.
    """
    hex_prefix = (
        f"regexp_replace(left(hex({expr}), 2 * {width} + 2), '[^89AB].([89AB].)*$', '')"
    )
    return f"CASE WHEN strlen({expr}) > {width} THEN decode(unhex({hex_prefix})) ELSE {expr} END"


def clean_text_sql(expr: str, width: int | str) -> str:
    return scrub_sql(cut(expr, width))


def catalog_width_sql(schema: str, table: str, column: str) -> str:
    return f"""(
        SELECT CASE WHEN character_maximum_length >= 0 THEN least(character_maximum_length, 65535) ELSE 2000 END
        FROM source_columns WHERE table_schema = '{schema}' AND table_name = '{table}' AND column_name = '{column}')"""


def audit_columns_sql(
    source_system_code: str = "crm", run_start: str = NIGHTLY_START
) -> str:
    return f"""'{source_system_code}' AS etl_source_system_cd, {run_start} AS etl_row_create_dts, {run_start} AS etl_row_update_dts,
        CAST(epoch(date_trunc('second', {run_start})) AS BIGINT) AS etl_run_id"""


def changed(watermark: str = "TIMESTAMP '2024-06-01 02:00:00'") -> str:
    return f"coalesce(created_on > {watermark} OR modified_on > {watermark}, false)"


def money(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(38, 2))"


def shortfall_ratio_sql(src_cnt: str = "src_cnt", tgt_cnt: str = "tgt_cnt") -> str:
    return f"CAST({src_cnt} - {tgt_cnt} AS DOUBLE) / greatest({src_cnt}, 1)"


def upsert_sql(target: str, join_condition: str) -> str:
    """Return SQL for the rows of ``target`` after upserting the ``delta`` relation into it."""
    return f"""SELECT * FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE {join_condition})
        UNION ALL SELECT * FROM delta"""


def checked(candidate: str, existing: str, source: str) -> str:
    """Return SQL that selects ``candidate``, or ``existing`` if ``candidate`` has over 1% fewer rows than ``source``."""
    within_threshold = (
        shortfall_ratio_sql(
            f"(SELECT count(*) FROM {source})", f"(SELECT count(*) FROM {candidate})"
        )
        + " <= 0.01::DOUBLE"
    )
    return f"SELECT * FROM {candidate} WHERE {within_threshold} UNION ALL SELECT * FROM {existing} WHERE NOT {within_threshold}"


def preference_columns_sql(
    value_expr: str = "preference_value", modified_by_expr: str = "modified_by"
) -> str:
    return f"""user_id, preference_type_id, {clean_text_sql(value_expr, 100)} AS preference_value,
        CAST(is_active AS SMALLINT) AS is_active, created_on, modified_on, {clean_text_sql(modified_by_expr, 50)} AS modified_by"""


def visit_columns_sql(
    channel_expr: str = "channel", remark_expr: str = "remark"
) -> str:
    return f"""visit_id, user_id, facility_id, {clean_text_sql(channel_expr, 20)} AS channel, visited_at, stay_minutes, fee,
        {clean_text_sql(remark_expr, 200)} AS remark, created_on, modified_on"""


def account_columns_sql(name_width: int | str = 40, email_width: int | str = 80) -> str:
    return f"""user_id, {clean_text_sql("display_name", name_width)} AS display_name, {clean_text_sql("email", email_width)} AS email,
        home_facility_id, balance, CAST(is_active AS SMALLINT) AS is_active, created_on, modified_on"""
