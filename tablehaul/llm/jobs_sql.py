"""Naive DuckDB reference queries for the jobs that can be expressed in SQL."""

import string

from tablehaul.llm import line_rules
from tablehaul.llm.jobs import URL_RULES


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _string_literal_sql(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _extract_all_sql(expr: str, pattern: str) -> str:
    return f"regexp_extract_all({expr}, {_string_literal_sql(pattern)})"


URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           if(contains(url, '://'), split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1), '') AS place,
           {_ascii_lower_sql("split_part(place, '/', 1)")} AS host,
           place[length(host) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

LINE_RULE_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_extract_all_sql("body", line_rules.WORD_PATTERN)} AS words FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, n,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM placed
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE place + 7 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT inside) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY doc_id
),
lines AS (
    SELECT *, len({_extract_all_sql("line", line_rules.WORD_PATTERN)}) AS n, len({_extract_all_sql("line", line_rules.MENU_SEPARATOR_PATTERN)}) AS separators,
           CASE WHEN n = 0 THEN NULL
                WHEN separators >= 2 AND n - separators <= 4 * (separators + 1)
                  OR regexp_matches(line, {_string_literal_sql(line_rules.MENU_ENTRY_PATTERN)}) THEN 'navigation'
                WHEN n <= {line_rules.MAX_BOILERPLATE_WORDS}
                 AND regexp_matches(line, {_string_literal_sql(line_rules.BOILERPLATE_PATTERN)}) THEN 'boilerplate'
                WHEN NOT regexp_matches(line, {_string_literal_sql(line_rules.SENTENCE_END_PATTERN)})
                  OR 10 * (len({_extract_all_sql("line", line_rules.NOISE_PATTERN)}) - 1) > length(line) THEN 'punctuation'
           END AS failed
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(body, chr(10)) AS parts FROM texts)
    )
),
by_line AS (
    SELECT doc_id,
           count(*) FILTER (n > 0) - count(DISTINCT line) FILTER (n > 0) AS n_dup_lines,
           {", ".join(f"count(*) FILTER (failed = '{rule}') AS n_{rule}_lines" for rule in line_rules.RULES)},
           CAST(coalesce(sum(n) FILTER (failed IS NOT NULL), 0) AS BIGINT) AS n_lost_words,
           md5(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (failed IS NULL), '')) AS clean_text_md5
    FROM lines GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len({_extract_all_sql("body", line_rules.SYMBOL_PATTERN)}) AS n_symbols, n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * n_lost_words <= 40 * n_words AS kept,
       by_line.* EXCLUDE (doc_id, n_dup_lines)
FROM texts JOIN by_line USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_extract_all_sql(_ascii_lower_sql("text"), line_rules.WORD_PATTERN)} AS words FROM documents)
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 1 OR place + 2 <= n
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other_id) AS component_id
FROM reached r GROUP BY doc_id
"""
