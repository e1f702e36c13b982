"""Remove non-prose lines from each document, then reject documents with too little text left.

Implemented as a single projection of built-in functions, with no Python UDFs and no shuffle.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Sentence-ending punctuation followed by at most four words, such as a footnote, a link or a telephone number.
SENTENCE_END_PATTERN = r"""[.!?:…。！？]["')\]”’»]*([\x20\x09-\x0D]+[^\x20\x09-\x0D]+){0,4}[\x20\x09-\x0D]*\z"""
# Symbols that are rare in prose: fewer than one in ten characters.
NOISE_PATTERN = r"[#*$%&|<>=~^!?]"

# Separators between menu or breadcrumb entries, and menu entries that make up a whole line.
MENU_SEPARATOR_PATTERN = r"[\x20\x09][|>»›•·][\x20\x09]"
MENU_ENTRY_PATTERN = (
    r"(?i)^[^\pL\pN]*(home|menu|search|log ?in|log ?out|sign (in|up|out)|next( page)?|previous( page)?|back to top"
    r"|read more|share( this)?|skip to( main)? content|contact( us)?|about( us)?)[^\pL\pN]*\z"
)

# Legal and technical notices. Only applied to lines of up to MAX_BOILERPLATE_WORDS words, since longer lines tend to
# be prose about these topics.
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|licensed under|spdx-license-identifier|copyright (\(c\)|©|[0-9]{4})|©|privacy policy"
    r"|terms of (use|service)|uses? cookies|cookie (policy|settings)|enable javascript|subscribe to our|lorem ipsum"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
)
MAX_BOILERPLATE_WORDS = 30

RULES = ("navigation", "boilerplate", "punctuation")


def clean_lines(
    documents: DataFrame,
    *,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_lost_percent: int = 40,
) -> DataFrame:
    """Apply the line rules to the full ``text`` of every row.

    Words are delimited by space and U+0009 to U+000D, and lines by LF. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them repeated;
    - ``kept``: not ``base_failed``, and the removed lines contain at most ``max_lost_percent`` of the words;
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``, by the first rule a line fails;
    - ``n_lost_words`` and ``clean_text``, the text without those lines. Blank lines are preserved.

    Null text is treated as empty: all counts are 0 and it is not kept. A percentage exactly at its threshold passes.
    Rows are evaluated independently, even if their ID is null or duplicated. Other columns are ignored.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    lines = transform(
        split(text, "\n"),
        lambda line: _evaluate_once(
            _count_matches(line, WORD_PATTERN), partial(_classify_line, line)
        ),
    )
    metrics = struct(
        _evaluate_once(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), _compute_word_metrics
        ).alias("of_words"),
        _count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
        _evaluate_once(lines, _compute_line_metrics).alias("of_lines"),
    )
    # Use a generator expression so that downstream filters and projections do not recompute the metrics.
    metrics_df = documents.select("doc_id", inline(array(metrics)))
    metrics_df = metrics_df.select("doc_id", "of_words.*", "n_symbols", "of_lines.*")
    words = col("n_words")
    base_failed = (words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * words
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (100 * col("n_lost_words") <= max_lost_percent * words)).alias(
            "kept"
        ),
        *(f"n_{rule}_lines" for rule in RULES),
        *("n_lost_words", "clean_text"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _classify_line(line: Column, words: Column) -> Column:
    # A menu has at least three entries, averaging at most four words each.
    is_menu = _evaluate_once(
        _count_matches(line, MENU_SEPARATOR_PATTERN),
        lambda separators: (separators >= 2) & (words <= 5 * separators + 4),
    )
    failed_rule = (
        when(words == 0, lit(None))
        .when(is_menu | line.rlike(MENU_ENTRY_PATTERN), "navigation")
        .when(
            (words <= MAX_BOILERPLATE_WORDS) & line.rlike(BOILERPLATE_PATTERN),
            "boilerplate",
        )
        .when(
            ~line.rlike(SENTENCE_END_PATTERN)
            | (10 * (_count_matches(line, NOISE_PATTERN) - 1) > length(line)),
            "punctuation",
        )
    )
    return struct(line.alias("line"), words.alias("words"), failed_rule.alias("failed"))


def _compute_line_metrics(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["failed"] == rule)).cast("long")

    non_blank_lines = F.filter(lines, lambda line: line["words"] > 0)["line"]
    return struct(
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in RULES),
        _array_sum(
            F.filter(lines, lambda line: line["failed"].isNotNull())["words"]
        ).alias("n_lost_words"),
        array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["line"], "\n"
        ).alias("clean_text"),
    )


def _compute_word_metrics(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    windows = transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        when(
            size(words) > REPEAT_WINDOW, _evaluate_once(windows, _count_repeated_words)
        )
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        _evaluate_once(
            _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
