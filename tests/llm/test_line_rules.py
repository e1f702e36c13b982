import random
from collections import Counter

from tablehaul.llm import jobs, jobs_sql
from tablehaul.llm.line_rules import RULES, clean_lines
from tests.expected import assert_matches_sql, to_multiset, get_query_plan
from tests.llm.corpus import EDGE_CASE_ROWS, prose, words_of

EXPECTED_FAILED_RULES = {
    "A sentence ends here.": None,
    "“Is it so?”  ": None,
    "Yes!": None,
    "It is said so. [12] see example.com": None,
    "If a > b and b > c hold in this long ordering of many things, then so does the rest of it.": None,
    "": None,
    "Home | News | Sport.": "navigation",
    "» Read more …": "navigation",
    "Copyright 2020 Somebody. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! IT!! NOW!! TODAY!!": "punctuation",
    "cheap### pills$$$ here***.": "punctuation",
}


def compute_reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_reference_implementation(documents):
    rng = random.Random(0)
    rows = [
        (100 + size, "".join(rng.choices(["a ", "a ", "a\n", "<b ", " \n"], k=size)))
        for size in range(120)
    ]
    rows += [*EDGE_CASE_ROWS, (8, "a " * 8), (9, "a " * 9)]
    actual = clean_lines(documents(rows)).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_each_line_triggers_expected_rule(documents):
    actual = sorted(
        clean_lines(documents(list(enumerate(EXPECTED_FAILED_RULES)))).collect()
    )
    failed_rules = [
        next((rule for rule in RULES if row[f"n_{rule}_lines"]), None) for row in actual
    ]
    assert dict(zip(EXPECTED_FAILED_RULES, failed_rules)) == EXPECTED_FAILED_RULES


def test_rejects_document_when_too_many_words_are_removed(documents):
    headings = [
        " ".join(f"heading{i}" for i in range(num_words)) for num_words in (40, 41)
    ]
    rows = [
        (doc_id, f"{heading}\n{prose(1, 60)}\n")
        for doc_id, heading in enumerate(headings)
    ]
    actual = sorted(
        clean_lines(documents(rows))
        .select("doc_id", "kept", "n_lost_words", "clean_text")
        .collect()
    )
    assert actual == [
        (0, True, 40, prose(1, 60) + "\n"),
        (1, False, 41, prose(1, 60) + "\n"),
    ]
    assert clean_lines(documents([])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, sample_tables):
    result_df = jobs.line_rule_verdicts(spark, sample_tables)
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert_matches_sql(result_df, jobs_sql.LINE_RULE_VERDICTS, sample_tables)
