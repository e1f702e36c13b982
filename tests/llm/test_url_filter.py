import pytest
from pyspark.sql.functions import array, col, concat, lit

from tablehaul.llm import jobs, jobs_sql
from tablehaul.llm.bloom_cascade import build_cascade
from tablehaul.llm.url_filter import filter_urls
from tests.expected import assert_matches_sql, to_multiset, get_data_dir, get_query_plan

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"

EXTRA_RULES = [
    ("Bad.NET", None, "block"),
    ("a.io", "/x", "allow"),
    ("io", "/xyz", "block"),
    ("org", "/", "allow"),
    (None, "/", "block"),
    ("co", "m/", "block"),
    ("net", "/", "maybe"),
]

EXPECTED_VERDICTS = {
    "https://www.example.org/es/1": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "HTTP://EXAMPLE.ORG/en/15?x=/es/#y": (
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.com?to=http://b.com/de/": ("a.com", "", None, "allow"),
    "x://É.com/de/\n😀": ("É.com", "/de/\n😀", "com/de/", "block"),
    "http://com/de": ("com", "/de", None, "allow"),
    "http://very.bad.net#/": ("very.bad.net", "", "bad.net", "block"),
    "http://a.io/xyz": ("a.io", "/xyz", "io/xyz", "block"),
    "http://"
    + "a." * 5000
    + "com/fr/": ("a." * 5000 + "com", "/fr/", "com/fr/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    ":///es/": ("", "/es/", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_applies_longest_matching_rule_with_cascade_and_join_strategies(
    table, frame, max_bytes
):
    pages = [
        *enumerate(EXPECTED_VERDICTS),
        (0, "https://www.example.org/es/1"),
        (None, "http://a.io/xyz"),
    ]
    verdicts_df = filter_urls(
        table(pages, PAGES),
        frame(jobs.URL_RULES + EXTRA_RULES, RULES),
        max_bytes=max_bytes,
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in pages
    )


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(60_000).select(
        concat(lit("host"), col("id") % 50_000).alias("key"), "id"
    )
    cascade = build_cascade(universe_df.filter("id % 25 = 0"), universe_df)
    membership_df = universe_df.withColumn(
        "listed", cascade.contains(spark, array("key"))[0]
    )
    assert membership_df.filter("listed <> (id % 25 = 0)").isEmpty()
    assert len(cascade.filters) > 2
    assert sum(bloom.words.nbytes for bloom in cascade.filters) < 4 * 2000


def test_handles_empty_tables(table, frame):
    assert filter_urls(table([], PAGES), frame(jobs.URL_RULES, RULES)).isEmpty()
    no_rules_df = filter_urls(
        table([(1, "http://a.org/")], PAGES), frame([], RULES), default="block"
    )
    assert no_rules_df.collect() == [(1, "a.org", "/", None, "block")]


def test_job_matches_reference_sql_without_join(spark):
    verdicts_df = jobs.url_verdicts(spark, get_data_dir("sf0.1"))
    assert not any(
        fragment in get_query_plan(verdicts_df)
        for fragment in ("Join", "Exchange", "html")
    )
    assert_matches_sql(verdicts_df, jobs_sql.URL_VERDICTS, get_data_dir("sf0.1"))
