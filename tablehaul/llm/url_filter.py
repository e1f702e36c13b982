"""Allow or block pages by rules on the host and path of their URL."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tablehaul.llm.bloom_cascade import CascadeTooLarge, build_cascade
from tablehaul.llm.support.skew import salted_left_join
from tablehaul.llm.support.texts import ascii_lower
from tablehaul.llm.support.workspace import materialise_durable

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SHAPES_SCHEMA = "array<struct<verdict: string, labels: int, path_length: int>>"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = 64 << 20
) -> DataFrame:
    """Match each row's ``url`` against ``rules`` with a ``host``, a ``path`` and a ``verdict`` (allow or block).

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The
    path continues to ``?``, ``#`` or the end. A rule matches its host and all subdomains when its path is a prefix of
    the URL's. The longest match wins, and block wins ties. If no rule matches, the verdict is ``default``.

    Each candidate rule for a URL is a lookup key. A Bloom filter cascade over all keys of ``pages`` gives an exact
    membership test, so pages are neither joined nor shuffled. If the cascade would exceed ``max_bytes`` (about twenty
    million rules by default), the lookup falls back to a join.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null) and ``verdict`` for every input row, even
    if ids are null or duplicated. A null URL, or one without ``://``, has an empty host and path and no rule. A null
    rule path is treated as empty. Rules without a host or a valid verdict are ignored, as are other columns.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid_rule = (
        host.rlike("^[^/]+$") & path.rlike("^(/|$)") & col("verdict").isin(ALLOW, BLOCK)
    )
    rules = rules.filter(is_valid_rule).select(
        host.alias("host"), path.alias("path"), "verdict"
    )
    rule_keys_df = rules.select(concat("verdict", "host", "path").alias("key"))
    parsed_df = parsed_df.withColumn("candidates", _build_candidate_rules(rules))
    candidate_keys = transform("candidates", lambda candidate: _key(candidate))
    try:
        cascade = build_cascade(
            rule_keys_df,
            parsed_df.select(explode(candidate_keys).alias("key")),
            max_bytes,
        )
    except CascadeTooLarge:
        best_rule_df = _find_best_rule_by_join(parsed_df, rule_keys_df)
    else:
        probed_df = parsed_df.withColumn(
            "listed", cascade.contains(pages.sparkSession, candidate_keys)
        )
        best_rule_df = probed_df.withColumn(
            "best", array_max(F.filter("candidates", lambda _, i: col("listed")[i]))
        )
    verdict = coalesce("best.verdict", lit(default))
    return best_rule_df.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _key(candidate: Column) -> Column:
    return concat(candidate["verdict"], candidate["rule"])


def _build_candidate_rules(rules: DataFrame) -> Column:
    """Build a URL's candidate rules, one per distinct verdict, host label count and path length in ``rules``."""
    label_count = size(split("host", r"\."))
    path_length = length("path")
    shape_rows = (
        rules.select(
            "verdict", label_count.alias("labels"), path_length.alias("path_length")
        )
        .distinct()
        .collect()
    )
    shapes = from_json(
        lit(json.dumps([shape.asDict() for shape in sorted(shape_rows)])),
        _RULE_SHAPES_SCHEMA,
    )

    def build_candidate(shape: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        rule = concat(domain, substring("path", 1, shape["path_length"]))
        return struct(
            length(rule).alias("length"),
            shape["verdict"].alias("verdict"),
            rule.alias("rule"),
        )

    return transform(
        F.filter(shapes, lambda shape: shape["path_length"] <= path_length),
        build_candidate,
    )


def _find_best_rule_by_join(parsed_df: DataFrame, rule_keys_df: DataFrame) -> DataFrame:
    indexed_df = materialise_durable(
        parsed_df.withColumn("row", monotonically_increasing_id()), "urls"
    )
    candidates_df = indexed_df.withColumn(
        "candidate", explode("candidates")
    ).withColumn("key", _key(col("candidate")))
    joined_df = salted_left_join(
        candidates_df,
        rule_keys_df.distinct().withColumn("listed", lit(True)),
        "key",
        "row",
    )
    best_match = F.max(when(col("listed"), col("candidate")))
    return joined_df.groupBy("row", "page_id", "host", "path").agg(
        best_match.alias("best")
    )
