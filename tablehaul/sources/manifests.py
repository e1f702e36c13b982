"""Read manifests: JSON of the form ``{"entries": [{"url": ..., "mandatory": true}]}``."""

import posixpath
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tablehaul.errors import ManifestError
from tablehaul.session import report_frame
from tablehaul.storage import Storage


def read_manifests(spark: SparkSession, *paths: str) -> DataFrame:
    """Read manifest files, including empty ones, into ``manifest_url`` and ``manifest_json`` columns."""
    storage = Storage(spark)
    if missing_paths := [path for path in paths if not storage.exists(path)]:
        raise ManifestError(f"there is no manifest {missing_paths[0]}")
    rows = [(path, storage.read_text(path)) for path in paths]
    return report_frame(spark, rows, "manifest_url string, manifest_json string")


def parse_manifest_entries(manifests_df: DataFrame) -> DataFrame:
    """Return one row per ``manifest_url`` and ``file_url``, flagged ``mandatory`` if any of its entries is.

    A manifest with no entries produces one row with a null ``file_url``. Its ``readable`` flag is false
    if the manifest is not valid JSON with a list of entries.
    """
    entries = try_variant_get(
        _parse_json_strict(col("manifest_json")), "$.entries", "array<variant>"
    )
    is_mandatory = to_json(
        try_variant_get("entry", "$.mandatory", "variant")
    ).eqNullSafe("true")
    return (
        manifests_df.select("manifest_url", entries.alias("entries"))
        .select(
            "manifest_url",
            isnotnull("entries").alias("readable"),
            explode_outer("entries").alias("entry"),
        )
        .groupBy(
            "manifest_url",
            "readable",
            try_variant_get("entry", "$.url", "string").alias("file_url"),
        )
        .agg(bool_or(is_mandatory).alias("mandatory"))
    )


def resolve_manifest_files(spark: SparkSession, manifest_path: str) -> list[str]:
    """Return the distinct files listed in a manifest, skipping optional files that are missing."""
    entries = parse_manifest_entries(read_manifests(spark, manifest_path)).collect()
    if not entries[0].readable:
        raise ManifestError(invalid_manifest_message(manifest_path))
    list_dir = cache(Storage(spark).names)
    urls = [entry.file_url for entry in entries if entry.file_url]
    existing_urls = {
        url
        for url in urls
        if posixpath.basename(url) in list_dir(posixpath.dirname(url) or ".")
    }
    if missing_urls := [
        entry.file_url
        for entry in entries
        if entry.mandatory and entry.file_url not in existing_urls
    ]:
        raise ManifestError(missing_file_message(manifest_path, missing_urls[0]))
    return sorted(existing_urls)


def audit_manifests(manifests_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Classify each delivered or listed file as ``missing``, ``unlisted``, ``listed`` or ``relisted``."""
    delivered_df = lines_df.groupBy("file_url").agg(count("*").alias("line_count"))
    listed_df = (
        parse_manifest_entries(manifests_df)
        .filter(isnotnull("file_url"))
        .groupBy("file_url")
        .agg(
            count("*").alias("manifest_count"), bool_or("mandatory").alias("mandatory")
        )
    )
    status = (
        when(col("line_count") == 0, "missing")
        .when(col("manifest_count") == 0, "unlisted")
        .when(col("manifest_count") == 1, "listed")
        .otherwise("relisted")
    )
    files_df = delivered_df.join(listed_df, "file_url", "full")
    return files_df.fillna(
        {"line_count": 0, "manifest_count": 0, "mandatory": False}
    ).withColumn("status", status)


def invalid_manifest_message(manifest_url: str) -> str:
    return f"manifest {manifest_url} is not JSON with a list of entries"


def missing_file_message(manifest_url: str, file_url: str | None) -> str:
    return f"manifest {manifest_url} needs {file_url or 'a file that it does not name'}, which is missing"


def _parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value. Wrapping it in brackets stops the parser ignoring trailing content."""
    values = try_parse_json(concat(lit("[["), text, lit("]]")))
    first, second = (
        try_variant_get(values, f"$[0][{index}]", "variant") for index in (0, 1)
    )
    return when(isnull(second), first)
