"""Bulk-load delimited files into a table, mapping fields by position and enforcing a limit on bad lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from tablehaul.errors import ManifestError, NoInputFiles, TooManyBadLines
from tablehaul.functions.fields import TextFormat
from tablehaul.operators.lines import parse_lines, select_valid_rows
from tablehaul.operators.upsert import resolve_key_columns
from tablehaul.session import report_frame, session_settings
from tablehaul.sinks.target import Draft, Target
from tablehaul.sinks.warehouse import Table
from tablehaul.sources.delimited import (
    Paths,
    list_delivered_files,
    find_hidden_files,
    escape_paths,
    numbered_rejects,
    read_delivered_lines,
    read_lines,
    scan_lines,
    with_line_positions,
)
from tablehaul.sources.manifests import (
    resolve_manifest_files,
    parse_manifest_entries,
    missing_file_message,
    invalid_manifest_message,
)
from tablehaul.storage import computed

log = logging.getLogger(__name__)

# If no line is valid, adaptive execution would prune the stage before a shuffle and lose its observed metrics.
_DISABLE_EMPTY_PROPAGATION_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading delimited lines into a table.

    Attributes:
        text_format: Format of the input lines.
        schema: Schema of the input lines. Defaults to the schema of the existing target.
        max_errors: Maximum number of bad lines to skip before the load fails; ``None`` for no limit.
        incremental: Upsert by ``key_fields`` instead of overwriting all rows.
        allow_empty: Allow a full load with no input files to empty the table.
    """

    text_format: TextFormat = TextFormat()
    schema: StructType | None = None
    max_errors: int | None = 0
    incremental: bool = False
    key_fields: Sequence[str] = ()
    allow_empty: bool = False

    def __post_init__(self):
        if self.incremental and not self.key_fields:
            raise ValueError("an incremental load needs key fields")

    def draft(self, df: DataFrame, target: Target) -> Draft:
        return (
            target.draft_upsert(df, self.key_fields)
            if self.incremental
            else target.draft_replace(df)
        )


@dataclass(frozen=True)
class LoadResult:
    """Load summary. ``skipped_files`` were not read because Spark treats names starting with ``_`` or ``.`` as hidden."""

    loaded_rows: int
    skipped_lines: int
    skipped_files: Sequence[str] = ()


def load_files(
    paths: Paths, target: Target, options: LoadOptions, quarantine: Table | None = None
) -> LoadResult:
    """Load the valid lines from files, directories or globs into ``target``.

    Raises ``TooManyBadLines`` if the error limit is exceeded, and ``NoInputFiles`` if a full load has no files;
    the target is unchanged in both cases. If ``quarantine`` is given, bad lines are appended to it with their file,
    line number and rejection reason, even when the limit is exceeded. Rerunning a load does not duplicate them.
    """
    hidden_files = find_hidden_files(target.spark, paths)
    if hidden_files:
        log.warning(
            "%d files are not read because of their names, such as %s",
            len(hidden_files),
            hidden_files[0],
        )
    return replace(
        _load_paths(paths, target, options, quarantine), skipped_files=hidden_files
    )


def load_manifest(
    path: str, target: Target, options: LoadOptions, quarantine: Table | None = None
) -> LoadResult:
    """Load exactly the files listed in a manifest. Raises ``ManifestError`` if a mandatory file is missing."""
    return _load_paths(
        escape_paths(resolve_manifest_files(target.spark, path)),
        target,
        options,
        quarantine,
    )


def _load_paths(
    paths: Paths, target: Target, options: LoadOptions, quarantine: Table | None
) -> LoadResult:
    schema = options.schema or target.schema()
    lines_df = read_lines(target.spark, paths, options.text_format)
    if not (options.incremental or options.allow_empty or lines_df.inputFiles()):
        raise NoInputFiles(
            f"there are no files to load, which would empty {target.name}"
        )

    def quarantine_rejects() -> None:
        positioned_df = with_line_positions(
            scan_lines(target.spark, paths, options.text_format)
        )
        with numbered_rejects(
            parse_lines(positioned_df, schema, options.text_format)
        ) as rejects_df:
            dedup_keys = ["file_url", "line_no", "line_text"]
            quarantine.append(
                rejects_df.join(quarantine.read(), dedup_keys, "left_anti")
                if quarantine.exists()
                else rejects_df
            )

    try:
        draft, result = write_load_draft(lines_df, target, options)
    except TooManyBadLines:
        if quarantine:
            quarantine_rejects()
        raise
    if quarantine and result.skipped_lines:
        quarantine_rejects()
    draft.publish()
    log.info(
        "loaded %d rows into %s and skipped %d lines",
        result.loaded_rows,
        target.name,
        result.skipped_lines,
    )
    return result


def write_load_draft(
    lines_df: DataFrame, target: Target, options: LoadOptions
) -> tuple[Draft, LoadResult]:
    """Write the valid lines to a draft. Bad lines are counted during the write, so the input is read only once."""
    schema = options.schema or target.schema()
    if options.incremental:
        resolve_key_columns(options.key_fields, schema.names)
    observation = Observation()
    parsed_df = parse_lines(lines_df, schema, options.text_format).observe(
        observation,
        F.count("*").alias("lines"),
        F.count("reason").alias("bad_lines"),
        F.min(concat("reason", lit(" in "), "file_url")).alias("example"),
    )
    with session_settings(target.spark, _DISABLE_EMPTY_PROPAGATION_CONF):
        draft = options.draft(select_valid_rows(parsed_df, schema), target)
    metrics = observation.get
    if options.max_errors is not None and metrics["bad_lines"] > options.max_errors:
        draft.discard()
        raise TooManyBadLines(
            metrics["bad_lines"], options.max_errors, metrics["example"]
        )
    return draft, LoadResult(
        metrics["lines"] - metrics["bad_lines"], metrics["bad_lines"]
    )


def load_each_file(
    lines_df: DataFrame, target: Target, options: LoadOptions
) -> DataFrame:
    """Apply the error limit per file, and load the valid lines from the files within the limit.

    Loaded rows keep ``file_url`` as their first column. Returns ``line_count``, ``bad_lines`` and
    ``accepted`` per file. Takes two passes regardless of the file count: one to validate and one to load.
    """
    schema = _resolve_data_schema("file_url", target, options)
    parsed_df = parse_lines(lines_df, schema, options.text_format)
    file_stats_df = parsed_df.groupBy("file_url").agg(
        F.count("*").alias("line_count"), F.count("reason").alias("bad_lines")
    )
    file_stats_df = file_stats_df.withColumn(
        "accepted", _within_error_limit(col("bad_lines"), options)
    )
    report_df = computed(file_stats_df)
    accepted_df = lines_df.join(report_df.filter("accepted"), "file_url", "left_semi")
    valid_df = select_valid_rows(
        parse_lines(accepted_df, schema, options.text_format), schema, keep=["file_url"]
    )
    options.draft(valid_df, target).publish()
    return report_df


def load_each_manifest(
    manifests_df: DataFrame, input_dir: str, target: Target, options: LoadOptions
) -> dict[str, ManifestError]:
    """Load each manifest independently from the files in ``input_dir``, sharing one scan across manifests.

    Loaded rows keep ``manifest_url`` as their first column. A manifest that is unreadable, is missing a mandatory
    file, has no files or exceeds the error limit is skipped without affecting the others, and its error is returned.
    If all manifests fail, an existing target is left unchanged unless ``allow_empty`` is set. Only files listed in
    a valid manifest are opened.
    """
    spark = target.spark
    schema = _resolve_data_schema("manifest_url", target, options)
    entries = (
        parse_manifest_entries(manifests_df)
        .join(list_delivered_files(spark, input_dir), "file_url", "left")
        .collect()
    )
    failures = {
        e.manifest_url: invalid_manifest_message(e.manifest_url)
        for e in entries
        if not e.readable
    }
    for entry in entries:
        if entry.mandatory and not entry.path:
            failures[entry.manifest_url] = missing_file_message(
                entry.manifest_url, entry.file_url
            )
    manifest_urls = {entry.manifest_url for entry in entries}
    if not options.allow_empty:
        for url in manifest_urls - {
            entry.manifest_url for entry in entries if entry.path
        }:
            failures.setdefault(url, f"manifest {url} lists no file that was delivered")

    def parse_lines_by_manifest() -> DataFrame:
        valid_entries = [
            entry
            for entry in entries
            if entry.path and entry.manifest_url not in failures
        ]
        lines_df = read_delivered_lines(
            spark, sorted({entry.path for entry in valid_entries}), options.text_format
        )
        file_manifest_pairs = [
            (entry.file_id, entry.manifest_url) for entry in valid_entries
        ]
        manifest_lookup_df = report_frame(
            spark, file_manifest_pairs, "file_id string, manifest_url string"
        )
        return parse_lines(lines_df, schema, options.text_format).join(
            manifest_lookup_df, "file_id"
        )

    if options.max_errors is not None:
        error_counts_df = (
            parse_lines_by_manifest()
            .groupBy("manifest_url")
            .agg(F.count("reason").alias("bad_lines"))
        )
        for url, count in error_counts_df.filter(
            ~_within_error_limit(col("bad_lines"), options)
        ).collect():
            failures[url] = (
                f"manifest {url} has {count} bad lines, over the budget of {options.max_errors}"
            )

    if manifest_urls - failures.keys() or options.allow_empty or not target.exists():
        options.draft(
            select_valid_rows(parse_lines_by_manifest(), schema, keep=["manifest_url"]),
            target,
        ).publish()
    for message in failures.values():
        log.warning("%s", message)
    return {url: ManifestError(message) for url, message in failures.items()}


def _resolve_data_schema(
    lineage_col: str, target: Target, options: LoadOptions
) -> StructType:
    return options.schema or StructType(
        [field for field in target.schema() if field.name != lineage_col]
    )


def _within_error_limit(bad_line_count: Column, options: LoadOptions) -> Column:
    return (
        lit(True)
        if options.max_errors is None
        else bad_line_count <= options.max_errors
    )
