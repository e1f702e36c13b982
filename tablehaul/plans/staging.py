"""Stage source tables into a warehouse as a full refresh or an incremental upsert.

Each table is loaded by one Spark plan: scan, change filter, column mapping, audit columns, write. Row
counts are validated against the source before publishing, so a failed run leaves the target unchanged.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from tablehaul.errors import CountCheckFailed, RunAborted
from tablehaul.functions.names import resolve_names
from tablehaul.functions.times import DatetimeLike
from tablehaul.operators.audit import (
    AUDIT_SCHEMA,
    Run,
    get_last_load_time,
    with_audit_columns,
)
from tablehaul.operators.changes import to_watermark
from tablehaul.operators.column_types import (
    RESERVED_NAMES,
    SourceColumn,
    text_field,
    get_field_width,
)
from tablehaul.operators.conform import (
    ColumnMapping,
    ColumnSelector,
    conform,
    map_columns,
    validate_column_names,
    select_columns,
)
from tablehaul.operators.reconcile import (
    DEFAULT_THRESHOLD,
    CountCheck,
    find_mismatched_keys,
)
from tablehaul.operators.upsert import key_struct, resolve_key_columns
from tablehaul.plans.loading import LoadOptions, write_load_draft
from tablehaul.sinks.delimited import ExtractArea
from tablehaul.sinks.jdbc import JdbcWarehouse
from tablehaul.sinks.target import Draft, Target
from tablehaul.sinks.warehouse import Table, Warehouse
from tablehaul.sources.delimited import read_lines
from tablehaul.sources.tables import Source, SourceTable
from tablehaul.storage import generate_unique_name, written

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOptions:
    """Options for reading a source table and loading it into its target.

    Attributes:
        select_fields: Column names or (name, alias) pairs. Defaults to all columns.
        date_fields: Source columns that record when a row changed. They need not be selected.
        from_date: Watermark. Only rows with a later value in a date field are read, even in a full refresh.
        overlap: Lookback window from the start of the target's last load, used instead of ``from_date``.
        incremental: Upsert into the target on ``key_fields`` instead of overwriting it.
        key_fields: Target columns that identify a row.
        threshold: Maximum row count shortfall of the target, as a fraction of the total source count.
        via_files: Load through a delimited extract, which is retained for other loaders.
        before_publish: Hook called with the draft after the count check passes. Raising aborts the run.
        reserved_names: Lowercase names that require a prefix when used as target column names.
    """

    select_fields: Sequence[ColumnSelector] = ()
    date_fields: Sequence[str] = ()
    from_date: DatetimeLike | None = None
    overlap: timedelta | None = None
    incremental: bool = False
    key_fields: Sequence[str] = ()
    threshold: float = DEFAULT_THRESHOLD
    via_files: ExtractArea | None = None
    before_publish: Callable[[Draft], None] | None = None
    reserved_names: Collection[str] = RESERVED_NAMES

    def __post_init__(self):
        if self.overlap is not None and (self.from_date or not self.incremental):
            raise ValueError(
                "an overlap is for incremental runs and takes the place of from_date"
            )

    def mappings(self, columns: Sequence[SourceColumn]) -> list[ColumnMapping]:
        return map_columns(columns, self.select_fields, self.reserved_names)


@dataclass(frozen=True)
class StageResult:
    """The result of staging one table. ``check`` compares the total source and target row counts."""

    source: str
    target: str
    from_date: datetime | None
    new_rows: int
    check: CountCheck


def stage_table(
    table: SourceTable, target: Target, run: Run, options: StageOptions = StageOptions()
) -> StageResult:
    """Stage one table. Raises ``CountCheckFailed`` without publishing if the target would have too few rows."""
    job = _TableJob(table, target, options)
    return job.publish(*job.write(run))


def stage_tables(
    source: Source,
    warehouse: Warehouse | JdbcWarehouse,
    source_tables: Sequence[str],
    target_tables: Sequence[str],
    run: Run,
    options: StageOptions = StageOptions(),
    overrides: Mapping[str, Mapping[str, object]] | None = None,
    at_once: int = 1,
) -> list[StageResult]:
    """Stage source/target table pairs in order, in one run. ``overrides`` sets options per source table.

    All pairs are validated before staging starts. The first failure raises ``RunAborted``, and tables
    that were already published stay loaded. The same command can be rerun without cleanup.

    Up to ``at_once`` tables are written concurrently, which improves cluster utilization when tables are
    small or the source is slow. They are still published in order.
    """
    if len(source_tables) != len(target_tables):
        raise ValueError(
            f"{len(source_tables)} source tables cannot pair with {len(target_tables)} targets"
        )
    overrides = overrides or {}
    if unknown_tables := set(overrides) - set(source_tables):
        raise ValueError(
            f"there are overrides for {sorted(unknown_tables)}, which are not among the source tables"
        )
    jobs = [
        _TableJob(
            source.table(name),
            warehouse.table(target),
            replace(options, **overrides.get(name, {})),
        )
        for name, target in zip(source_tables, target_tables)
    ]
    results = []
    futures = []
    sc = warehouse.spark.sparkContext
    job_tag = generate_unique_name()

    def write_draft(job: _TableJob) -> tuple[Draft, StageResult]:
        sc.addJobTag(job_tag)
        return job.write(run)

    with ThreadPoolExecutor(at_once) as pool:
        for index, job in enumerate(jobs):
            if at_once > 1:
                next_jobs = jobs[len(futures) : index + at_once]
                futures += [
                    pool.submit(
                        inheritable_thread_target(warehouse.spark)(write_draft), j
                    )
                    for j in next_jobs
                ]
            try:
                results.append(
                    job.publish(
                        *(futures[index].result() if futures else job.write(run))
                    )
                )
            except Exception as error:
                _abort_writes(futures[index + 1 :], sc, job_tag)
                raise RunAborted(
                    f"run {run.run_id} stopped at {job.table.name}: {error}", results
                ) from error
    return results


def clone_table(
    columns: Sequence[SourceColumn],
    target: Target,
    options: StageOptions = StageOptions(),
) -> None:
    """Create an empty target from a source table's columns. In incremental mode an existing target is kept."""
    schema = _build_target_schema(options.mappings(columns))
    if not (options.incremental and target.exists()):
        target.create(schema)


def extract_rows(
    table: SourceTable, run: Run, options: StageOptions = StageOptions()
) -> DataFrame:
    """Return the changed rows for export: the selected columns with raw source values, plus audit columns."""
    df = table.read(options.date_fields, options.from_date)
    return with_audit_columns(select_columns(df, options.mappings(table.columns)), run)


def sync_table(
    table: SourceTable,
    target: Table,
    run: Run,
    key_fields: Sequence[str],
    select_fields: Sequence[ColumnSelector] = (),
) -> int:
    """Reload only the keys whose rows differ between the source and an existing ``target``. Return the key count.

    Use this for sources with unreliable change timestamps. The resulting data matches a full refresh, so
    backdated changes and deletes are captured and rows with null keys do not accumulate. Unchanged rows
    keep their audit values, which downstream jobs use for change detection.
    """
    df = conform(
        table.read(),
        _align_mappings_to_target(map_columns(table.columns, select_fields), target),
    )
    keys = resolve_key_columns(key_fields, df.columns)
    with written(df, "source") as source_df, written(
        find_mismatched_keys(source_df, target.read(), keys), "keys"
    ) as stale_keys_df:

        def join_stale_keys(left_df: DataFrame, how: str = "left_semi") -> DataFrame:
            return left_df.join(
                stale_keys_df, key_struct(keys) == stale_keys_df["_key"], how
            )

        if key_count := stale_keys_df.count():
            reloaded_df = with_audit_columns(join_stale_keys(source_df), run)
            target.rewrite(
                join_stale_keys,
                lambda target_df: join_stale_keys(target_df, "left_anti"),
                reloaded_df,
            )
    log.info("synced %s into %s: %d keys differed", table.name, target.name, key_count)
    return key_count


class _TableJob:
    """A staging job for one source/target pair. The constructor validates options against both without reading rows."""

    def __init__(self, table: SourceTable, target: Target, options: StageOptions):
        self.table = table
        self.target = target
        self.options = options
        self.mappings = options.mappings(table.columns)
        resolve_names(
            options.date_fields,
            [column.name for column in table.columns],
            "date fields",
        )
        if options.incremental:
            resolve_key_columns(
                options.key_fields, _build_target_schema(self.mappings).names
            )
            if target.exists():
                self.mappings = _align_mappings_to_target(self.mappings, target)

    def write(self, run: Run) -> tuple[Draft, StageResult]:
        from_date = self._from_date()
        source_count = self.table.count()
        draft = self._draft(self.table.read(self.options.date_fields, from_date), run)
        counts = draft.counts()
        check = CountCheck(source_count, counts.total, self.options.threshold)
        return draft, StageResult(
            self.table.name, self.target.name, from_date, counts.added, check
        )

    def publish(self, draft: Draft, result: StageResult) -> StageResult:
        check = result.check
        if not check.passed:
            draft.discard()
            raise CountCheckFailed(
                f"{self.target.name} would be {check.diff} rows short of {self.table.name}, a fraction of "
                f"{check.pct_diff:.6g} against a threshold of {check.threshold}; nothing was published",
                result,
            )
        if self.options.before_publish:
            self.options.before_publish(draft)
        draft.publish()
        log.info(
            "staged %s into %s: %d new rows, %s",
            result.source,
            result.target,
            result.new_rows,
            check,
        )
        return result

    def _from_date(self) -> datetime | None:
        from_date = self.options.from_date
        if self.options.overlap is not None and self.target.exists():
            last_load_time = get_last_load_time(self.target.read())
            from_date = last_load_time and last_load_time - self.options.overlap
        return to_watermark(from_date) if from_date else None

    def _draft(self, df: DataFrame, run: Run) -> Draft:
        load_options = LoadOptions(
            incremental=self.options.incremental, key_fields=self.options.key_fields
        )
        extract_area = self.options.via_files
        if extract_area is None:
            return load_options.draft(
                with_audit_columns(conform(df, self.mappings), run), self.target
            )
        # When loading via files, the export sanitizes strings and the load truncates them.
        typed_df = conform(df, self.mappings, scrub=False, cut=False)
        extract = extract_area.export(
            with_audit_columns(typed_df, run), self.target.name
        )
        lines_df = read_lines(
            self.target.spark, extract.folder, extract_area.text_format
        )
        load_options = replace(
            load_options,
            text_format=replace(extract_area.text_format, trusted=True),
            schema=_build_target_schema(self.mappings),
        )
        return write_load_draft(lines_df, self.target, load_options)[0]


def _abort_writes(futures: Sequence[Future], sc: SparkContext, job_tag: str) -> None:
    """Cancel the Spark jobs of in-progress writes and discard the drafts of completed writes."""
    while wait(futures, timeout=1).not_done:
        sc.cancelJobsWithTag(job_tag)
    for future in futures:
        if future.exception() is None:
            future.result()[0].discard()


def _build_target_schema(mappings: Sequence[ColumnMapping]) -> StructType:
    data_fields = [
        m.target for m in mappings if m.target.name.lower() not in AUDIT_SCHEMA.names
    ]
    return StructType([*data_fields, *AUDIT_SCHEMA])


def _align_mappings_to_target(
    mappings: Sequence[ColumnMapping], target: Target
) -> list[ColumnMapping]:
    """Validate column names against the target and adopt its string widths, since its schema is never altered."""
    target_schema = target.schema()
    validate_column_names(
        _build_target_schema(mappings).names, target_schema, target.name
    )
    widths = {field.name.lower(): get_field_width(field) for field in target_schema}

    def apply_target_width(mapping: ColumnMapping) -> ColumnMapping:
        width = widths[mapping.target.name.lower()]
        if width is None or not isinstance(mapping.target.dataType, StringType):
            return mapping
        return replace(mapping, target=text_field(mapping.target.name, width))

    return [apply_target_width(mapping) for mapping in mappings]
