"""Stage tables, export and load delimited files, and run parameterised SQL scripts on Spark."""

import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablehaul.database import Database
from tablehaul.errors import TablehaulError
from tablehaul.functions.fields import TextFormat
from tablehaul.operators.audit import Run
from tablehaul.operators.reconcile import DEFAULT_THRESHOLD
from tablehaul.plans.compaction import MAX_FILE_BYTES, MIN_FILE_BYTES, compact_table
from tablehaul.plans.loading import LoadOptions, load_files, load_manifest
from tablehaul.plans.scripts import backfill, export_sql, monthly_windows, run_sql
from tablehaul.plans.staging import (
    StageOptions,
    clone_table,
    extract_rows,
    stage_tables,
    sync_table,
)
from tablehaul.session import start_session
from tablehaul.sinks.delimited import ExtractArea, write_manifest
from tablehaul.sinks.jdbc import JdbcWarehouse
from tablehaul.sinks.warehouse import Warehouse
from tablehaul.sources.jdbc import JdbcSource
from tablehaul.sources.tables import (
    FolderSource,
    Source,
    SparkSource,
    register_temp_views,
)

# Tables must persist across commands, so use the cluster's Hive metastore, or a local one if there is none.
PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for a failed job and 2 for invalid arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablehaul").setLevel(logging.INFO)
    try:
        spark_conf = dict(setting.split("=", 1) for setting in args.conf)
        args.run(
            spark
            or start_session(
                f"tablehaul {args.command}", PERSISTENT_CATALOG_CONF | spark_conf
            ),
            args,
        )
    except (TablehaulError, PySparkException, OSError, ValueError) as error:
        print(f"tablehaul {args.command}: {error}", file=sys.stderr)
        return 2 if isinstance(error, ValueError) else 1
    return 0


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Copy source tables into the warehouse, in full or as an upsert of their changed rows."""
    options = replace(
        _build_stage_options(args),
        incremental=args.incremental,
        key_fields=args.key_fields,
        threshold=args.threshold,
        overlap=(
            None if args.overlap_hours is None else timedelta(hours=args.overlap_hours)
        ),
        via_files=args.extracts
        and ExtractArea(args.extracts, args.environment, _build_text_format(args)),
    )
    source = _build_source(spark, args)
    run = Run.start(args.run_start, args.source_system)
    table_lists = args.source_tables, args.target_tables
    for result in stage_tables(
        source,
        _build_warehouse(spark, args),
        *table_lists,
        run,
        options,
        at_once=args.at_once,
    ):
        print(
            f"{result.source} -> {result.target}: {result.new_rows} new, {result.check.tgt_cnt} of {result.check.src_cnt} rows"
        )


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Compare a warehouse table with its source and reload the keys that differ, deleted ones included."""
    table = _build_source(spark, args).table(args.source_table)
    run = Run.start(args.run_start, args.source_system)
    target = Warehouse(spark, args.database, args.root).table(args.target_table)
    print(
        f"{target.name}: {sync_table(table, target, run, args.key_fields, args.select_fields)} keys differed"
    )


def _clone(spark: SparkSession, args: Namespace) -> None:
    """Create an empty warehouse table with the schema of a source table."""
    if args.connection and args.partition_by:
        raise ValueError("only tables in Spark's catalog can be partitioned")
    partition_kwargs = (
        {"partition_by": dict(args.partition_by)} if args.partition_by else {}
    )
    target = _build_warehouse(spark, args).table(args.target_table, **partition_kwargs)
    options = StageOptions(args.select_fields, incremental=args.incremental)
    clone_table(
        _build_source(spark, args).table(args.source_table).columns, target, options
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a source table to delimited files with audit columns, and print the output path."""
    table = _build_source(spark, args).table(args.source_table)
    run = Run.start(args.run_start, args.source_system)
    extract_area = ExtractArea(
        args.extracts, args.environment, _build_text_format(args)
    )
    extract = extract_area.export(
        extract_rows(table, run, _build_stage_options(args)), args.target_table
    )
    print(extract.folder)
    if args.manifests:
        print(
            write_manifest(spark, extract.files, args.manifests, args.manifest_name).url
        )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Bulk-load delimited files into a table, replacing its rows or upserting by key."""
    schema = args.columns and StructType.fromDDL(args.columns)
    max_errors = None if args.max_errors < 0 else args.max_errors
    options = LoadOptions(
        _build_text_format(args),
        schema,
        max_errors,
        args.incremental,
        args.key_fields,
        args.allow_empty,
    )
    quarantine = args.quarantine and Warehouse(spark, args.database, args.root).table(
        args.quarantine
    )
    load_fn, load_input = (
        (load_manifest, args.manifest) if args.manifest else (load_files, args.files)
    )
    result = load_fn(
        load_input,
        _build_warehouse(spark, args).table(args.target_table),
        options,
        quarantine,
    )
    print(
        f"{args.target_table}: {result.loaded_rows} rows loaded, {result.skipped_lines} lines skipped"
    )
    for path in result.skipped_files:
        print(f"not read because of its name: {path}")


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script or command in full. Write all rows of its last query to files, or show the first few."""
    register_temp_views(_build_source(spark, args), args.source_tables)
    arg_names = ("sql", "params", "from_date", "to_date", "batch_id", "whole_seconds")
    backend = _build_script_backend(spark, args)
    script_kwargs = {name: getattr(args, name) for name in arg_names}
    if args.output and args.connection:
        raise ValueError("a script that runs inside a database has no rows to write")
    if args.output:
        print(
            export_sql(
                backend,
                args.script,
                args.output,
                _build_text_format(args),
                **script_kwargs,
            ).folder
        )
    elif (result_df := run_sql(backend, args.script, **script_kwargs)) is not None:
        result_df.show(truncate=False)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script month by month, resuming from the incomplete month after an interruption."""
    register_temp_views(_build_source(spark, args), args.source_tables)
    windows = monthly_windows(args.from_date, args.to_date, args.batch_id)
    executed_windows = backfill(
        _build_script_backend(spark, args),
        args.script,
        windows,
        args.progress,
        args.params,
    )
    print(f"ran {len(executed_windows)} of {len(windows)} windows")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a table's small files and split its oversized ones without changing the data."""
    table = Warehouse(spark, args.database, args.root).table(args.target_table)
    print(
        f"{table.name}: {compact_table(table, args.min_mib << 20, args.max_mib << 20)} partitions rewritten"
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List orphaned directories that no table in the database references. Nothing is deleted."""
    for folder in Warehouse(spark, args.database, args.root).unused_folders():
        print(folder)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source_connection:
        return JdbcSource(
            Database.named(spark, args.source_connection),
            args.readers,
            dict(args.split_by),
        )
    if args.source_folder:
        return FolderSource(
            spark, args.source_folder, args.catalog and spark.read.parquet(args.catalog)
        )
    return SparkSource(spark)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse | JdbcWarehouse:
    backend = _build_script_backend(spark, args)
    return (
        backend
        if isinstance(backend, Warehouse)
        else JdbcWarehouse(backend, args.writers, args.grant_to)
    )


def _build_script_backend(spark: SparkSession, args: Namespace) -> Warehouse | Database:
    return (
        Database.named(spark, args.connection)
        if args.connection
        else Warehouse(spark, args.database, args.root)
    )


def _build_stage_options(args: Namespace) -> StageOptions:
    return StageOptions(args.select_fields, args.date_fields, args.from_date)


def _build_text_format(args: Namespace) -> TextFormat:
    delimiter = args.delimiter.replace("\\t", "\t")
    quote = args.quoted or TextFormat.quote
    return TextFormat(
        delimiter,
        args.gzip,
        bool(args.quoted),
        null_marker=args.null_marker,
        quote=quote,
    )


def _parse_field_selector(text: str) -> str | tuple[str, ...]:
    return tuple(text.split("=", 1)) if "=" in text else text


def _partition(text: str) -> tuple[str, str | None]:
    name, _, sql_expr = text.partition("=")
    return name, sql_expr or None


def _split(text: str) -> tuple[str, list[str]]:
    table, columns = text.split("=")
    return table, columns.split(",")


def _add_source_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("source, by default Spark's own catalog")
    exclusive_group = group.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--source-connection",
        metavar="NAME",
        help="a database set up in Spark's configuration",
    )
    exclusive_group.add_argument(
        "--source-folder",
        metavar="PATH",
        help="a folder with one <table>.parquet per table",
    )
    group.add_argument(
        "--catalog",
        metavar="PATH",
        help="Parquet that declares the columns of the folder's tables",
    )
    group.add_argument(
        "--readers", type=int, default=8, help="parallel reads per database table"
    )
    group.add_argument(
        "--split-by",
        nargs="+",
        default=(),
        type=_split,
        metavar="TABLE=NAME,...",
        help="divides reads",
    )


def _add_warehouse_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "-d", "--database", default="default", help="the database in Spark's catalog"
    )
    group.add_argument(
        "--root",
        metavar="PATH",
        help="where its files go, by default the database's location",
    )


def _add_connection_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("relational database, in place of the warehouse")
    group.add_argument(
        "--connection",
        metavar="NAME",
        help="a database set up in Spark's configuration",
    )
    group.add_argument(
        "--writers", type=int, default=8, help="parallel writes per table"
    )
    group.add_argument(
        "--grant-to",
        nargs="+",
        default=(),
        metavar="GRANTEE",
        help="who gets rights on its new tables",
    )


def _add_selection_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--select-fields",
        nargs="+",
        default=(),
        type=_parse_field_selector,
        metavar="NAME[=NEW_NAME]",
    )


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--source-system", help="the code for the audit columns")
    parser.add_argument(
        "--run-start", help="the time for the audit columns, by default now"
    )


def _add_table_pair_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--source-table", required=True)
    parser.add_argument("--target-table", required=True)


def _add_extract_arguments(parser: ArgumentParser) -> None:
    _add_selection_arguments(parser)
    _add_run_arguments(parser)
    parser.add_argument(
        "--date-fields",
        nargs="+",
        default=(),
        metavar="NAME",
        help="tell when a row changed",
    )
    parser.add_argument(
        "-f", "--from-date", help="take the rows that changed after this minute"
    )
    parser.add_argument(
        "--environment",
        default="default",
        help="the subfolder for this environment's extracts",
    )


def _add_format_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("file format")
    group.add_argument(
        "--delimiter", default="\t", help="one character, by default a tab"
    )
    group.add_argument(
        "--gzip", action=BooleanOptionalAction, default=True, help="on by default"
    )
    group.add_argument(
        "-q",
        "--quoted",
        nargs="?",
        const='"',
        metavar="QUOTE",
        help="fields stand in these quotes",
    )
    group.add_argument(
        "--null-marker",
        default=TextFormat.null_marker,
        help="the field that stands for null",
    )


def _add_upsert_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "-i",
        "--incremental",
        action="store_true",
        help="upsert instead of replacing the table",
    )
    parser.add_argument(
        "--key-fields",
        nargs="+",
        default=(),
        metavar="NAME",
        help="identify a row in the target",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablehaul", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arg_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for add_arguments in arg_adders:
            add_arguments(subparser)
        return subparser

    source_target_args = (
        _add_source_arguments,
        _add_warehouse_arguments,
        _add_connection_arguments,
    )
    single_table_args = (_add_table_pair_arguments, _add_selection_arguments)

    stage_cmd = add_command(
        "stage",
        _stage,
        *source_target_args,
        _add_extract_arguments,
        _add_upsert_arguments,
        _add_format_arguments,
    )
    stage_cmd.add_argument("--source-tables", nargs="+", required=True, metavar="TABLE")
    stage_cmd.add_argument("--target-tables", nargs="+", required=True, metavar="TABLE")
    stage_cmd.add_argument(
        "--at-once", type=int, default=1, help="how many tables to write side by side"
    )
    stage_cmd.add_argument(
        "--overlap-hours",
        type=float,
        help="start this long before the target's last load",
    )
    stage_cmd.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="how short a target may be",
    )
    stage_cmd.add_argument(
        "--extracts",
        metavar="PATH",
        help="pass the rows through delimited files under this folder",
    )

    sync_cmd = add_command(
        "sync",
        _sync,
        _add_source_arguments,
        _add_warehouse_arguments,
        *single_table_args,
        _add_run_arguments,
    )
    sync_cmd.add_argument(
        "--key-fields",
        nargs="+",
        required=True,
        metavar="NAME",
        help="identify a row in the target",
    )

    clone_cmd = add_command("clone", _clone, *source_target_args, *single_table_args)
    clone_cmd.add_argument(
        "-i", "--incremental", action="store_true", help="keep the target if it exists"
    )
    clone_cmd.add_argument(
        "--partition-by",
        nargs="+",
        type=_partition,
        metavar="NAME[=SQL]",
        help="later loads keep it",
    )

    export_cmd = add_command(
        "export",
        _export,
        _add_source_arguments,
        _add_table_pair_arguments,
        _add_extract_arguments,
        _add_format_arguments,
    )
    export_cmd.add_argument(
        "--extracts", required=True, metavar="PATH", help="the folder for all extracts"
    )
    export_cmd.add_argument(
        "--manifests", metavar="PATH", help="also write a manifest into this folder"
    )
    export_cmd.add_argument("--manifest-name", help="by default its time of writing")

    load_cmd = add_command(
        "load",
        _load,
        _add_warehouse_arguments,
        _add_connection_arguments,
        _add_upsert_arguments,
        _add_format_arguments,
    )
    input_group = load_cmd.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--files", nargs="+", metavar="PATH", help="files, folders or globs"
    )
    input_group.add_argument(
        "--manifest", metavar="PATH", help="load exactly the files that it lists"
    )
    load_cmd.add_argument("--target-table", required=True)
    load_cmd.add_argument(
        "--columns",
        help="the fields of a line as 'name type, ...', by default the table's",
    )
    load_cmd.add_argument(
        "--max-errors",
        type=int,
        default=0,
        help="bad lines to tolerate; -1 for any number",
    )
    load_cmd.add_argument(
        "--quarantine", metavar="TABLE", help="add the skipped lines to this table"
    )
    load_cmd.add_argument(
        "--allow-empty",
        action="store_true",
        help="let a load of no files empty the table",
    )

    sql_cmd = add_command("sql", _sql, *source_target_args, _add_format_arguments)
    sql_cmd.add_argument("-s", "--script", metavar="PATH")
    sql_cmd.add_argument("-c", "--sql", help="the text to run if there is no script")
    sql_cmd.add_argument(
        "-o", "--output", metavar="PATH", help="a folder for all rows of the last query"
    )
    sql_cmd.add_argument("-f", "--from-date")
    sql_cmd.add_argument("-t", "--to-date")
    sql_cmd.add_argument("-b", "--batch-id")
    sql_cmd.add_argument(
        "--whole-seconds", action="store_true", help="cut a fractional ISO from-date"
    )

    backfill_cmd = add_command("backfill", _backfill, *source_target_args)
    backfill_cmd.add_argument("-s", "--script", required=True, metavar="PATH")
    backfill_cmd.add_argument(
        "-f", "--from-date", required=True, type=date.fromisoformat
    )
    backfill_cmd.add_argument(
        "-t",
        "--to-date",
        required=True,
        type=date.fromisoformat,
        help="the first day left out",
    )
    backfill_cmd.add_argument(
        "-b", "--batch-id", type=int, default=1, help="the id of the first month"
    )
    backfill_cmd.add_argument(
        "--progress",
        required=True,
        metavar="PATH",
        help="a folder to note the finished months in",
    )

    for script_cmd in (sql_cmd, backfill_cmd):
        script_cmd.add_argument(
            "-p",
            "--params",
            help="values for placeholders, as 'name-value, name-value'",
        )
        script_cmd.add_argument(
            "--source-tables",
            nargs="+",
            default=(),
            metavar="TABLE",
            help="to be seen as views",
        )

    compact_cmd = add_command("compact", _compact, _add_warehouse_arguments)
    compact_cmd.add_argument("--target-table", required=True)
    compact_cmd.add_argument(
        "--min-mib",
        type=int,
        default=MIN_FILE_BYTES >> 20,
        help="the least average file size",
    )
    compact_cmd.add_argument(
        "--max-mib",
        type=int,
        default=MAX_FILE_BYTES >> 20,
        help="the greatest average file size",
    )

    add_command("unused", _unused, _add_warehouse_arguments)
    return parser
