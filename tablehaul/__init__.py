"""Stage tables, load files and run SQL scripts on Spark."""

from tablehaul.database import Database
from tablehaul.functions.fields import EXTRACT_FORMAT, TextFormat
from tablehaul.operators.audit import Run
from tablehaul.plans.compaction import compact_table
from tablehaul.plans.loading import LoadOptions, load_files, load_manifest
from tablehaul.plans.scripts import (
    BatchWindow,
    backfill,
    export_sql,
    monthly_windows,
    run_sql,
)
from tablehaul.plans.staging import (
    StageOptions,
    clone_table,
    extract_rows,
    stage_table,
    stage_tables,
    sync_table,
)
from tablehaul.session import start_session
from tablehaul.sinks.delimited import ExtractArea, export_rows, write_manifest
from tablehaul.sinks.warehouse import Warehouse
from tablehaul.sources.tables import FolderSource, SourceTable, SparkSource

__all__ = [
    "EXTRACT_FORMAT",
    "BatchWindow",
    "Database",
    "ExtractArea",
    "FolderSource",
    "LoadOptions",
    "Run",
    "SourceTable",
    "SparkSource",
    "StageOptions",
    "TextFormat",
    "Warehouse",
    "backfill",
    "clone_table",
    "compact_table",
    "export_rows",
    "export_sql",
    "extract_rows",
    "load_files",
    "load_manifest",
    "monthly_windows",
    "run_sql",
    "stage_table",
    "stage_tables",
    "start_session",
    "sync_table",
    "write_manifest",
]
