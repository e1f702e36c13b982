"""Run parameterised SQL scripts, once or over a series of date windows."""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from importlib.resources.abc import Traversable
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

from dateutil.rrule import MONTHLY, rrule
from pyspark.sql import DataFrame, SparkSession

from tablehaul.database import Database
from tablehaul.errors import ScriptError
from tablehaul.functions.fields import EXTRACT_FORMAT, TextFormat
from tablehaul.functions.names import quote
from tablehaul.functions.times import DatetimeLike
from tablehaul.plans.parameters import (
    Parameters,
    substitute_placeholders,
    resolve_parameters,
)
from tablehaul.plans.row_changes import validate_statement, run_statement
from tablehaul.plans.sql_text import split_statements
from tablehaul.session import FORCE_SKEW_JOIN_KEY, session_settings
from tablehaul.sinks.delimited import Extract, export_rows
from tablehaul.sinks.warehouse import Warehouse
from tablehaul.storage import Storage, computed

log = logging.getLogger(__name__)

Script = str | Path | Traversable
Result = TypeVar("Result")


def run_sql(
    backend: Warehouse | Database,
    script: Script | None = None,
    *,
    sql: str | None = None,
    params: Parameters | None = None,
    from_date: DatetimeLike | None = None,
    to_date: DatetimeLike | None = None,
    batch_id: int | str | None = None,
    whole_seconds: bool = False,
    variables: Mapping[str, object] | None = None,
    deliver: Callable[[DataFrame], Result] = computed,
) -> Result | None:
    """Substitute the placeholders in the ``script`` file (or in ``sql`` if there is none) and run its statements.

    On a ``Warehouse``, statements run in order as Spark SQL and can use the session's views and functions.
    All are parsed before any runs. The first failure raises ``ScriptError``; earlier statements are not
    rolled back and nothing is retried. Every query is fully evaluated. If the last statement is a query,
    its DataFrame is passed to ``deliver`` and the result is returned (by default, the materialized DataFrame).
    Placeholders are substituted as plain text, so pass untrusted values in ``variables`` to avoid SQL injection,
    and reference them as ``session.name``.

    On a ``Database``, the script runs in that database's own dialect, as a single transaction.

    See ``resolve_parameters`` for the remaining arguments.
    """
    if script is None and sql is None:
        raise ValueError("give a script file or SQL text")
    if variables and not isinstance(backend, Warehouse):
        raise ValueError("variables exist only in Spark")
    resolved_params = resolve_parameters(
        params, from_date, to_date, batch_id, whole_seconds
    )
    rendered_sql = substitute_placeholders(
        sql if script is None else _read_script(backend.spark, script), resolved_params
    )
    if isinstance(backend, Warehouse):
        for name, value in (variables or {}).items():
            backend.spark.sql(
                f"DECLARE OR REPLACE VARIABLE {quote(name)} = :value",
                args={"value": value},
            )
        return _run_in_spark(backend, rendered_sql, deliver)
    statements = (
        statement.text
        for statement in split_statements(
            rendered_sql, backend.family.backslash_escapes
        )
    )
    backend.execute(
        *([rendered_sql] if backend.family.runs_whole_scripts else statements)
    )
    return None


def export_sql(
    warehouse: Warehouse,
    script: Script | None,
    output_dir: str,
    text_format: TextFormat = EXTRACT_FORMAT,
    **kwargs,
) -> Extract:
    """Run a script and export the full result of its last query to ``output_dir``. See ``run_sql`` for ``kwargs``.

    If any row fails, nothing is published and any previous export is left intact.
    """
    extract = run_sql(
        warehouse,
        script,
        deliver=lambda rows: export_rows(rows, output_dir, text_format),
        **kwargs,
    )
    if extract is None:
        raise ValueError(
            "the script has run, but it does not end in a query whose rows could be delivered"
        )
    return extract


@dataclass(frozen=True)
class BatchWindow:
    """The date range and batch ID for one run of a windowed script."""

    from_date: DatetimeLike
    to_date: DatetimeLike
    batch_id: int | str


def monthly_windows(
    from_date: date, to_date: date, first_batch_id: int = 1
) -> list[BatchWindow]:
    """Split a date range at month boundaries into windows with sequential batch IDs."""
    month_starts = (
        dt.date()
        for dt in rrule(MONTHLY, dtstart=from_date, until=to_date, bymonthday=1)
    )
    bounds = sorted({from_date, *month_starts, to_date}) if from_date < to_date else []
    return [
        BatchWindow(start, end, batch_id)
        for batch_id, (start, end) in enumerate(pairwise(bounds), first_batch_id)
    ]


def backfill(
    backend: Warehouse | Database,
    script: Script,
    windows: Iterable[BatchWindow],
    checkpoint_dir: str,
    params: Parameters | None = None,
) -> list[BatchWindow]:
    """Run a script once per window, in order, and return the windows processed by this call.

    Each completed window writes a marker file to ``checkpoint_dir``, so an interrupted backfill resumes from
    the incomplete window. The script must therefore be idempotent: it must overwrite its window, not append to it.
    """
    storage = Storage(backend.spark)
    processed_windows = []
    existing_markers = storage.names(checkpoint_dir)
    for window in windows:
        marker = re.sub(
            r"[^\w.-]",
            "_",
            f"batch_{window.batch_id}_from_{window.from_date}_to_{window.to_date}",
        )
        if marker not in existing_markers:
            run_sql(
                backend,
                script,
                params=params,
                deliver=_force_evaluation,
                **vars(window),
            )
            storage.write_text(f"{checkpoint_dir}/{marker}", "")
            processed_windows.append(window)
    return processed_windows


def _read_script(spark: SparkSession, script: Script) -> str:
    """Read a script from shared storage if its path has a URI scheme, otherwise from the submitting machine."""
    if re.match(r"\w\w+:/", str(script)):
        return Storage(spark).read_text(str(script))
    return (Path(script) if isinstance(script, str) else script).read_text(
        encoding="utf-8-sig"
    )


def _run_in_spark(
    warehouse: Warehouse, sql: str, deliver: Callable[[DataFrame], Result]
) -> Result | None:
    spark = warehouse.spark
    statements = split_statements(sql)
    result = None
    for number, statement in enumerate(statements, 1):
        with _wrap_statement_errors(number, len(statements)):
            validate_statement(spark, statement)
    skew_join_conf = {FORCE_SKEW_JOIN_KEY: spark.conf.get(FORCE_SKEW_JOIN_KEY, "true")}
    with warehouse.in_use(), session_settings(spark, skew_join_conf):
        for number, statement in enumerate(statements, 1):
            log.info("running statement %d of %d", number, len(statements))
            log.debug("%s", statement.text)
            with _wrap_statement_errors(number, len(statements)):
                df, handler = run_statement(warehouse, statement), (
                    deliver if number == len(statements) else _force_evaluation
                )
                result = None if df is None else handler(df)
    return result


def _force_evaluation(rows: DataFrame) -> None:
    """Evaluate a query and discard its result, since the query may be an assertion meant to raise an error."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def _wrap_statement_errors(number: int, count: int) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ScriptError(
            f"statement {number} of {count} failed: {error}", number
        ) from error
