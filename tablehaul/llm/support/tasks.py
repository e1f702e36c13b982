"""Run array code inside Spark tasks, on Arrow batches of bounded size."""

import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablehaul.storage import Storage, new_scratch_path, generate_unique_name

# About a million words of text.
BATCH_BYTES = 8 << 20

# Every batch makes and frees arrays of some megabytes. By default each goes back to the system at once, and mapping
# fresh pages for the next then costs as much as the work itself. These make a worker reuse its memory instead.
_WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_MAX_": "0",
    "MALLOC_TRIM_THRESHOLD_": str(512 << 20),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()

# In a worker: the step that its last task belonged to, and what that step has asked it to remember.
_worker_cache = {"name": None}

Remembered = TypeVar("Remembered")


def ship_package(spark: SparkSession) -> None:
    """Send this package and its worker settings to the executors once, so that they need not have it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for name, source in _iter_source_files(files("tablehaul"), "tablehaul"):
                archive.writestr(name, source)
        path = new_scratch_path(spark, "tablehaul.zip")
        storage = Storage(spark)
        storage.write_bytes(path, content.getvalue())
        spark.sparkContext.addPyFile(storage.qualify(path))
        for name, value in _WORKER_ENVIRONMENT.items():
            spark.sparkContext.environment.setdefault(name, value)
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, name: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry.read_bytes()


def get_worker_cached(make: Callable[[], Remembered]) -> Remembered:
    """The one object that a step's tasks share within a worker. It is freed when the worker turns to another step."""
    if "value" not in _worker_cache:
        pa.default_memory_pool().release_unused()
        _worker_cache["value"] = make()
    return _worker_cache["value"]


def _enter_step(name: str) -> None:
    if _worker_cache["name"] != name:
        _worker_cache["name"] = name
        if _worker_cache.pop("value", None) is not None:
            # An encoder and its cache refer to each other.
            gc.collect()
            pa.default_memory_pool().release_unused()


def iter_bounded_batches(
    rows: pa.RecordBatch | pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator:
    """``rows`` in consecutive slices of at most ``max_bytes``. A single larger row stays whole."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        half = len(rows) // 2
        yield from iter_bounded_batches(rows.slice(0, half), max_bytes)
        yield from iter_bounded_batches(rows.slice(half), max_bytes)
    elif len(rows):
        yield rows


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function``, which returns the columns of ``schema``, to bounded batches of ``rows``.

    Put a shuffle or a stored table between two such steps. Otherwise each task takes a Python worker for both, and
    Spark keeps all those workers, each with the memory of its largest batch, for the later jobs of the session.
    """
    table = _make_table_builder(rows.sparkSession, schema)
    step = generate_unique_name()

    def run(batches):
        _enter_step(step)
        for batch in batches:
            for part in iter_bounded_batches(batch, max_bytes):
                yield from table(function(part)).to_batches()

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``function`` to the rows of each key. The caller sees to it that groups are bounded."""
    table = _make_table_builder(rows.sparkSession, schema)
    step = generate_unique_name()

    def run(group):
        _enter_step(step)
        return table(function(group))

    run.__name__ = function.__name__
    return rows.groupBy(key).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to the rows of each key on both sides, either of which may have none."""
    table = _make_table_builder(left.sparkSession, schema)
    step = generate_unique_name()

    def run(first, second):
        _enter_step(step)
        return table(function(first, second))

    run.__name__ = function.__name__
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(run, schema)
    )


def _make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Sequence], pa.Table]:
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)
