"""Compare Spark results with expected results computed by DuckDB from the same files."""

import io
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tablehaul.storage import generate_unique_name

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, ignoring order but counting duplicates. Floats are rounded to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(name, name)
        for name in (str(data_type).lower() for data_type in expected.types)
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:2]}, {len(missing)} lacking {missing[:2]}"


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return "NaN" if value != value else round(value, 9)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield ``rows_read`` and ``bytes_shuffled`` metrics for the jobs run in the context, populated on exit."""
    sc = spark.sparkContext
    job_tag = generate_unique_name()
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, skipped stages are evicted from the status store immediately.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage_data.inputRecords(),
            bytes_shuffled=stage_data.shuffleWriteBytes(),
        )
