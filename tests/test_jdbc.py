"""Tests for JDBC sources and targets, using Derby embedded in the Spark JVM."""

import traceback
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tablehaul import (
    Database,
    Run,
    StageOptions,
    run_sql,
)
from tablehaul.jobs.streams import VISIT_SCHEMA
from tablehaul.operators.column_types import SourceColumn
from tests.expected import to_multiset

RUN = Run(datetime(2024, 7, 1), "crm")
UPSERT_OPTIONS = StageOptions(
    incremental=True,
    key_fields=["id", "name"],
    date_fields=["changed"],
    from_date="2024-06-01",
)


def get_partition_sizes(df):
    return to_multiset(df.select(spark_partition_id())).values()


def test_backslash_is_not_an_escape_character_in_jdbc_scripts(database):
    run_sql(
        database,
        sql=r"CREATE TABLE dirs (dir VARCHAR(9)); INSERT INTO dirs VALUES 'C:\'; INSERT INTO dirs VALUES ';'",
    )
    assert to_multiset(database.read("dirs")) == to_multiset([("C:\\",), (";",)])


class RecordingDatabase(Database):
    """Fake database with a single ``codes`` table in its catalog. Records statements instead of executing them."""

    def __init__(self, frame, family, schema):
        self.codes = frame([("a",)], "code string")
        self.transactions = []
        base_ddl = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string"
        size_ddl = (
            "character_maximum_length int, numeric_precision int, numeric_scale int"
        )
        self.catalog = frame(
            [(schema, "codes", "code", 1, "varchar", 3, None, None)],
            f"{base_ddl}, {size_ddl}",
        )
        super().__init__(self.codes.sparkSession, f"jdbc:{family}://db.example/crm")

    def read(self, table, predicates=()):
        return self.catalog if table == self.family.catalog else self.codes

    def result_columns(self, table):
        return [SourceColumn("code", "varchar", 3)]

    def count(self, table, where=""):
        return 1

    def insert(self, df, table, writers):
        self.side_table = table

    def execute(self, *statements):
        self.transactions.append(statements)
