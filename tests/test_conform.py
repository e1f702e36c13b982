"""Tests for column selection, type mapping, change filtering and audit columns."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablehaul import FolderSource, Run
from tablehaul.errors import SchemaMismatch, SourceNotFound
from tablehaul.operators.audit import with_audit_columns
from tablehaul.operators.changes import filter_changed_since, filter_unchanged_since
from tablehaul.operators.column_types import (
    SourceColumn,
    plan_columns,
    to_target_field,
    get_field_width,
)
from tablehaul.operators.conform import (
    align_to_schema,
    conform,
    conform_by_schema,
    map_columns,
)
from tablehaul.sources.catalog import describe_table, split_table_name
from tests.expected import to_multiset, get_query_plan

PEOPLE_COLUMNS = [
    SourceColumn("Id", "int"),
    SourceColumn("Name", "varchar", 5),
    SourceColumn("c", "varchar", 5),
]


@pytest.mark.parametrize(
    ("declared", "spark_type", "width"),
    [
        (("datetime2",), "timestamp_ntz", None),
        (("date",), "timestamp_ntz", None),
        (("timestamp without time zone",), "timestamp_ntz", None),
        (("timestamp",), "string", 16),
        (("uuid",), "string", 50),
        (("uniqueidentifier",), "string", 36),
        (("varchar", 10), "string", 10),
        (("nvarchar", -1), "string", 2000),
        (("character varying", 70000), "string", 65535),
        (("text", None), "string", 2000),
        (("bit",), "smallint", None),
        (("tinyint",), "smallint", None),
        (("int4",), "int", None),
        (("int8",), "bigint", None),
        (("decimal", None, 12, 2), "decimal(12,2)", None),
        (("numeric", None, 9), "decimal(9,0)", None),
        (("numeric",), "decimal(38,18)", None),
        (("real",), "float", None),
        (("float",), "double", None),
        (("bool",), "boolean", None),
        (("money", None, 19, 4), "string", 2000),
        (("ntext", 1073741823), "string", 2000),
    ],
)
def test_source_types_map_to_warehouse_types(declared, spark_type, width):
    field = to_target_field(SourceColumn("value", *declared))
    assert (field.dataType.simpleString(), get_field_width(field)) == (
        spark_type,
        width,
    )


def test_plan_columns_matches_per_column_mapping(spark, sample_tables):
    catalog_df = FolderSource(spark, sample_tables).read("source_columns")
    for row in (
        plan_columns(catalog_df).join(catalog_df, catalog_df.columns[:4]).collect()
    ):
        type_params = (
            row.character_maximum_length,
            row.numeric_precision,
            row.numeric_scale,
        )
        field = to_target_field(
            SourceColumn(row.column_name, row.data_type, *type_params)
        )
        assert (
            field.name,
            field.dataType.simpleString(),
            get_field_width(field),
        ) == row[4:7]


@pytest.mark.parametrize(
    ("name", "parts"),
    [
        ("people", ("public", "people")),
        ("dbo.people", ("dbo", "people")),
        ("dbo.[Order Lines]", ("dbo", "Order Lines")),
        ("[dbo].[v1.people]", ("dbo", "v1.people")),
        ("[people]", ("public", "people")),
    ],
)
def test_table_names_split_into_schema_and_table(name, parts):
    assert split_table_name(name) == parts


def test_describe_table_uses_ordinal_order_and_requires_matching_schema(
    spark, sample_tables
):
    source = FolderSource(spark, sample_tables)
    catalog_df = source.read("source_columns")
    columns = describe_table(catalog_df, "DBO.[Preference_Types]")
    assert [column.name for column in columns] == source.read(
        "preference_types"
    ).columns
    with pytest.raises(SourceNotFound):
        describe_table(catalog_df, "dbo.facilities")


@pytest.mark.parametrize("lacking", ["numeric_precision", "numeric_scale"])
def test_decimal_missing_precision_or_scale_keeps_stored_type(
    spark, sample_tables, lacking
):
    catalog_df = (
        FolderSource(spark, sample_tables)
        .read("source_columns")
        .withColumn(lacking, lit(None))
    )
    accounts = FolderSource(spark, sample_tables, catalog_df).table("dbo.user_accounts")
    assert (
        map_columns(accounts.columns, ["balance"])[0].target.simpleString()
        == "balance:decimal(12,2)"
    )


@pytest.mark.parametrize(
    ("selectors", "names"),
    [
        ([], ["Id", "Name", "c"]),
        (["name", "ID", "city"], ["ID", "name"]),
        ([("NAME", "Partition"), ("name", "second")], ["v_Partition"]),
    ],
)
def test_selection_keeps_source_order_and_matches_whole_names(selectors, names):
    assert [
        mapping.target.name for mapping in map_columns(PEOPLE_COLUMNS, selectors)
    ] == names


def test_custom_reserved_words_are_prefixed():
    assert [
        mapping.target.name
        for mapping in map_columns(PEOPLE_COLUMNS, reserved={"name"})
    ] == ["Id", "v_Name", "c"]


@pytest.mark.parametrize("selectors", [["nothing"], [("id", "same"), ("name", "SAME")]])
def test_rejects_empty_or_ambiguous_selection(selectors):
    with pytest.raises(ValueError):
        map_columns(PEOPLE_COLUMNS, selectors)


def test_conform_converts_values_using_catalog_types(frame):
    df = frame(
        [
            (date(1900, 1, 1), True, Decimal("1.5000"), b"\x00\xff", 200, "a\tb\nc"),
            (None,) * 6,
        ],
        "day date, flag boolean, fee decimal(19,4), counter binary, tier int, `free text` string",
    )
    declared_types = zip(
        df.columns, ["date", "bit", "money", "timestamp", "tinyint", "nchar"]
    )
    conformed_df = conform(
        df,
        map_columns(
            [SourceColumn(name, data_type, 4) for name, data_type in declared_types]
        ),
    )
    assert to_multiset(conformed_df) == to_multiset(
        [(datetime(1900, 1, 1), 1, "1.5000", "00FF", 200, "a b "), (None,) * 6]
    )


def test_conform_by_schema_uses_dataframe_types_without_truncating_text(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2024-01-01 03:00:00+02:00' at, array(1, 2) ids, repeat('x', 70000) s, 0.1D n"
    )
    assert tuple(conform_by_schema(df).first()) == (
        datetime(2024, 1, 1, 1),
        "[1,2]",
        "x" * 70000,
        0.1,
    )


def test_columns_must_match_catalog_or_target_schema(frame):
    df = frame([("a", 1)], "name string, id int")
    aligned_df = align_to_schema(
        df, StructType.fromDDL("ID bigint, name string"), "people"
    )
    assert aligned_df.first().asDict() == {"ID": 1, "name": "a"}
    with pytest.raises(SchemaMismatch):
        conform(df, map_columns(PEOPLE_COLUMNS))
    for mismatched_ddl in [
        "id int",
        "id int, name string, city string",
        "id int, name int",
    ]:
        with pytest.raises(SchemaMismatch):
            align_to_schema(df, StructType.fromDDL(mismatched_ddl), "people")


def test_row_is_changed_if_any_date_is_after_cutoff_truncated_to_minute(frame):
    def make_timestamp(minute, second=0):
        return datetime(2024, 1, 1, 12, minute, second)

    df = frame(
        [
            (1, make_timestamp(1), None),
            (2, make_timestamp(1, 10), None),
            (3, None, make_timestamp(2)),
            (4, None, None),
        ],
        "id int, created timestamp_ntz, modified timestamp_ntz",
    )
    filter_args = ["Created", "modified"], "2024-01-01T12:01:45+05:00"
    assert to_multiset(
        filter_changed_since(df, *filter_args).select("id")
    ) == to_multiset([(2,), (3,)])
    assert to_multiset(
        filter_unchanged_since(df, *filter_args).select("id")
    ) == to_multiset([(1,), (4,)])
    assert filter_changed_since(df, [], filter_args[1]) is df
    assert filter_changed_since(df, filter_args[0], None) is df


def test_change_filter_compares_zoned_and_date_columns_as_stored(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2024-01-01 12:30:00Z' AS zoned, DATE '2024-01-01' AS day"
    )
    assert filter_changed_since(df, ["zoned"], "2024-01-01 12:29").count() == 1
    assert filter_changed_since(df, ["zoned", "day"], "2024-01-01 12:30").count() == 0
    assert filter_changed_since(df, ["day"], date(2023, 12, 31)).count() == 1


def test_change_filter_and_projection_are_pushed_down(spark, sample_tables):
    visits = FolderSource(spark, sample_tables).table("facility_visits")
    changed_df = filter_changed_since(
        visits.read(), ["created_on", "modified_on"], "2024-06-01"
    )
    plan = get_query_plan(conform(changed_df, map_columns(visits.columns, ["remark"])))
    assert "PushedFilters: [Or(GreaterThan(created_on" in plan
    assert (
        "ReadSchema: struct<remark:string,created_on:timestamp_ntz,modified_on:timestamp_ntz>"
        in plan
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_audit_columns_use_utc_seconds_and_overwrite_existing_values(frame):
    run = Run.start("2024-07-01T04:00:00.9+02:00")
    audited_df = with_audit_columns(frame([(7, 1)], "etl_run_id bigint, id int"), run)
    start = datetime(2024, 7, 1, 2)
    assert tuple(audited_df.first()) == (1, "", start, start, 1719799200)
    assert run.run_id == 1719799200
