from datetime import date, datetime

import duckdb
import pytest

from tablehaul import FolderSource, backfill, export_sql, monthly_windows, run_sql
from tablehaul.errors import ScriptError
from tablehaul.sources.tables import register_temp_views
from tests.expected import to_multiset

VALUES_ALIAS = "v(id, name, qty, shelf)"
STOCK = f"(VALUES (1, 'a', 5, 1), (2, 'b', 0, 1), (2, 'b', 0, 2), (3, NULL, NULL, 2), (NULL, 'n', 7, 3)) {VALUES_ALIAS}"
MOVES = f"(VALUES (1, 'A', 10, 3), (2, 'B', -1, 1), (9, 'z', 1, 4), (NULL, 'N', 2, 1)) {VALUES_ALIAS}"


@pytest.fixture
def stock(spark, warehouse, request):
    table = warehouse.table("stock", getattr(request, "param", None))
    table.replace(spark.sql(f"SELECT * FROM {STOCK}"))
    spark.sql(f"CREATE VIEW {warehouse.database}.moves AS SELECT * FROM {MOVES}")
    return table


def test_script_runs_in_order_returns_last_query_and_can_be_rerun(
    spark, warehouse, tmp_path
):
    script = tmp_path / "pets.sql"
    script.write_text("""
        DROP TABLE IF EXISTS pets;
        CREATE TABLE pets (kind STRING, since TIMESTAMP_NTZ, batch INT) USING parquet;
        INSERT INTO pets VALUES ('$[?first]', TIMESTAMP_NTZ '$[?from_date]', $[?batch_no]);
        INSERT INTO pets SELECT '$[?second]', since, batch FROM pets;
        SELECT * FROM pets; -- and that's all
        """)
    from_date = datetime(2020, 5, 6, 7)
    params = "first-owl, second-fox"
    for path in (script, script.as_uri()):
        result = run_sql(
            warehouse,
            path,
            sql="SELECT 1",
            params=params,
            from_date=from_date,
            batch_id=8,
        )
        assert to_multiset(result) == to_multiset(
            [("owl", from_date, 8), ("fox", from_date, 8)]
        )
    assert spark.catalog.currentDatabase() == "default"


def test_empty_script_is_a_noop(warehouse):
    assert run_sql(warehouse, sql="-- nothing yet", params="none-none") is None


def test_unresolved_placeholder_fails_before_execution(warehouse):
    with pytest.raises(ValueError, match="missing"):
        run_sql(
            warehouse,
            sql="CREATE TABLE early (id INT) USING parquet; SELECT $[?missing]",
        )
    assert not warehouse.table("early").exists()


@pytest.mark.parametrize(
    ("failing", "cause"),
    [
        ("SELECT * FROM nowhere", "nowhere"),
        (
            "SELECT assert_true(count(*) = 0, 'stock is left') FROM stock",
            "stock is left",
        ),
        ("UPDATE stock SET qty = 10 DIV qty", "DIVIDE_BY_ZERO"),
        ("DELETE FROM stock WHERE", "lacks its condition"),
        ("UPDATE stock SET colour = 1", "colour"),
        (
            "MERGE INTO stock s USING stock t ON s.id = t.id WHEN MATCHED THEN UPDATE SET qty = 1",
            "several source rows",
        ),
    ],
)
def test_failed_statement_aborts_script_and_leaves_table_unchanged(
    warehouse, stock, failing, cause
):
    rows_before = to_multiset(stock.read())
    with pytest.raises(ScriptError, match=cause) as exc_info:
        run_sql(warehouse, sql=f"SELECT 1; {failing}; DELETE FROM stock")
    assert exc_info.value.statement_no == 2
    assert to_multiset(stock.read()) == rows_before


@pytest.mark.parametrize(
    "stock", [None, ["shelf"]], ids=["whole", "partitioned"], indirect=True
)
@pytest.mark.parametrize(
    "statement",
    [
        "delete from stock where qty < 6 and name <> ' where '",
        "DELETE FROM stock AS s WHERE s.id NOT IN (SELECT id FROM moves WHERE id > 1)",
        "DELETE FROM stock USING moves m WHERE stock.id = m.id",
        "TRUNCATE TABLE stock",
        """MERGE INTO stock s USING (SELECT 2 AS id UNION ALL SELECT 2) m ON s.id = m.id
           WHEN NOT MATCHED BY SOURCE AND qty > 0 THEN DELETE WHEN NOT MATCHED BY SOURCE THEN UPDATE SET qty = 1""",
        "UPDATE stock SET id = qty, qty = id, name = concat(name, ', set') WHERE qty > 0",
        """UPDATE stock s SET shelf = (SELECT max(m.shelf) FROM moves m WHERE m.id = s.id)
           WHERE id IN (SELECT id FROM moves)""",
        "UPDATE stock SET qty = if(name IS DISTINCT FROM 'b', 1, 0), name = id IS DISTINCT  FROM shelf",
        "UPDATE stock SET qty = stock.qty + m.qty FROM moves m WHERE m.id = stock.id",
        """MERGE INTO stock USING moves ON stock.id = moves.id
           WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *""",
        """MERGE INTO stock AS s USING (SELECT * FROM moves) m ON s.id = m.id
           WHEN MATCHED AND m.qty < 0 THEN DELETE
           WHEN MATCHED THEN UPDATE SET qty = CASE WHEN m.qty > 5 THEN s.qty + m.qty ELSE 0 END
           WHEN NOT MATCHED AND m.id IS NOT NULL THEN INSERT (id, shelf) VALUES (m.id, least(m.shelf, 2))
           WHEN NOT MATCHED BY SOURCE AND s.id = 3 THEN UPDATE SET name = 'unsold'""",
        "CREATE OR REPLACE TABLE stock AS SELECT shelf, count(*) AS items FROM stock GROUP BY shelf",
    ],
)
def test_dml_on_parquet_matches_duckdb(warehouse, stock, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE stock AS FROM {STOCK}; CREATE TABLE moves AS FROM {MOVES}; {statement}"
    )
    run_sql(warehouse, sql=statement)
    assert to_multiset(stock.read()) == to_multiset(
        connection.sql("FROM stock").fetchall()
    )


def test_update_matching_no_rows_does_not_rewrite_files(warehouse, stock):
    files_before = stock.read().inputFiles()
    run_sql(
        warehouse,
        sql=f"UPDATE `{warehouse.database}`.`stock` SET qty = 0 WHERE id = 99",
    )
    assert stock.read().inputFiles() == files_before


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO `ids`(id) VALUES (7)",
        "WITH new AS (SELECT 7) INSERT OVERWRITE TABLE ids TABLE new",
    ],
)
def test_insert_does_not_modify_attached_files(spark, warehouse, tmp_path, statement):
    spark.range(1).write.parquet(str(tmp_path / "landed"))
    table = warehouse.table("ids").attach(str(tmp_path / "landed"))
    run_sql(warehouse, sql=statement)
    assert (7,) in to_multiset(table.read())
    assert to_multiset(spark.read.parquet(str(tmp_path / "landed"))) == to_multiset(
        [(0,)]
    )


def test_script_can_delete_from_table_recreated_on_each_run(spark, warehouse):
    script = """
        DROP TABLE IF EXISTS ids;
        CREATE TABLE ids USING parquet AS SELECT * FROM range(3);
        DELETE FROM ids WHERE id = 1;
        BEGIN IF (SELECT count(*) FROM ids) = 2 THEN INSERT INTO ids VALUES (7); END IF; END;
        SELECT * FROM ids
    """
    for _ in range(2):
        assert to_multiset(run_sql(warehouse, sql=script)) == to_multiset(
            [(0,), (2,), (7,)]
        )
    assert [
        table.name
        for table in spark.catalog.listTables(warehouse.database)
        if not table.isTemporary
    ] == ["ids"]
    assert len(warehouse.unused_folders()) == 3


def test_script_can_use_source_temp_views_and_udfs(spark, warehouse, sample_tables):
    source = FolderSource(spark, sample_tables)
    register_temp_views(source, ["dbo.[region]"])
    spark.udf.register("doubled", lambda x: 2 * x, "bigint")
    result = run_sql(warehouse, sql="SELECT doubled(count(*)) FROM region")
    assert result.first()[0] == 2 * source.read("region").count()


def test_variables_are_safe_from_sql_injection(warehouse, stock):
    injection_payload = "x' WHERE true; -- ${spark.master} \\n"
    run_sql(
        warehouse,
        sql="UPDATE stock SET name = session.label WHERE id = 1",
        variables={"label": injection_payload},
    )
    assert [
        row.id for row in stock.read().collect() if row.name == injection_payload
    ] == [1]


def test_backfill_resumes_from_failed_window(warehouse, tmp_path):
    script = tmp_path / "month.sql"
    checkpoint_path = str(tmp_path / "progress")
    script.write_text("""
        CREATE TABLE IF NOT EXISTS months (first_day STRING) USING parquet;
        SELECT assert_true($[?batch_id] <> $[?failing]);
        INSERT INTO months VALUES ('$[?from_date]');
        """)
    windows = monthly_windows(date(2024, 1, 1), date(2024, 4, 1))
    with pytest.raises(ScriptError):
        backfill(warehouse, script, windows, checkpoint_path, "failing-2")
    assert (
        backfill(warehouse, script, windows, checkpoint_path, "failing-0")
        == windows[1:]
    )
    assert to_multiset(warehouse.table("months").read()) == to_multiset(
        [("2024-01-01",), ("2024-02-01",), ("2024-03-01",)]
    )


def test_error_in_any_row_of_last_query_fails_the_run(spark, warehouse, tmp_path):
    script = tmp_path / "checked.sql"
    output_dir = str(tmp_path / "delivery")
    script.write_text(
        "SELECT id, assert_true(id <> $[?bad]) FROM range(1000) ORDER BY id DESC"
    )
    assert [
        row.id for row in run_sql(warehouse, script, params="bad--1").collect()
    ] == list(range(999, -1, -1))
    assert export_sql(warehouse, script, output_dir, params="bad--1").row_count == 1000

    with pytest.raises(ScriptError):
        run_sql(warehouse, script, params="bad-500")
    with pytest.raises(ScriptError):
        export_sql(warehouse, script, output_dir, params="bad-500")
    assert spark.read.text(output_dir).count() == 1000
    windows = monthly_windows(date(2024, 1, 1), date(2024, 2, 1))
    checkpoint_path = str(tmp_path / "progress")
    with pytest.raises(ScriptError):
        backfill(warehouse, script, windows, checkpoint_path, "bad-500")
    assert backfill(warehouse, script, windows, checkpoint_path, "bad--1") == windows


@pytest.mark.parametrize(
    "unsupported",
    [
        "WITH gone AS (SELECT 1 AS id) DELETE FROM stock WHERE id IN (SELECT id FROM gone)",
        "BEGIN IF true THEN DELETE FROM stock; END IF; END",
        "UPDATE stock SET qty = 1 FROM moves a JOIN moves b ON a.id = b.id WHERE a.id = stock.id",
        "BEGIN; SELECT 1; COMMIT",
    ],
)
def test_unsupported_statement_is_rejected_before_execution(warehouse, unsupported):
    with pytest.raises(ScriptError) as exc_info:
        run_sql(
            warehouse, sql=f"CREATE TABLE early (id INT) USING parquet; {unsupported}"
        )
    assert exc_info.value.statement_no == 2
    assert not warehouse.table("early").exists()


def test_supports_catalog_qualified_table_names(warehouse, stock):
    run_sql(
        warehouse,
        sql=f"DELETE FROM spark_catalog.{warehouse.database}.stock WHERE stock.shelf < 3",
    )
    assert to_multiset(stock.read()) == to_multiset([(None, "n", 7, 3)])


def test_merge_evaluates_nondeterministic_source_once(warehouse):
    script = """
        CREATE OR REPLACE TABLE seen AS SELECT id, -1L AS mark FROM range(200);
        MERGE INTO seen s
        USING (SELECT id AS mark, if(reflect('java.lang.Math', 'random') < '0.5', id, id + 200) AS id
               FROM range(200)) live
        ON s.id = live.id WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *;
        SELECT mark FROM seen WHERE mark >= 0
    """
    assert to_multiset(run_sql(warehouse, sql=script)) == to_multiset(
        (mark,) for mark in range(200)
    )


def test_update_and_merge_enforce_varchar_length(warehouse):
    run_sql(
        warehouse,
        sql="CREATE TABLE codes (code VARCHAR(3)) USING parquet; INSERT INTO codes VALUES ('a')",
    )
    run_sql(warehouse, sql="UPDATE codes SET code = 'ééé'")
    merge_sql = "MERGE INTO codes USING (SELECT 'abcd' AS code) new ON false WHEN NOT MATCHED THEN INSERT *"
    for statement in ("UPDATE codes SET code = 'abcd'", merge_sql):
        with pytest.raises(ScriptError, match="width 3"):
            run_sql(warehouse, sql=statement)
    assert to_multiset(warehouse.table("codes").read()) == to_multiset([("ééé",)])
