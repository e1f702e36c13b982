import shlex

import pytest

from tablehaul.cli import main
from tablehaul.session import session_settings
from tests.expected import to_multiset


@pytest.fixture
def tablehaul(spark, capsys):
    """Provide a CLI runner that asserts the exit status and returns stdout, or stderr for a nonzero status."""

    def run(command: str, status: int = 0) -> str:
        assert main(shlex.split(command), spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def test_stage_then_query(tablehaul, warehouse, sample_tables):
    stage_command = (
        f"stage --source-folder {sample_tables} --catalog {sample_tables}/source_columns.parquet "
        "--source-tables facilities --target-tables sites --select-fields facility_id=id region_name "
        f"--date-fields modified_on --source-system crm -d {warehouse.database}"
    )
    assert "240 of 240 rows" in tablehaul(stage_command)
    assert "0 new, 240 of 240 rows" in tablehaul(
        f"{stage_command} -f 2999-01-01 --incremental --key-fields id"
    )
    assert "240 rows short" in tablehaul(f"{stage_command} -f 2999-01-01", status=1)
    assert "key field" in tablehaul(f"{stage_command} --incremental", status=2)
    query = "SELECT count(*) + $[?batch_no] + $[?more] FROM sites WHERE etl_source_system_cd = 'crm'"
    assert "|1242" in tablehaul(
        f'sql -d {warehouse.database} -c "{query}" -p more-2 -b 1000'
    )
    assert len(tablehaul(f"unused -d {warehouse.database}").split()) == 1


def test_export_clone_and_load_match_direct_staging(
    tablehaul, warehouse, sample_tables, tmp_path
):
    source_arg = f"--source-folder {sample_tables}"
    database_arg = f"-d {warehouse.database}"
    table_args = "--source-table facility_budgets --target-table loaded"
    start_arg = "--run-start 2024-07-01"
    manifest = tablehaul(
        f"export {source_arg} {table_args} {start_arg} --extracts {tmp_path} --manifests {tmp_path}"
    ).split()[-1]
    tablehaul(f"clone {source_arg} {table_args} {database_arg}")
    assert "0 lines skipped" in tablehaul(
        f"load {database_arg} --manifest {manifest} --target-table loaded"
    )
    tablehaul(
        f"stage {source_arg} {database_arg} {start_arg} --source-tables facility_budgets --target-tables staged"
    )
    assert to_multiset(warehouse.table("loaded").read()) == to_multiset(
        warehouse.table("staged").read()
    )
    assert "0 keys differed" in tablehaul(
        f"sync {source_arg} {table_args} {database_arg} --key-fields facility_id budget_date tier"
    )


def test_commands_resolve_database_by_connection_name(
    spark, tablehaul, database, tmp_path
):
    (tmp_path / "month.sql").write_text("INSERT INTO months VALUES ($[?batch_id])")
    with session_settings(spark, {"spark.tablehaul.connection.crm.url": database.url}):
        tablehaul("sql --connection crm -c 'CREATE TABLE months (batch INT)'")
        backfill_args = f"-s {tmp_path}/month.sql -f 2024-01-01 -t 2024-04-01 --progress {tmp_path}/progress"
        assert "ran 3 of 3" in tablehaul(f"backfill --connection crm {backfill_args}")
        table_args = "--source-tables months --target-tables copied"
        tablehaul(
            f"stage --source-connection crm --split-by months=batch --connection crm {table_args}"
        )
    assert database.count("copied") == 3


def test_sql_command_evaluates_and_exports_all_rows(
    spark, tablehaul, warehouse, tmp_path
):
    sql_command = f"sql -d {warehouse.database} -c"
    assert "statement 1 of 1" in tablehaul(
        f"{sql_command} 'SELECT assert_true(id <> 500) FROM range(1000)'", status=1
    )
    output_dir = tablehaul(
        f"{sql_command} 'SELECT id, chr(65) FROM range(1000)' -o {tmp_path}/all --delimiter , -q ~"
    ).strip()
    assert to_multiset(spark.read.text(output_dir)) == to_multiset(
        (f"{i},~A~",) for i in range(1000)
    )
