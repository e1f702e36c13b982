"""Tests for exporting and loading delimited files. All malformed lines and manifests are synthetic."""

import gzip
import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tablehaul import (
    EXTRACT_FORMAT,
    LoadOptions,
    TextFormat,
    export_rows,
    load_files,
    load_manifest,
    write_manifest,
)
from tablehaul.errors import (
    DelimiterCollision,
    ManifestError,
    NoInputFiles,
    TooManyBadLines,
)
from tablehaul.operators.lines import parse_lines, select_valid_rows, serialise_rows
from tablehaul.plans.loading import load_each_file, load_each_manifest
from tablehaul.session import report_frame, session_settings
from tablehaul.sources.delimited import read_lines
from tablehaul.sources.manifests import read_manifests
from tablehaul.storage import Storage
from tests.expected import to_multiset, get_query_plan

ID_NAME_SCHEMA = StructType().add("id", "integer").add("name", "string")
OPTIONS = LoadOptions(schema=ID_NAME_SCHEMA)


@pytest.fixture
def write(tmp_path):
    def write_file(name: str, text: str) -> str:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write_file


def build_manifest_json(*urls: str, mandatory: bool = True) -> str:
    return json.dumps(
        {"entries": [{"url": url, "mandatory": mandatory} for url in urls]}
    )


def round_trip(df, text_format):
    return select_valid_rows(
        parse_lines(serialise_rows(df, text_format), df.schema, text_format), df.schema
    )


def test_serialises_values_in_bulk_loader_format(frame):
    df = frame(
        [
            (True, datetime(2024, 3, 10, 2, 30, 0, 120000), 'a\tb"\\'),
            (False, datetime(2024, 1, 1), ""),
            (None,) * 3,
        ],
        "flag boolean, at timestamp_ntz, note string",
    )
    expected_lines = [
        '1\t2024-03-10 02:30:00.120000\ta b"\\',
        "0\t2024-01-01 00:00:00\t",
        "None\tNone\tNone",
    ]
    assert [
        row.line_text for row in serialise_rows(df, EXTRACT_FORMAT).collect()
    ] == expected_lines


@pytest.mark.parametrize("text_format", [EXTRACT_FORMAT, TextFormat(",", quoted=True)])
def test_round_trip_preserves_all_types(spark, text_format):
    df = spark.sql("""
        VALUES (-9223372036854775808L, 1.0E-300D, float('-inf'), 0.000000000000000001BD, true, X'00FF', array('a,"b"'),
                DATE '0001-01-01', TIMESTAMP_NTZ '2024-03-10 02:30:00.000001', TIMESTAMP '2024-11-03 09:30:00Z'),
               (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
        """)
    assert round_trip(df, text_format).collect() == df.collect()


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.tuples(*[st.none() | st.text('a",|^\\ é ', max_size=6)] * 3), min_size=40
    ),
    delimiter=st.sampled_from(",|^\\"),
)
def test_round_trip_preserves_quoted_text(spark, values, delimiter):
    df = report_frame(
        spark,
        [*values, ('"' * 100_000, "a," * 100_000, "")],
        "a string, b string, c string",
    )
    assert to_multiset(
        round_trip(df, TextFormat(delimiter, quoted=True))
    ) == to_multiset(df)


def test_reject_reason_is_first_validation_error(frame):
    expected_reasons = {
        "1|2020-02-03|1.50|None": None,
        "|||": None,
        "x|2020|1.5|a": "id",
        "99999999999|||": "id",
        "1|2020-02-30||": "day",
        "1|2020||": "day",
        "1||1.555|": "amount",
        "1||100|": "amount",
        "1|||a|b": "field_count",
        "": "field_count",
    }
    schema = StructType.fromDDL("id int, day date, amount decimal(4,2), note string")
    parsed_df = parse_lines(
        frame([(line,) for line in expected_reasons], "line_text string"),
        schema,
        TextFormat(),
    )
    assert dict(parsed_df.select("line_text", "reason").collect()) == expected_reasons
    assert to_multiset(select_valid_rows(parsed_df, schema)) == to_multiset(
        [(1, date(2020, 2, 3), Decimal("1.5"), None), (None, None, None, "")]
    )


def test_rejects_quotes_not_closed_at_end_of_field(frame):
    expected_names = {
        '"1","a,b"': "a,b",
        '2,in"side': 'in"side',
        '3,""': "",
        '"4","None"': None,
    }
    malformed_lines = ['5,"open', '6,"a"b', '"7,x', '8,a,"', '9,"a""b"']
    lines_df = frame(
        [(line,) for line in [*expected_names, *malformed_lines]], "line_text string"
    )
    parsed_lines = parse_lines(
        lines_df, ID_NAME_SCHEMA, TextFormat(",", quoted=True, doubled_quotes=False)
    ).collect()
    assert {
        line.line_text: line.row.name for line in parsed_lines if not line.reason
    } == expected_names
    assert [
        line.line_text for line in parsed_lines if line.reason == "quotes"
    ] == malformed_lines


def test_query_plan_splits_each_line_once(spark, write):
    lines_df = read_lines(spark, write("a", "1|a"), TextFormat())
    plan = get_query_plan(
        select_valid_rows(
            parse_lines(lines_df, ID_NAME_SCHEMA, TextFormat()), ID_NAME_SCHEMA
        )
    )
    assert plan.count("split(") == 1


def test_load_skips_bad_lines_up_to_max_errors_and_otherwise_leaves_target_unchanged(
    warehouse, write
):
    target = warehouse.table("pairs")
    quarantine = warehouse.table("rejects")
    load_files(write("first", "0|old\r\n"), target, OPTIONS)
    malformed_path = write("second", "1|a\nx|b\n3\n4|d|e\n5|None\n")
    with pytest.raises(TooManyBadLines, match="3 bad lines .* field_count in .*second"):
        load_files(malformed_path, target, LoadOptions(max_errors=2))
    assert to_multiset(target.read()) == to_multiset([(0, "old")])
    result = load_files(malformed_path, target, LoadOptions(max_errors=3), quarantine)
    assert (result.loaded_rows, result.skipped_lines) == (2, 3)
    assert to_multiset(target.read()) == to_multiset([(1, "a"), (5, None)])
    assert to_multiset(quarantine.read().drop("file_url")) == to_multiset(
        [
            (2, "x|b", 2, "id"),
            (3, "3", 1, "field_count"),
            (4, "4|d|e", 3, "field_count"),
        ]
    )


def test_rejected_line_numbers_are_correct_across_file_splits(spark, warehouse, write):
    bad_lines = {"a": {1, 2, 777, 2000}, "b": {1500}}
    quarantine = warehouse.table("rejects")
    paths = [
        write(
            name,
            "".join(
                "bad\n" if line_no in bad_line_nos else f"{line_no}|good\n"
                for line_no in range(1, 2001)
            ),
        )
        for name, bad_line_nos in bad_lines.items()
    ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "6000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        load_files(
            paths,
            warehouse.table("pairs"),
            replace(OPTIONS, max_errors=None),
            quarantine,
        )
    actual = [
        (Path(row.file_url).name, row.line_no) for row in quarantine.read().collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (name, line_no)
        for name, bad_line_nos in bad_lines.items()
        for line_no in bad_line_nos
    )


def test_large_gzip_file_is_parsed_in_parallel(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("tablehaul.sources.delimited.LARGE_FILE_BYTES", 10)
    (tmp_path / "all.gz").write_bytes(gzip.compress(b"1\tsame\n" * 1000))
    target = warehouse.table("pairs")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = load_files(
            str(tmp_path / "all.gz"),
            target,
            replace(OPTIONS, text_format=EXTRACT_FORMAT),
        )
    assert result.loaded_rows == target.count() == 1000
    assert len(target.read().inputFiles()) == 4


def test_incremental_load_upserts_and_truncates_to_declared_width(
    spark, warehouse, write
):
    spark.sql(
        f"CREATE TABLE {warehouse.database}.pairs (id INT, name VARCHAR(3)) USING parquet"
    )
    spark.sql(f"INSERT INTO {warehouse.database}.pairs VALUES (1, 'a'), (2, 'b')")
    target = warehouse.table("pairs")
    with pytest.raises(ValueError, match="key fields"):
        LoadOptions(incremental=True)
    load_files(
        write("delta", "2|béé\n3|c"),
        target,
        LoadOptions(incremental=True, key_fields=["id"]),
    )
    assert to_multiset(target.read()) == to_multiset([(1, "a"), (2, "bé"), (3, "c")])


def test_gzip_files_load_regardless_of_name_unless_corrupt(warehouse, tmp_path):
    file_contents = {
        "odd name 100%/output.tsv": b"1\ta\nbad\n",
        "other/output.tsv.gz": b"2\tb\n",
    }
    for name, content in file_contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_bytes(gzip.compress(content))
    target = warehouse.table("pairs")
    quarantine = warehouse.table("rejects")
    misnamed_path = tmp_path / "in" / min(file_contents)
    options = replace(OPTIONS, text_format=EXTRACT_FORMAT, max_errors=None)
    load_files(f"{tmp_path}/in/*", target, options, quarantine)
    assert to_multiset(quarantine.read().select("file_url", "line_no")) == to_multiset(
        [(misnamed_path.as_uri().replace("///", "/"), 2)]
    )
    misnamed_path.write_bytes(misnamed_path.read_bytes()[:-6])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_files(f"{tmp_path}/in/*", target, options)
    assert to_multiset(target.read()) == to_multiset([(1, "a"), (2, "b")])


def test_quote_character_is_configurable(frame):
    df = frame([(1, 'it\'s "a", b')], ID_NAME_SCHEMA)
    single_quote_format = TextFormat(",", quoted=True, quote="'")
    assert serialise_rows(df, single_quote_format).first()[0] == "1,'it''s \"a\", b'"
    assert (
        to_multiset(round_trip(df, single_quote_format))
        == to_multiset(round_trip(df, replace(single_quote_format, quote="^")))
        == to_multiset(df)
    )


def test_failed_or_retried_load_quarantines_bad_lines_once(warehouse, write):
    target = warehouse.table("pairs")
    quarantine = warehouse.table("rejects")
    malformed_path = write("a", "1|a\nx\nx\n")
    with pytest.raises(TooManyBadLines):
        load_files(malformed_path, target, OPTIONS, quarantine)
    assert quarantine.count() == 2 and not target.exists()
    load_files(malformed_path, target, replace(OPTIONS, max_errors=2), quarantine)
    assert to_multiset(quarantine.read().select("line_no")) == to_multiset([(2,), (3,)])


def test_partitioned_load_fails_when_all_lines_are_bad(warehouse, write):
    with pytest.raises(TooManyBadLines, match="2 bad lines"):
        load_files(write("a", "x\ny\n"), warehouse.table("pairs", ["name"]), OPTIONS)


def test_load_reports_hidden_files_and_requires_allow_empty_for_empty_input(
    warehouse, write, tmp_path
):
    target = warehouse.table("pairs")
    empty_manifest = write("list", build_manifest_json())
    for name in ("a", "_late", ".draft", "_SUCCESS"):
        write(f"in/{name}", "1|a")
    result = load_files(str(tmp_path / "in"), target, OPTIONS)
    assert [Path(path).name for path in result.skipped_files] == [".draft", "_late"]
    with pytest.raises(NoInputFiles):
        load_manifest(empty_manifest, target, OPTIONS)
    assert target.count() == 1
    load_manifest(empty_manifest, target, replace(OPTIONS, allow_empty=True))
    assert target.count() == 0


def test_load_each_file_applies_max_errors_per_file(spark, warehouse, write):
    paths = [
        write("clean", "1|a\n"),
        write("one_bad", "2|b\n\n"),
        write("two_bad", "3|c\nx\ny\n"),
    ]
    target = warehouse.table("pairs")
    file_status_df = load_each_file(
        read_lines(spark, paths, TextFormat()), target, replace(OPTIONS, max_errors=1)
    )
    assert {Path(row[0]).name: row[1:] for row in file_status_df.collect()} == {
        "clean": (1, 0, True),
        "one_bad": (2, 1, True),
        "two_bad": (3, 2, False),
    }
    assert to_multiset(target.read().drop("file_url")) == to_multiset(
        [(1, "a"), (2, "b")]
    )


def test_export_overwrites_previous_output_only_on_success(spark, frame, tmp_path):
    output_dir = str(tmp_path / "pairs")
    export_rows(frame([(1, "a")], ID_NAME_SCHEMA), output_dir, TextFormat())
    assert (
        export_rows(
            frame([(2, "b")], ID_NAME_SCHEMA), output_dir, TextFormat()
        ).row_count
        == 1
    )
    with pytest.raises(DelimiterCollision) as exc_info:
        export_rows(
            frame([(3, "c|"), (4, "||"), (5, "e")], ID_NAME_SCHEMA),
            output_dir,
            TextFormat(),
        )
    assert exc_info.value.rows == 2
    assert to_multiset(spark.read.text(output_dir)) == to_multiset([("2|b",)])
    assert list((tmp_path / "_drafts").iterdir()) == []


def test_export_does_not_overwrite_directory_with_unrelated_files(frame, write):
    unrelated_file = Path(write("reports/notes.txt", "keep me"))
    with pytest.raises(ValueError, match="notes.txt"):
        export_rows(frame([(1, "a")], ID_NAME_SCHEMA), str(unrelated_file.parent))
    assert unrelated_file.read_text() == "keep me"


def test_manifest_lists_exactly_the_exported_files(spark, warehouse, frame, tmp_path):
    df = frame([(row_id, "x") for row_id in range(10)], ID_NAME_SCHEMA)
    extract = export_rows(
        df.coalesce(1), str(tmp_path / "odd name 100%"), rows_per_file=4
    )
    manifest = write_manifest(spark, extract.files, str(tmp_path / "lists"))
    assert len(extract.files) == 3
    assert (
        json.loads(Storage(spark).read_text(manifest.url))
        == manifest.content
        == json.loads(build_manifest_json(*extract.files))
    )
    datetime.strptime(Path(manifest.url).name, "%Y%m%d-%H%M%S%f")
    with pytest.raises(FileExistsError):
        write_manifest(spark, [], str(tmp_path / "lists"), Path(manifest.url).name)

    (tmp_path / "odd name 100%" / "leftover.gz").write_bytes(
        gzip.compress(b"99\tstray\n")
    )
    load_manifest(
        manifest.url,
        warehouse.table("pairs"),
        replace(OPTIONS, text_format=EXTRACT_FORMAT),
    )
    assert to_multiset(warehouse.table("pairs").read()) == to_multiset(df)


def test_load_manifest_skips_missing_optional_files_but_fails_on_missing_mandatory_file_or_bad_json(
    warehouse, write, tmp_path
):
    target = warehouse.table("pairs")
    existing_path = write("in/a", "1|a")
    missing_path = str(tmp_path / "nowhere/b")
    load_manifest(
        write(
            "optional",
            build_manifest_json(
                existing_path, existing_path, missing_path, mandatory=False
            ),
        ),
        target,
        OPTIONS,
    )
    with pytest.raises(ManifestError, match="nowhere/b"):
        load_manifest(
            write("mandatory", build_manifest_json(existing_path, missing_path)),
            target,
            OPTIONS,
        )
    for text in ["", build_manifest_json(existing_path)[:-3], "{}"]:
        with pytest.raises(ManifestError, match="not JSON"):
            load_manifest(write("damaged", text), target, OPTIONS)
    assert to_multiset(target.read()) == to_multiset([(1, "a")])


def test_manifest_entries_are_not_expanded_as_globs(warehouse, write):
    write("in/a1", "1|unlisted")
    load_manifest(
        write("list", build_manifest_json(write("in/a[1]", "2|listed"))),
        warehouse.table("pairs"),
        OPTIONS,
    )
    assert to_multiset(warehouse.table("pairs").read()) == to_multiset([(2, "listed")])
    with pytest.raises(ValueError, match="_hidden"):
        load_manifest(
            write("list", build_manifest_json(write("in/_hidden", "3|c"))),
            warehouse.table("pairs"),
            OPTIONS,
        )


def test_failed_manifest_does_not_block_other_manifests(
    spark, warehouse, write, tmp_path
):
    url_a, url_b, bad_url = (
        f"file:{write(f'in/{name}', text)}"
        for name, text in [("a", "1|a"), ("b", "2|b"), ("bad", "3|c\nx")]
    )
    manifest_texts = {
        "both": build_manifest_json(url_a, url_b),
        "again": build_manifest_json(url_b),
        "lost": build_manifest_json(url_a, f"{url_a}2"),
        "cut": "{",
        "dirty": build_manifest_json(bad_url),
    }
    manifests = read_manifests(
        spark, *(write(name, text) for name, text in manifest_texts.items())
    )
    target = warehouse.table("pairs")
    failures = load_each_manifest(manifests, str(tmp_path / "in"), target, OPTIONS)
    assert {Path(url).name for url in failures} == {"lost", "cut", "dirty"}
    assert f"{url_a}2" in str(failures[str(tmp_path / "lost")])
    loaded_rows = [
        (Path(row.manifest_url).name, row.id) for row in target.read().collect()
    ]
    assert to_multiset(loaded_rows) == to_multiset(
        [("both", 1), ("both", 2), ("again", 2)]
    )
