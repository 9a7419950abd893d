"""Tests for ``Table``: overwrites, appends, schema evolution and failure recovery."""

from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import files_read, get_query_plan
from tripstrata.operators.merge import merge_rows
from tripstrata.sources import files
from tripstrata.sources.literals import create_local_df
from tripstrata.sources.table import Table


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), "part")


@pytest.fixture
def rows(spark):
    return lambda *values, schema="part string, n int": create_local_df(
        spark, values, schema
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: row[1])


def data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_declare_creates_empty_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.declare(StructType.fromDDL("part string, n int"))
    assert (
        table.exists()
        and table.read().columns == ["part", "n"]
        and table.read().isEmpty()
    )


def test_arbitrary_strings_round_trip_as_partition_values(table, rows):
    partition_values = [
        "a/b.parquet",
        "007",
        "x=y %2F+[*]{,}:?",
        "2025-01-01",
        " ",
        "",
        "é",
        "ü" * 400,
        None,
    ]
    records = [(value, n) for n, value in enumerate(partition_values)]
    table.overwrite(rows(*records))
    assert collect_sorted_rows(table.read()) == records
    assert table.partitions() == set(partition_values)
    assert collect_sorted_rows(table.read(["", None])) == [("", 5), (None, 8)]


def test_overwrite_removes_stale_partitions(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    table.overwrite(rows(("b", 3)))
    assert collect_sorted_rows(table.read()) == [("b", 3)]


def test_replace_partitions_overwrites_or_drops_only_target_partitions(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2), ("b", 3), ("c", 4)))
    table.replace_partitions(rows(("b", 5)), dropping=["c"])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 5)]


def test_plain_parquet_reader_returns_only_current_rows(spark, table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    table.overwrite(rows(("b", 3), ("c", 4)))
    table.replace_partitions(rows(("b", 5)))
    table.append(rows(("c", 6)))
    assert collect_sorted_rows(spark.read.parquet(table.path).select("part", "n")) == [
        ("c", 4),
        ("b", 5),
        ("c", 6),
    ]


def test_metadata_persists_until_data_changes(table, rows):
    table.overwrite(rows(("a", 1)), origin="first")
    data_version = table.edition()
    table.annotate(passed=True)
    table.append(rows())
    assert (table.notes(), table.edition()) == (
        {"origin": "first", "passed": True},
        data_version,
    )
    table.append(rows(("a", 2)))
    assert table.notes() == {} and table.edition() != data_version


@pytest.mark.parametrize("moves_made", [1, 2, 3])
@pytest.mark.parametrize("change", [Table.overwrite, Table.replace_partitions])
def test_interrupted_publish_rejects_reads_until_recovered(
    table, rows, change, moves_made
):
    table.overwrite(rows(("a", 1), ("b", 2)))
    call_counter, original_move = count(), files.move

    def move_or_fail(*args) -> None:
        if next(call_counter) == moves_made:
            raise InterruptedError
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_fail)
        change(table, rows(("a", 3), ("b", 4)))
    with pytest.raises(OSError, match="being published"):
        table.read()
    table.recover()
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 4)]


def test_new_column_is_null_in_existing_rows(table, rows):
    table.overwrite(rows(("a", 1)))
    table.append(rows((0.5, "b", 2), schema="extra double, part string, n int"))
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", 2, 0.5)]


def test_type_change_is_rejected_before_writing(table, rows):
    table.overwrite(rows(("a", 1)))
    files_before = data_files(table)
    with pytest.raises(TypeError, match="column n"):
        table.append(rows(("b", "two"), schema="part string, n string"))
    assert data_files(table) == files_before


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100).selectExpr("'a' AS part", "int(1 DIV (id - 99)) AS n")
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_replaced_rows_stay_readable_and_are_listed_for_retention(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    (replaced_file,) = (Path(file).name for file in table.read(["a"]).inputFiles())
    replaced_df = table.replace_partitions(
        table.read(["a"]).selectExpr("part", "n + 10 AS n")
    )
    assert collect_sorted_rows(replaced_df) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("b", 2), ("a", 11)]
    retired_files = (
        file
        for folder in table.retired_folders()
        for file in Path(folder).rglob("*.parquet")
    )
    assert [file.name for file in retired_files] == [replaced_file]


def test_write_new_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_new_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_bytes(spark, f"{tmp_path}/1.json") == b"first"


def test_partition_column_filter_prunes_partitions(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    assert "PartitionFilters: []" not in get_query_plan(
        table.read().filter("part = 'a'")
    )


@pytest.mark.parametrize("wanted", ["a", "p" * 76, ""])
def test_partition_pruning_handles_short_long_and_empty_values(table, rows, wanted):
    table.overwrite(rows(("a", 1), ("b", 2), ("p" * 76, 3), ("q" * 300, 4), ("", 5)))
    assert files_read(table.read().filter(f"part IN ('{wanted}', 'absent')")) == 1


def test_merge_rewrites_only_partitions_with_deleted_rows(table, rows):
    jan, feb, mar = (date(2025, month, 1) for month in (1, 2, 3))
    schema = "part date, n int"
    table.overwrite(
        rows((jan, 1), (jan, 2), (feb, 3), (mar, 4), (None, 5), schema=schema)
    )
    feb_files = set(table.read([feb]).inputFiles())
    delete_df = rows((jan, 1), (feb, 99), (mar, 4), (None, 5), schema=schema)
    merge_rows(
        table,
        ["n"],
        [jan, feb, mar, None],
        delete=delete_df,
        insert=rows((feb, 6), schema=schema),
    )
    assert collect_sorted_rows(table.read()) == [(jan, 2), (feb, 3), (feb, 6)]
    assert feb_files < set(table.read([feb]).inputFiles())
    assert table.partitions() == {"2025-01-01", "2025-02-01"}
