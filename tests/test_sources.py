"""Tests for reading landing files and lookup files."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import make_lookup_table, write_lookup_files
from tests.support import (
    LOAD_TIME,
    assert_tables_equal,
    month_file_path,
    write_landing_file,
)
from tripstrata.schemas import LOOKUP_SCHEMAS, RAW_SCHEMA
from tripstrata.session import configured
from tripstrata.sources.landing import file_name_for_month, months_between, scan_landing
from tripstrata.sources.lookups import HeaderError, read_lookup, read_lookups


@pytest.mark.parametrize(
    "month",
    ["2025-13", "2025-00", "2025-1", " 2025-01", "2025-01\n", "２025-01", "", None],
)
def test_malformed_month_is_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        file_name_for_month(month)


def test_month_range_crosses_year_boundary():
    assert months_between("2025-11", "2026-01") == ["2025-11", "2025-12", "2026-01"]


@pytest.mark.usefixtures("daylight_saving_zone")
def test_columns_resolve_by_name_regardless_of_case_order_and_type_width(
    spark, tmp_path
):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    drifted_columns = {
        "Surprise": ["dropped"],
        "PASSENGER_COUNT": pa.array([3], pa.int32()),
        "tpep_pickup_datetime": [dst_gap_timestamp],
        "VendorID": [2],
    }
    write_landing_file(tmp_path, "2025-03", pa.table(drifted_columns))
    (row,) = scan_landing(spark, str(tmp_path), LOAD_TIME).toArrow().to_pylist()
    assert list(row) == RAW_SCHEMA.names
    assert {name: value for name, value in row.items() if value is not None} == {
        "vendorid": 2,
        "tpep_pickup_datetime": dst_gap_timestamp,
        "passenger_count": 3,
        "source_file": month_file_path("2025-03"),
        "source_row_number": 1,
        "loaded_at": LOAD_TIME,
    }


def test_row_numbers_match_file_positions_across_input_splits(spark, tmp_path):
    positions = pa.table({"vendorid": range(1, 20_001)})
    pq.write_table(
        positions, tmp_path / file_name_for_month("2025-01"), row_group_size=1_000
    )
    with configured(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        df = scan_landing(spark, str(tmp_path), LOAD_TIME)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert df.filter("vendorid = source_row_number").count() == 20_000


def test_case_sensitive_session_is_rejected(spark, tmp_path):
    write_landing_file(tmp_path, "2025-03", pa.table({"VendorID": [2]}))
    with configured(spark, "spark.sql.caseSensitive", "true"), pytest.raises(
        ValueError, match="case"
    ):
        scan_landing(spark, str(tmp_path), LOAD_TIME)


def test_scan_landing_accepts_empty_dir_but_raises_on_missing_dir(spark, tmp_path):
    assert scan_landing(spark, str(tmp_path), LOAD_TIME).schema == RAW_SCHEMA
    with pytest.raises(FileNotFoundError):
        scan_landing(spark, str(tmp_path / "mistyped"), LOAD_TIME)


def test_lookups_round_trip_through_csv(spark, tmp_path):
    for name, lookup_df in read_lookups(spark, write_lookup_files(tmp_path)).items():
        assert_tables_equal(lookup_df, make_lookup_table(name))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_breaks_in_quoted_fields_are_preserved(spark, tmp_path, line_end):
    names = ["a\nb", "a\r\nb", "a\rb", "plain"]
    lines = [
        "vendor_id,vendor_name",
        *(f'{n},"{name}"' for n, name in enumerate(names)),
        "4,bare",
        "",
    ]
    (tmp_path / "vendors.csv").write_bytes(line_end.join(lines).encode())
    vendors_df = read_lookup(
        spark, str(tmp_path / "vendors.csv"), LOOKUP_SCHEMAS["vendor_lookup"]
    )
    assert [row.vendor_name for row in vendors_df.collect()] == [*names, "bare"]


def test_lookup_columns_resolve_by_name_with_mixed_line_endings(spark, tmp_path):
    text = (
        '\N{BYTE ORDER MARK}Vendor_Name,note,VENDOR_ID\n"a\r",x,1\r\n,,2\n"",,3\r\nS,,4'
    )
    (tmp_path / "vendors.csv").write_bytes(text.encode())
    vendors_df = read_lookup(
        spark, str(tmp_path / "vendors.csv"), LOOKUP_SCHEMAS["vendor_lookup"]
    )
    assert list(map(tuple, vendors_df.collect())) == [
        (1, "a\r"),
        (2, None),
        (3, ""),
        (4, "S"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "1,Meters\n",
        "vendor_id,other\n1,Meters\n",
        "vendor_id,vendor_name,vendor_name\n",
    ],
)
def test_lookup_with_invalid_header_is_rejected(spark, tmp_path, text):
    (tmp_path / "vendors.csv").write_text(text)
    with pytest.raises(HeaderError, match="vendor_name$"):
        read_lookup(
            spark, str(tmp_path / "vendors.csv"), LOOKUP_SCHEMAS["vendor_lookup"]
        )


# These CSV lines are deliberately malformed.
@pytest.mark.parametrize("line", ["one,Meters", "1", "1,Meters,Ltd", '1,"Met"ers"'])
def test_malformed_lookup_line_fails_load(spark, tmp_path, line):
    (tmp_path / "vendors.csv").write_text(f"vendor_id,vendor_name\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|Unescaped quote"):
        read_lookup(
            spark, str(tmp_path / "vendors.csv"), LOOKUP_SCHEMAS["vendor_lookup"]
        ).collect()
