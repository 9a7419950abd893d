"""A small synthetic test extract in which almost every row is an edge case."""

from __future__ import annotations

import csv
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import LOAD_TIME, to_arrow_table, make_raw_rows, make_trip
from tripstrata.schemas import LOOKUP_SCHEMAS, RAW_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA

LOOKUPS = {
    "zone_lookup": [
        (10, "North", "Mill Lane", "Core"),
        (11, "North", "Mill Lane", "Core"),
        (12, "Süd", "Mill Lane", None),
        (20, "Süd", 'Quay, "Old"\nEnd', ""),
        (30, "North", "Velmora Airport", "Air"),
        (31, "Süd", "Quillon Airport", " Air "),
        (32, "Süd", "velmora airport", "C:\\roads\\"),
        (41, "North", None, "NULL"),
        (264, "Unassigned", "N/A", "N/A"),
        (265, "N/A", "Out of town", "N/A"),
    ],
    "vendor_lookup": [(1, "Meters, Ltd."), (2, None), (6, "Zéphyr")],
    "rate_code_lookup": [(1, "Meter"), (2, "Airport"), (3, None), (99, "Not recorded")],
    "payment_type_lookup": [
        (0, "Upfront"),
        (1, "Card"),
        (2, "Card"),
        (3, None),
        (5, "Unknown"),
    ],
}

OUT_OF_PERIOD_TRIP = make_trip("2025-07-31 23:55", pulocationid=11)
DUPLICATE_TRIP = make_trip(
    "2025-07-12 17:00", pulocationid=30, dolocationid=31, ratecodeid=2, airport_fee=1.75
)
REVERSED_TRIP = make_trip("2025-07-14 08:00")

JULY_TRIPS = [
    make_trip(),
    OUT_OF_PERIOD_TRIP,
    *[DUPLICATE_TRIP] * 3,
    {**DUPLICATE_TRIP, "store_and_fwd_flag": "n"},
    REVERSED_TRIP,
    {**REVERSED_TRIP, "tip_amount": 2.001},
    *[{**REVERSED_TRIP, "total_amount": -20.0}] * 2,
    {**REVERSED_TRIP, "total_amount": -10.0},
    make_trip("2025-06-30 23:59:59"),
    make_trip("2002-01-01 00:00", seconds=800_000_000),
    make_trip("0001-01-01 00:00", seconds=315_000_000_000),
    make_trip(seconds=250_000_000_000),
    make_trip("1969-12-31 23:59:59.5", seconds=0.75),
    make_trip(seconds=0, total_amount=-5.0),
    make_trip(seconds=86_400),
    make_trip(seconds=86_449),
    make_trip("2025-07-10 12:00:00.9", seconds=0.2),
    make_trip("2025-07-10 12:00:00.1", seconds=0.8),
    make_trip(None),
    make_trip(None, total_amount=-20.0),
    make_trip(seconds=None),
    make_trip(seconds=None, total_amount=-20.0),
    *(
        make_trip(total_amount=x)
        for x in (-0.004, -0.005, 0.0, 1.005, 1000.004, 1000.005, None, nan, inf)
    ),
    *(make_trip(trip_distance=x) for x in (0.0, -1.2, 500.004, 500.005, None, nan)),
    make_trip(total_amount=5000.0, trip_distance=900.0),
    make_trip(
        vendorid=9,
        ratecodeid=42,
        payment_type=7,
        pulocationid=0,
        dolocationid=2**32 + 20,
    ),
    make_trip(
        vendorid=None,
        ratecodeid=None,
        payment_type=None,
        pulocationid=None,
        dolocationid=None,
    ),
    make_trip(vendorid=7, ratecodeid=5, payment_type=4, pulocationid=99),
    *(make_trip(passenger_count=n) for n in (-1, 0, 6, 7, None)),
    *(make_trip(store_and_fwd_flag=flag) for flag in (" y ", "\tN", "yes", "", None)),
    *(
        make_trip(pulocationid=zone, vendorid=2, payment_type=2)
        for zone in (12, 32, 40, 41, 265)
    ),
    make_trip(
        payment_type=0,
        fare_amount=-3.0,
        tip_amount=None,
        airport_fee=None,
        cbd_congestion_fee=nan,
    ),
    dict.fromkeys(TRIP_COLUMNS),
]
REQUEST_SOURCES = (
    "app",
    " APP ",
    "\tapp",
    "app\N{NO-BREAK SPACE}",
    "",
    "  ",
    "hôtel",
    "a|b",
    "x" * 5000,
    None,
)

RAW_ROWS = [
    *make_raw_rows(
        "2025-01",
        [make_trip("2025-01-01 00:00"), make_trip("2025-01-04 19:30", payment_type=3)],
    ),
    *make_raw_rows(
        "2025-03",
        [make_trip("2025-03-09 02:30"), make_trip("2025-03-09 01:50", seconds=4800)],
    ),
    *make_raw_rows(
        "2025-03",
        [make_trip("2025-03-09 02:30")],
        path="moved/yellow_tripdata_2025-03.parquet",
    ),
    *make_raw_rows("2025-07", JULY_TRIPS),
    *make_raw_rows(
        "2025-08",
        [
            OUT_OF_PERIOD_TRIP,
            {**DUPLICATE_TRIP, "total_amount": -20.0},
            make_trip(None),
        ],
        hours_later=1,
    ),
    *make_raw_rows(
        "2026-07",
        [
            make_trip("2026-07-04 21:00", request_source=source)
            for source in REQUEST_SOURCES
        ],
    ),
    *make_raw_rows("2026-12", [make_trip("2026-12-31 23:55")]),
    *make_raw_rows("2027-01", [make_trip("2027-01-02 10:00")]),
    *make_raw_rows(
        "",
        [make_trip("2025-12-31 05:59"), make_trip("2024-02-29 06:00")],
        path="a=b c%20.pq",
    ),
]
SNAPSHOT_ROWS = [
    *make_raw_rows("2024-12", [make_trip("2024-12-24 18:00")]),
    *make_raw_rows("2025-01", [make_trip("2025-01-01 00:00")], hours_later=2) * 3,
    *make_raw_rows("2025-07", JULY_TRIPS[:9], hours_later=-1),
    *make_raw_rows("2026-12", [make_trip("2026-12-01 10:00")]),
]

# Month -> (source column names, records). Files whose columns are None are omitted from the listing.
DEFAULT_COLUMNS = [name.upper() for name in reversed(TRIP_COLUMNS[:-1])]
LANDING_FILES = {
    "2025-02": (
        DEFAULT_COLUMNS,
        [make_trip("2025-02-03 09:00", request_source="dropped")] * 2,
    ),
    "2025-03": (DEFAULT_COLUMNS, [make_trip("2025-03-09 02:30")] * 3),
    "2025-08": (DEFAULT_COLUMNS, []),
    "2025-09": (None, [make_trip(None, total_amount=None)]),
    "2026-03": (
        DEFAULT_COLUMNS,
        [
            make_trip("2026-03-03 09:00", trip_distance=None),
            make_trip(total_amount=nan),
        ],
    ),
    "2026-08": (
        ["Ride_Pass_Credit", *TRIP_COLUMNS[1:], "Unheard_Of"],
        [
            make_trip("2026-08-01 09:00", request_source="", ride_pass_credit=1.5),
            make_trip("2026-08-02 09:00"),
        ],
    ),
}


def make_lookup_table(name: str, rows: list[tuple] | None = None) -> pa.Table:
    schema = LOOKUP_SCHEMAS[name]
    rows = LOOKUPS[name] if rows is None else rows
    return to_arrow_table(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_lookup_files(output_dir: Path, **overrides: list[tuple]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in {**LOOKUPS, **overrides}.items():
        with open(
            output_dir / f"{name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
            writer.writerows([LOOKUP_SCHEMAS[name].names, *rows])
    return str(output_dir)


def write_edge_case_extract(output_dir: Path, raw: list[dict] = RAW_ROWS) -> str:
    tables = {name: make_lookup_table(name) for name in LOOKUPS}
    null_borough_zone = (40, None, "Isle", "")
    tables["zone_lookup"] = make_lookup_table(
        "zone_lookup", [*LOOKUPS["zone_lookup"], null_borough_zone]
    )
    tables["trips_raw"] = to_arrow_table(raw, RAW_SCHEMA)
    tables["trips_snapshot"] = to_arrow_table(SNAPSHOT_ROWS, RAW_SCHEMA).drop_columns(
        "request_source"
    )
    tables["landing_files"], tables["landing_trips"] = _make_landing_tables()
    months = [
        "2025-03",
        "2025-02",
        "2025-08",
        "2025-07",
        "2030-01",
        "2025-13",
        "2025-1",
        "",
        None,
    ]
    months += [" 2025-03", "2025-03\n", "\N{FULLWIDTH DIGIT TWO}025-03"]
    requests = [(month, force) for month in months for force in (True, False, None)]
    tables["load_requests"] = pa.Table.from_pylist(
        [
            {"request_id": n, "load_month": m, "force_reload": f}
            for n, (m, f) in enumerate(requests)
        ]
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_landing_tables() -> tuple[pa.Table, pa.Table]:
    listing, records = [], []
    for month, (columns, trips) in LANDING_FILES.items():
        file_name = f"yellow_tripdata_{month}.parquet"
        if columns is not None:
            published_at = LOAD_TIME - timedelta(days=len(listing))
            listing.append(
                {
                    "file_name": file_name,
                    "published_at": published_at,
                    "column_names": columns,
                }
            )
        records += [
            {"file_name": file_name, "row_in_file": 90 - 7 * n, **t}
            for n, t in enumerate(trips)
        ]
    trip_fields = [
        field.with_type(pa.int32()) if field.name == "passenger_count" else field
        for field in to_arrow_schema(TRIP_SCHEMA)
    ]
    lineage_fields = [("file_name", pa.string()), ("row_in_file", pa.int64())]
    schema = pa.schema(
        [*lineage_fields, *trip_fields, ("ride_pass_credit", pa.float64())]
    )
    return pa.Table.from_pylist(listing), pa.Table.from_pylist(records, schema)
