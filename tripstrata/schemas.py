"""Schemas for the warehouse's input data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source trip columns. Order matters: the trip id is derived from the columns in this order.
TRIP_SCHEMA = _build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
    cbd_congestion_fee=DoubleType(),
    request_source=StringType(),
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# Row lineage: source file, 1-based row number within that file, and load timestamp.
LINEAGE_SCHEMA = _build_schema(
    source_file=StringType(), source_row_number=LongType(), loaded_at=TimestampType()
)
LINEAGE_COLUMNS = tuple(LINEAGE_SCHEMA.names)
ROW_ID = ("source_file", "source_row_number")

RAW_SCHEMA = StructType([*TRIP_SCHEMA, *LINEAGE_SCHEMA])

# The first column of each lookup is its key.
LOOKUP_SCHEMAS = {
    "zone_lookup": _build_schema(
        locationid=LongType(),
        borough=StringType(),
        zone_name=StringType(),
        service_zone=StringType(),
    ),
    "vendor_lookup": _build_schema(vendor_id=LongType(), vendor_name=StringType()),
    "rate_code_lookup": _build_schema(
        rate_code_id=LongType(), rate_code_description=StringType()
    ),
    "payment_type_lookup": _build_schema(
        payment_type_id=LongType(), payment_type_description=StringType()
    ),
}
