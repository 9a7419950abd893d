"""Query an extract (a folder of RAW and lookup tables as ``<table>.parquet``) without running a build.

An extract may also contain ``trips_snapshot`` (an earlier snapshot of RAW), ``landing_files`` and
``landing_trips`` (the file listing and records of a landing folder) and ``load_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.layers import bronze, silver
from tripstrata.schemas import LOOKUP_SCHEMAS, RAW_SCHEMA
from tripstrata.sources import files
from tripstrata.warehouse import CLEANED_TABLES, LAYERS, TABLES, Tables, Warehouse

DECLARED_SCHEMAS = {
    "trips_raw": RAW_SCHEMA,
    "trips_snapshot": RAW_SCHEMA,
    **LOOKUP_SCHEMAS,
}


class Extract(Tables):
    """Derives each layer lazily, so queries benefit from column pruning.

    Set ``wide`` for queries that read most columns of every trip. Duplicates are then
    detected eagerly, so the remaining trips do not need to be sorted.
    """

    def __init__(self, spark: SparkSession, root: str, *, wide: bool = False):
        super().__init__(spark, root)
        self.wide = wide

    def read(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}.parquet"
        if name in DECLARED_SCHEMAS:
            return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(path)
        if name == "silver_audit":
            return silver.audit_trips(self.read("bronze_trips"))
        if name == "silver_trips":
            return silver.valid_trips(self.leading_trips())
        return self.derive(name) if name in TABLES else self.spark.read.parquet(path)

    def for_storing(self, name: str) -> DataFrame:
        """Like ``read``, but preserve source file order for cleaned trips, matching what a build writes."""
        if name in CLEANED_TABLES:
            return self.derive(name, self.for_storing(TABLES[name].parent))
        return self.read(name)

    def assessed_trips(self) -> DataFrame:
        return silver.validate_trips(
            bronze.restore_lineage_names(self.read("bronze_trips"))
        )

    def leading_trips(self) -> DataFrame:
        return silver.leading_trips(self.read("bronze_trips"), in_place=self.wide)

    def lookups(self) -> dict[str, DataFrame]:
        """Return the four lookup tables keyed by name, as ``build`` expects."""
        return {name: self.read(name) for name in LOOKUP_SCHEMAS}


def open_tables(spark: SparkSession, root: str, *, wide: bool = False) -> Tables:
    """Open ``root`` as a warehouse if it contains any layer folder, otherwise as an extract."""
    is_warehouse = any(files.exists(spark, f"{root}/{layer}") for layer in LAYERS)
    return Warehouse(spark, root) if is_warehouse else Extract(spark, root, wide=wide)
