"""Dependencies and storage locations of the sixteen warehouse tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripstrata.layers import bronze, gold, silver
from tripstrata.operators.rules import Rules
from tripstrata.schemas import LOOKUP_SCHEMAS, RAW_SCHEMA
from tripstrata.settings import load_settings
from tripstrata.sources.literals import create_local_df
from tripstrata.sources.table import Table


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, optional parent table and optional partition column."""

    layer: str
    parent: str | None = None
    partition_by: str | None = None


TABLES = {
    "trips_raw": TableSpec("raw", partition_by="source_file"),
    "bronze_trips": TableSpec("bronze", "trips_raw", "_source_file"),
    "zone_lookup": TableSpec("bronze"),
    "vendor_lookup": TableSpec("bronze"),
    "rate_code_lookup": TableSpec("bronze"),
    "payment_type_lookup": TableSpec("bronze"),
    "silver_audit": TableSpec("silver", "bronze_trips", "source_period"),
    "silver_trips": TableSpec("silver", "silver_audit", "source_period"),
    "silver_quality_summary": TableSpec("silver", "silver_audit"),
    "fact_trips": TableSpec("gold", "silver_trips", "source_period"),
    "dim_date": TableSpec("gold"),
    "dim_time": TableSpec("gold"),
    "dim_zone": TableSpec("gold", "zone_lookup"),
    "dim_vendor": TableSpec("gold", "vendor_lookup"),
    "dim_rate_code": TableSpec("gold", "rate_code_lookup"),
    "dim_payment_type": TableSpec("gold", "payment_type_lookup"),
}
LAYERS = ("raw", "bronze", "silver", "gold")
# The tables that hold standardized trips.
CLEANED_TABLES = ("silver_audit", "silver_trips", "fact_trips")


def select_tables(selection: Collection[str]) -> list[str]:
    """Resolve a mix of layer and table names to table names in dependency order."""
    if unknown := set(selection) - {*LAYERS, *TABLES}:
        raise ValueError(f"no such layer or table: {', '.join(sorted(unknown))}")
    return [
        name
        for name, spec in TABLES.items()
        if name in selection or spec.layer in selection
    ]


def get_upstream_tables(name: str) -> list[str]:
    """Return a table's direct and transitive upstream tables, nearest first."""
    parent = TABLES[name].parent
    return [parent, *get_upstream_tables(parent)] if parent else []


class Tables:
    """Base class for accessing tables by name, whether materialized or computed on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the table can be read."""
        return True

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        raise NotImplementedError

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it has not been built."""
        return self.read(name) if self.has(name) else self._empty(name)

    def _empty(self, name: str) -> DataFrame:
        schema = {"trips_raw": RAW_SCHEMA, **LOOKUP_SCHEMAS}.get(name)
        if schema is None:
            parent = TABLES[name].parent
            schema = self.derive(name, parent and self._empty(parent)).schema
        return create_local_df(self.spark, [], schema)

    def assessed_trips(self) -> DataFrame:
        """Return the audit rows without the ``duplicate_rank`` column."""
        return self.read("silver_audit").drop("duplicate_rank")

    def leading_trips(self) -> DataFrame:
        """Return the top-ranked audit row for each trip, including rejected rows."""
        return self.read("silver_audit").filter("duplicate_rank = 1")

    def derive(
        self, name: str, parent_df: DataFrame | None = None, rules: Rules | None = None
    ) -> DataFrame:
        """Compute a table, laid out for writing, from ``parent_df`` or the current parent table."""
        if parent_df is None and TABLES[name].parent:
            parent_df = self.read(TABLES[name].parent)
        match name:
            case "bronze_trips":
                return bronze.to_bronze(parent_df)
            case "silver_audit":
                return silver.audit_trips(parent_df, rules, in_place=True)
            case "silver_trips":
                return silver.valid_trips(parent_df)
            case "silver_quality_summary":
                return silver.quality_summary(parent_df)
            case "fact_trips":
                return gold.fact_trips(parent_df)
            case "dim_date":
                settings = load_settings(self.spark, self.root)
                return gold.dim_date(
                    self.spark, settings.calendar_start, settings.calendar_end
                )
            case "dim_time":
                return gold.dim_time(self.spark)
            case "dim_zone":
                return gold.dim_zone(
                    parent_df, load_settings(self.spark, self.root).airport_names
                )
            case "dim_vendor":
                return gold.dim_vendor(parent_df)
            case "dim_rate_code":
                return gold.dim_rate_code(parent_df)
            case "dim_payment_type":
                return gold.dim_payment_type(parent_df)
        raise ValueError(f"{name} is loaded, not derived")


class Warehouse(Tables):
    """Tables materialized as plain Parquet directories at ``<root>/<layer>/<table>``.

    Pass ``raw`` when the RAW layer is managed externally; it is then read in place, never copied.
    """

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame | None = None):
        super().__init__(spark, root)
        self._external = {} if raw is None else {"trips_raw": raw}

    def table(self, name: str) -> Table:
        """Return a handle to the stored table, which may not exist yet."""
        spec = TABLES[name]
        return Table(self.spark, f"{self.root}/{spec.layer}/{name}", spec.partition_by)

    def has(self, name: str) -> bool:
        return name in self._external or self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return (
            self._external[name] if name in self._external else self.table(name).read()
        )

    def recover(self) -> None:
        """Complete any publish left unfinished by an interrupted job."""
        for name in TABLES:
            self.table(name).recover()

    def register_views(self, selection: Collection[str] = ("gold",)) -> list[str]:
        """Register the selected tables that exist as temporary views, and return their names.

        Register them again after a build, since each view caches its file listing.
        """
        names = [name for name in select_tables(selection) if self.has(name)]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names
