"""Write the cleaned trip tables, either in full or only for the periods that changed.

The audit table assigns a period a new version on every write. Downstream tables record the versions
they were built from, so a table blocked by a quality gate for several builds can still identify its
stale partitions. Any other change to a table clears its metadata and forces a full rewrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from tripstrata.operators.compare import count_record_changes
from tripstrata.operators.merge import collect_distinct_values
from tripstrata.schemas import LINEAGE_COLUMNS
from tripstrata.sources.table import Table
from tripstrata.warehouse import TABLES, Warehouse

# Maps each period to [digest of its Bronze loads, version ID of the audit rows built from them].
PartitionVersions = dict[str, list[str]]


def write_cleaned_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    *,
    changed_only: bool,
    **notes: object,
) -> None:
    """Sync a table to ``df``. ``changed_only`` requires ``df`` to be derived the same way as the stored rows."""
    table = warehouse.table(name)
    parent = warehouse.table(TABLES[name].parent)
    is_incremental = changed_only and table.schema().names == df.columns
    stored = table.notes().get("periods") if is_incremental else None
    if name == "silver_audit":
        expected = _compute_audit_versions(parent.read(), df, table, stored or {})
    else:
        expected = parent.notes().get("periods")
    if not stored or not expected:
        table.overwrite(df, periods=expected, **notes)
        return
    stale_periods = [
        period or None
        for period in stored | expected
        if stored.get(period) != expected.get(period)
    ]
    # Compare as dates so that predicate pushdown skips the Bronze row groups of other periods.
    dates = [lit(period).cast("date") for period in stale_periods if period]
    is_stale = col("source_period").isin(dates) | (
        isnull("source_period") & lit(None in stale_periods)
    )
    table.replace_partitions(df.filter(is_stale), stale_periods)
    table.annotate(periods=expected, **notes)


def _period_key(column: str = "source_period") -> Column:
    """Format a period as a metadata key, mapping null to the empty string."""
    return expr(f"coalesce(string({column}), '')")


def _compute_audit_versions(
    bronze: DataFrame, df: DataFrame, audit: Table, stored: PartitionVersions
) -> PartitionVersions:
    """Return each period's version, reusing it if its Bronze loads and duplicate ranks are unchanged."""
    loads = bronze.groupBy(
        "_source_period", "_source_file", "_bronze_processed_at"
    ).count()
    load_signature = (
        "concat_ws(' ', _source_file, unix_micros(_bronze_processed_at), count)"
    )
    digests = loads.groupBy(_period_key("_source_period")).agg(
        expr(f"md5(array_join(sort_array(collect_list({load_signature})), ' '))")
    )
    reranked = _find_reranked_periods(audit.read(), df) if stored else []
    versions = {}
    for period, digest in digests.collect():
        is_current = (
            period in stored and stored[period][0] == digest and period not in reranked
        )
        versions[period] = stored[period] if is_current else [digest, uuid.uuid4().hex]
    return versions


def _find_reranked_periods(existing: DataFrame, expected: DataFrame) -> list[str]:
    """Return periods with rank changes. A changed rank exceeds 1 on some side, so only duplicates are compared."""
    old, new = (
        audit.filter("duplicate_rank > 1").withColumn("period", _period_key())
        for audit in (existing, expected)
    )
    changes = count_record_changes(
        old, new, "period", ["trip_id", *LINEAGE_COLUMNS, "duplicate_rank"]
    )
    return collect_distinct_values(
        changes.filter("removed_rows + added_rows > 0"), "period"
    )
