"""Reprocess all history under new validation rules, and report how record statuses changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, xxhash64

from tripstrata.functions.measures import exact_sum
from tripstrata.layers.silver import audit_status
from tripstrata.operators.rules import Rules
from tripstrata.operators.sieve import BloomFilter
from tripstrata.plans.build import BuildReport, build
from tripstrata.schemas import ROW_ID
from tripstrata.session import materialized
from tripstrata.warehouse import Warehouse

# The rank is independent of the rules and distinguishes duplicates of the same row.
_RECORD_KEY = (*ROW_ID, "duplicate_rank")


@dataclass(frozen=True)
class RuleChangeReport:
    """The build report under the new rules, and the records rejected under the old rules."""

    build: BuildReport
    rejected_before: DataFrame

    def to_frame(self) -> DataFrame:
        """Return row counts and total amounts by period, ``verdict_before`` and ``verdict_after``."""
        audit = self.build.warehouse.read_or_empty("silver_audit")
        after = audit.select(
            *_RECORD_KEY,
            "source_period",
            "total_amount",
            audit_status().alias("verdict_after"),
        )
        record_hash = xxhash64(*_RECORD_KEY)
        candidates, unmatched = BloomFilter(
            self.rejected_before.select(record_hash)
        ).split(after, record_hash)
        joined = candidates.join(self.rejected_before, list(_RECORD_KEY), "left")
        combined = joined.unionByName(unmatched, allowMissingColumns=True)
        return combined.groupBy(
            "source_period", audit_status().alias("verdict_before"), "verdict_after"
        ).agg(
            count("*").alias("row_count"), exact_sum("total_amount").alias("total_sum")
        )


def rebuild_with_rules(warehouse: Warehouse, rules: Rules) -> RuleChangeReport:
    """Rebuild Silver and Gold from the stored Bronze using ``rules``, with the usual quality gates.

    RAW and Bronze are not written. Only the rejected records of the old audit are snapshotted, since
    every other status can be derived from the duplicate rank.
    """
    warehouse.recover()
    rejected = warehouse.read_or_empty("silver_audit").filter(
        "rejection_reason IS NOT NULL"
    )
    rejected_before = materialized(
        rejected.select(*_RECORD_KEY, "rejection_reason"), "rejected-records"
    )
    return RuleChangeReport(
        build(warehouse, select=("silver", "gold"), rules=rules), rejected_before
    )
