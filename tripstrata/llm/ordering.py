"""Global row numbers and cumulative sums without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tripstrata.session import materialized
from tripstrata.sources.literals import create_local_df

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def with_positions(
    df: DataFrame,
    sort_cols: Sequence[str],
    output_col: str,
    weight_col: str | None = None,
) -> tuple[DataFrame, int]:
    """Add a zero-based row index, or the exclusive prefix sum of ``weight_col``; also return the total.

    Rows are range-partitioned, sorted and materialized so that partition boundaries stay fixed. Only
    one sum per partition is collected to the driver. Sorting reads ``df`` twice, so materialize it
    first if it is expensive to compute.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialized(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "sorted"
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS)
    if weight_col:
        local_offset = F.sum(weight_col).over(
            Window.partitionBy(partition_id).orderBy(output_col)
        ) - col(weight_col)
    else:
        local_offset = col(output_col) % (1 << _ROW_INDEX_BITS)

    totals = dict(
        sorted(
            indexed_df.groupBy(partition_id).agg(F.sum(weight_col or lit(1))).collect()
        )
    )
    partition_starts = zip(totals, accumulate(totals.values(), initial=0), strict=False)
    offsets = create_local_df(
        df.sparkSession, partition_starts, "part long, start long"
    )
    joined_df = indexed_df.join(broadcast(offsets), partition_id == offsets["part"])
    other_cols = [
        indexed_df[f"`{column}`"]
        for column in indexed_df.columns
        if column != output_col
    ]
    return joined_df.select(
        *other_cols, (offsets["start"] + local_offset).alias(output_col)
    ), sum(totals.values())
