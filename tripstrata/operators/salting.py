"""Salting and repartitioning helpers that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tripstrata.session import get_shuffle_partitions


def repartition_fixed(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition into a fixed number of partitions.

    Adaptive query execution sizes partitions by compressed bytes. Rows of a hot key are similar and
    compress very well, so it would otherwise coalesce a split key back into one task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df``, which has one row per join key. Both sides can be large.

    The salt is a hash of ``id_columns``, so it is stable across task retries. Lookup rows are
    replicated only to the salts that occur for their key, avoiding fan-out for unskewed keys.
    """
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*id_columns), lit(num_salts)))
    salted_keys = [*join_keys, "_salt"]
    replicated_df = (
        salted_df.select(*salted_keys).distinct().join(lookup_df, list(join_keys))
    )
    return (
        repartition_fixed(salted_df, salted_keys)
        .join(replicated_df.hint("merge"), salted_keys)
        .drop("_salt")
    )
