"""Test Hilbert curve indexing and sharding."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tripstrata.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    shard_bounds,
    write_shards,
)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_ranges_that_allow_data_skipping_on_either_dimension(
    spark, tmp_path
):
    df = spark.range(6001).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'site500', printf('site%03d', pmod(hash(id), 1000))) AS source",
        "if(id % 3 = 0, 1, exp(pmod(hash(id, 1), 1000) / 100)) AS size",
    )
    sharded_df = hilbert_shards(df, ["source", "size"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    actual = stored_df.toArrow().to_pandas().sort_values(["shard", "slot"])
    assert sorted(actual.doc_id) == list(range(6001))
    assert actual.curve_index.is_monotonic_increasing
    assert (actual.slot == actual.groupby("shard").cumcount()).all()

    bounds = shard_bounds(stored_df, ["source", "size"]).collect()
    assert sorted(shard.rows for shard in bounds) == [375] * 15 + [376]
    assert (
        sum(shard.min_source <= "site100" <= shard.max_source for shard in bounds) <= 6
    )
    assert sum(shard.min_size <= 5000 <= shard.max_size for shard in bounds) <= 6


def test_assigns_shard_and_slot_to_each_edge_case_row(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "length(text) AS size", "string(NULL) AS lang"
    )
    sharded_rows = hilbert_shards(docs, ["size", "lang"]).collect()
    assert len({row.shard for row in sharded_rows}) == len(EDGE_CASE_ROWS)
    assert {(row.slot, row.part, row.start) for row in sharded_rows} == {
        (0, "mine", "mine")
    }
    assert hilbert_shards(docs.limit(0), ["size"]).isEmpty()


def test_rejects_index_wider_than_63_bits(spark):
    with pytest.raises(ValueError, match="63 bits"):
        hilbert_shards(spark.range(1), ["id"] * 8)
