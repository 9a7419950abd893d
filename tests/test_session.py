"""Tests for scratch paths, temporary config overrides and concurrent jobs."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import pytest

from tripstrata.session import cached, configured, run_concurrently, new_scratch_path


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path, second_path = (
        new_scratch_path(cluster_session, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith("hdfs:///shared/job-")


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert new_scratch_path(make_stub_session("local[8]", {}), "job")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", {}), "job")


def test_context_managers_restore_config_and_unpersist_on_exit(spark):
    original_conf = spark.conf.getAll
    with configured(spark, "spark.sql.shuffle.partitions", "3"), cached(
        spark.range(5)
    ) as df:
        assert df.is_cached
    assert spark.conf.getAll == original_conf and not df.is_cached


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    spark.sparkContext.setLocalProperty("owner", "monthly run")
    try:
        get_owner = partial(spark.sparkContext.getLocalProperty, "owner")
        assert run_concurrently(spark, [get_owner, get_owner]) == ["monthly run"] * 2
    finally:
        spark.sparkContext.setLocalProperty("owner", None)


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]
