"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_edge_case_extract
from tests.support import DAYLIGHT_SAVING_ZONE, start_session
from tripstrata.extract import Extract
from tripstrata.plans.build import build
from tripstrata.session import WRITE_SETTINGS, configured, new_scratch_path
from tripstrata.sources import files
from tripstrata.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("scratch"))


@pytest.fixture
def untuned(spark: SparkSession) -> SparkSession:
    """Return a session with Spark's default write settings and automatic broadcast joins disabled."""
    session = spark.newSession()
    for key in ("spark.sql.parquet.compression.codec", *WRITE_SETTINGS):
        session.conf.unset(key)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def extract(request: pytest.FixtureRequest, data: Path, odd_extract: str) -> str:
    """Parametrize over the smallest generated extract and the handwritten edge-case extract."""
    return odd_extract if request.param == "odd" else str(data / "sf0.001")


@pytest.fixture(scope="session")
def ungated_warehouse(spark: SparkSession, extract: str) -> Warehouse:
    """Build all sixteen tables from the extract without enforcing data quality checks."""
    source = Extract(spark, extract)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.table("trips_raw").overwrite(source.read("trips_raw"))
    build(warehouse, source.lookups(), checked=False)
    return warehouse


@pytest.fixture
def daylight_saving_zone(spark: SparkSession) -> Iterator[None]:
    with configured(spark, *DAYLIGHT_SAVING_ZONE):
        yield


@pytest.fixture
def stop_publishing():
    """Return a context manager that fails the job once it has made ``after`` table commits.

    The failure occurs after the next commit's files are staged, but before any is moved into place.
    """

    @contextmanager
    def inject_failure(after: int) -> Iterator[None]:
        call_counter = count()
        original_write = files.write_new_text

        def write_or_fail(*args) -> None:
            if next(call_counter) >= after:
                raise InterruptedError("stopped by the test")
            original_write(*args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="by the test"
        ):
            patch.setattr(files, "write_new_text", write_or_fail)
            yield

    return inject_failure
