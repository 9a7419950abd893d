"""Helpers for building test data and comparing Spark results with reference SQL."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.schemas import RAW_SCHEMA, TRIP_SCHEMA
from tripstrata.session import configured, create_session

LOAD_TIME = datetime(2025, 9, 5, 6, tzinfo=UTC)
# A session time zone in which 2025-03-09 02:30 does not exist.
DAYLIGHT_SAVING_ZONE = "spark.sql.session.timeZone", "America/Chicago"


def start_session(checkpoint_dir: Path) -> SparkSession:
    spark = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def run_concurrently(
    names: Iterable[str], func: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``func`` for each name in a thread pool, since one small query leaves most cores idle.

    Each future's ``result()`` raises its own error, so each name still passes or fails independently.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def make_trip(
    start: str | None = "2025-07-10 12:00", seconds: float | None = 600, **overrides
) -> dict:
    """Build a trip record with valid defaults, applying ``overrides`` to its raw columns."""
    pickup = datetime.fromisoformat(start) if start else None
    dropoff = (
        pickup + timedelta(seconds=seconds) if pickup and seconds is not None else None
    )
    record = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 20.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 1.0,
        "request_source": None,
    }
    return {**record, **overrides}


def month_file_path(month: str) -> str:
    return f"yellow/yellow_tripdata_{month}.parquet"


def make_raw_rows(
    month: str, records: Iterable[dict], hours_later: int = 0, path: str = ""
) -> list[dict]:
    """Build RAW rows by adding lineage columns to the records of one monthly file."""
    lineage = {
        "source_file": path or month_file_path(month),
        "loaded_at": LOAD_TIME + timedelta(hours=hours_later),
    }
    return [
        {**row, **lineage, "source_row_number": n}
        for n, row in enumerate(records, start=1)
    ]


def to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_raw_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, RAW_SCHEMA), RAW_SCHEMA)


def write_landing_file(
    landing_dir: Path, month: str, records: Sequence[dict] | pa.Table
) -> Path:
    """Write a monthly Parquet file to the landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    path = landing_dir / f"yellow_tripdata_{month}.parquet"
    pq.write_table(
        (
            records
            if isinstance(records, pa.Table)
            else to_arrow_table(records, TRIP_SCHEMA)
        ),
        path,
    )
    return path


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            db.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return db.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(left) == _column_types(right), set(_column_types(left)) ^ set(
        _column_types(right)
    )
    assert left.num_rows == right.num_rows
    for left_row, right_row in zip(
        _sorted_rows(left), _sorted_rows(right), strict=True
    ):
        assert left_row == right_row or all(
            map(_close, left_row, right_row)
        ), f"{left_row} != {right_row}"


def get_query_plan(frame: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``frame.explain(mode)`` as a string."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), mode
    )


def files_read(frame: DataFrame) -> int:
    """Execute the query and return the number of files scanned."""
    with configured(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        leaves.apply(index).metrics().get("numFiles") for index in range(leaves.size())
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@dataclass
class JobMetrics:
    """Shuffle writes and memory use in bytes. ``memory`` is the largest per-stage sum of task peaks."""

    shuffled: int = 0
    memory: int = 0


@contextmanager
def cost_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the batch and streaming jobs started in the block, populated when it exits."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = JobMetrics()

    def run_marker_job() -> int:
        group_id = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group_id, "marker")
        spark.range(1).collect()
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobIdsForGroup(group_id)[0]

    first_job = run_marker_job()
    yield metrics
    stages = {
        stage
        for job in range(first_job, run_marker_job())
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Long sessions soon evict skipped stages from the status store. They cost nothing, so ignore them.
    for stage in map(
        context.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stages)
    ):
        metrics.shuffled += stage.shuffleWriteBytes()
        metrics.memory = max(metrics.memory, stage.peakExecutionMemory())


def generate_trips(spark: SparkSession, count: int) -> DataFrame:
    """Generate RAW rows for one file and day: ``count`` distinct valid trips, one second apart."""
    offset_expr = "make_dt_interval(0, 0, 0, id)"
    overrides = {
        "tpep_pickup_datetime": f"tpep_pickup_datetime + {offset_expr}",
        "tpep_dropoff_datetime": f"tpep_dropoff_datetime + {offset_expr}",
        "source_row_number": "id + 1",
    }
    df = spark.range(count).crossJoin(
        make_raw_df(spark, make_raw_rows("2025-07", [make_trip()]))
    )
    return df.selectExpr(
        *(f"{overrides.get(name, name)} AS {name}" for name in RAW_SCHEMA.names)
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        doubles = [value for value in row if isinstance(value, float)]
        return repr([isinstance(value, float) or str(value) for value in row]), repr(
            doubles
        )

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
