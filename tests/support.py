"""Helpers for building small test inputs and comparing results."""

import hashlib
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyforge.runtime import create_df_from_rows

LINE_SCHEMA = pa.schema({"line_id": pa.int64(), "line": pa.string()})
LINE_TABLES = [
    "song_lines",
    "ad_lines",
    "rating_lines",
    "new_rating_lines",
    "movie_lines",
    "shop_catalog",
    "feed_catalog",
    "gold_lines",
    "pixel_lines",
]
SCHEMAS = {
    "access_log": pa.schema(
        {"line_id": pa.int64(), "server": pa.string(), "line": pa.string()}
    ),
    **dict.fromkeys(LINE_TABLES, LINE_SCHEMA),
    "stop_words": pa.schema({"word": pa.string()}),
    "aggregation_weights": pa.schema(
        {"out_index": pa.int32(), "sample_index": pa.int32(), "weight": pa.float64()}
    ),
}


def write_data_dir(data_dir: Path, **tables: Sequence) -> str:
    """Write every table to ``data_dir`` as Parquet. Lines get non-contiguous IDs and are stored in reverse order."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        if "line" in schema.names:
            rows = [
                {"line_id": 3 * k + 1, "server": f"web{k % 3}", "line": line}
                for k, line in enumerate(rows)
            ][::-1]
        else:
            rows = [
                dict(zip(schema.names, row if isinstance(row, tuple) else (row,)))
                for row in rows
            ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return create_df_from_rows(
        spark, enumerate(lines, start=1), "line_id bigint, line string"
    )


def read_table_lines(data_dir: str, name: str) -> list[str]:
    """Return a table's lines ordered by ``line_id``, with nulls as empty strings to match a text file."""
    return [
        line or ""
        for line in pq.read_table(f"{data_dir}/{name}.parquet")
        .sort_by("line_id")["line"]
        .to_pylist()
    ]


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    """Assert that rows match in any order. Floats may differ by 1e-9 (relative) or ``tolerance`` (absolute)."""
    dtypes = [dtype for _, dtype in actual.dtypes]
    sort_indices = sorted(range(len(dtypes)), key=lambda k: "double" in dtypes[k])

    def sort_key(row: Sequence) -> list:
        return [(row[k] is not None, row[k]) for k in sort_indices]

    actual_rows = sorted(collect_tuples(actual), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _close(
            left, right, tolerance
        ), f"{str(left)[:400]} != {str(right)[:400]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-12
) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_tuples(expected), tolerance)


def get_expected_split(
    key: int | str, seed: int = 42, thresholds: tuple[float, float] = (0.8, 0.9)
) -> str:
    hash_fraction = (
        int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32
    )
    return (
        "train"
        if hash_fraction < thresholds[0]
        else "validation" if hash_fraction < thresholds[1] else "test"
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class ExecutionMetrics:
    """Executed physical plans (including writes and checkpoints), shuffle write bytes and task result bytes."""

    plans: list[str] = field(default_factory=list)
    shuffled_bytes: int = 0
    result_bytes: int = 0


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture execution metrics for the ``with`` block. They are populated from the Spark event log on exit."""
    metrics = ExecutionMetrics()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    with next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")).open(
        "rb"
    ) as event_log:
        listener_bus.waitUntilEmpty()
        event_log.seek(0, os.SEEK_END)
        yield metrics
        listener_bus.waitUntilEmpty()
        for event in (
            json.loads(line)
            for line in event_log
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ):
            if "physicalPlanDescription" in event:
                metrics.plans.append(event["physicalPlanDescription"])
            if "Task Metrics" in event:
                metrics.shuffled_bytes += event["Task Metrics"][
                    "Shuffle Write Metrics"
                ]["Shuffle Bytes Written"]
                metrics.result_bytes += event["Task Metrics"]["Result Size"]


def name_of(value) -> str:
    """Return a short pytest ID for a query function or its SQL string."""
    return getattr(value, "__name__", "sql")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
