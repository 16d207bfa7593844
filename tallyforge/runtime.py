"""Spark session setup, the shared checkpoint directory, and helpers for running Spark jobs."""

import atexit
import math
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 8
TREE_FAN_IN = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once no DataFrame in this session references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse more plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, and a per-session class loader slows down compilation of all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "tallyforge", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def set_conf_if_missing(spark: SparkSession, key: str, value: int) -> None:
    """Set a config value for the rest of the session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may do without the setting. It gets a temporary
    folder of its own, which goes when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyforge-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for queries that write tables but have no output directory."""
    return f"{get_shared_dir(spark)}/tallyforge-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, which truncates lineage and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_rdd(rdd: RDD) -> RDD:
    """Eagerly checkpoint an RDD, like :func:`materialize`, preserving its partitioning."""
    get_shared_dir(SparkSession.active())
    rdd.checkpoint()
    rdd.count()
    return rdd


def ensure_min_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a materialized DataFrame by ``keys`` if it has fewer partitions than there are cores.

    Adaptive query execution coalesces partitions by size, which leaves too few for steps with a high per-row cost.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_df_from_columns(
    spark: SparkSession, columns: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small columnar data, such as a model. Uses Arrow, so reads start no Python task."""
    struct_type = to_struct_type(schema)
    arrow_table = pa.table(
        list(columns) or [[] for _ in struct_type], schema=to_arrow_schema(struct_type)
    )
    return spark.createDataFrame(arrow_table, struct_type)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples. See :func:`create_df_from_columns`."""
    return create_df_from_columns(spark, list(zip(*rows)), schema)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action on each item concurrently, so that short jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def map_partition_batches(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[T]]
) -> RDD:
    """Apply ``func`` to each partition's Arrow batches and return an RDD of the results, such as NumPy blocks.

    ``func`` should yield only a few objects. This avoids ``rows.rdd``, which creates a Python object per row.
    """

    def apply_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for item in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {"item": [pickle.dumps(item, pickle.HIGHEST_PROTOCOL)]}
            )

    return rows.mapInArrow(apply_and_serialize, "item binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to an iterator over each partition's groups.

    ``key`` must be a non-null integer column, and the caller must bound the group size. Unlike ``applyInArrow``,
    this lets one Arrow batch hold many small groups, and lets a task combine groups.
    """

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        slices, current_key = [], None
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            ):
                if slices and keys[start] != current_key:
                    yield pa.Table.from_batches(slices)
                    slices = []
                slices.append(batch[start:stop])
                current_key = keys[start]
        if slices:
            yield pa.Table.from_batches(slices)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(lambda batches: func(iter_groups(batches)), schema)
    )


def create_df_from_batches(batches: RDD, schema: str) -> DataFrame:
    """Create a DataFrame from an RDD of Arrow batches. This is the inverse of :func:`map_partition_batches`."""

    def deserialize(
        serialized_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pickle.loads(item.as_py())
            for batch in serialized_batches
            for item in batch["item"]
        )

    serialized_rdd = batches.map(
        lambda batch: (pickle.dumps(batch, pickle.HIGHEST_PROTOCOL),)
    )
    return serialized_rdd.toDF("item binary").mapInArrow(deserialize, schema)


def tree_reduce(partials: RDD, zero_value: T, merge: Callable[[T, T], T]) -> T:
    """Merge per-partition partial results in a tree that is deep enough to keep the fan-in of each merge small."""
    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), TREE_FAN_IN))
    if depth == 1:
        return reduce(merge, partials.collect(), zero_value)
    return partials.treeAggregate(zero_value, merge, merge, depth)
