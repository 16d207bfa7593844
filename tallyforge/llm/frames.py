"""Helpers for adding columns to DataFrames of any schema and passing Arrow data to NumPy in bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallyforge.runtime import to_struct_type, set_conf_if_missing

CHUNK_BYTES = 2 * 2**20
# A task holds several off-heap copies of each Arrow batch, which is expensive at Spark's default limit of 64 MB.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", 8 * 2**20
# Per-row overhead added to the text size, so that chunks of very short texts also stay small.
ROW_BYTES = 512


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty. Binary reaches Python even if it is not valid UTF-8."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the fields of ``row`` followed by ``added_cols``, which replace any fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def chunk_slices(sizes: pa.Array) -> Iterator[slice]:
    """Group consecutive rows of the given sizes into slices of about ``CHUNK_BYTES``. Rows are never split."""
    chunk_ids = np.cumsum(sizes.to_numpy().astype(np.int64) + ROW_BYTES) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (slice(start, stop) for start, stop in pairwise([*starts, len(chunk_ids)]))


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose ``text`` column is small enough for NumPy to process at once."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(pc.binary_length(batch["text"]))
    )


def map_text_column(
    df: DataFrame,
    column: str,
    schema: str,
    init_task: Callable[[], Callable[[list[bytes]], Sequence[Sequence]]],
) -> DataFrame:
    """Add the columns of ``schema``, computed from the bytes of a text column. Only that column is sent to Python.

    ``init_task`` runs once per task and returns the function that maps a list of texts to the new columns.
    """
    set_conf_if_missing(df.sparkSession, *ARROW_BATCH_BYTES_CONF)
    struct = to_struct_type(schema)
    fields = list(to_arrow_type(struct))

    @F.arrow_udf(struct)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = init_task()
        for texts in batches:
            for chunk in chunk_slices(pc.binary_length(texts)):
                columns = zip(convert(texts[chunk].to_pylist()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    # Wrap the UDF in a generator so it is evaluated only once, even if a downstream filter reads its result.
    return unpack_row(
        df.select(pack_row(), F.inline(F.array(compute(to_utf8_bytes(column))))),
        *struct.names
    )
