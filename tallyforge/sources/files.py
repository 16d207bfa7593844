"""Helpers for listing paths and for reading and writing small files on any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    """Return the file statuses matching a Hadoop glob, sorted by name. Each is fetched lazily from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_statuses(spark, pattern)) > 0


def last_to_first(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the matching paths in descending order. Stopping early avoids fetching the rest."""
    return (
        status.getPath().toString()
        for status in reversed(_glob_statuses(spark, pattern))
    )


def is_file(spark: SparkSession, path: str) -> bool:
    statuses = _glob_statuses(spark, path)
    return len(statuses) == 1 and statuses[0].isFile()


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Recursively find the first non-empty file under the matching paths. Like Spark, skip marker and hidden files."""
    fs, _ = _resolve_hadoop_path(spark, pattern)

    def search(statuses: Sequence) -> str | None:
        for status in statuses:
            name = status.getPath().getName()
            if name.startswith((".", "_")) and "=" not in name:
                continue
            if status.isFile() and status.getLen():
                return status.getPath().toString()
            if status.isDirectory() and (
                file_path := search(fs.listStatus(status.getPath()))
            ):
                return file_path
        return None

    return search(_glob_statuses(spark, pattern))


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(length))


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def get_dir_size_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the input file size of a DataFrame that comes directly from a reader, reusing its file listing."""
    return int(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
