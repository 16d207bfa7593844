"""Parquet tables with atomic replace, append and upsert, so an interrupted write never exposes partial results.

Every write goes to a new ``commit=<number>-<label>`` directory, which holds its metadata in ``_layout.json`` and
becomes visible once Spark writes the ``_SUCCESS`` marker. A table consists of its latest full commit plus all later
commits, where a merged commit supersedes those it was compacted from. Files are never overwritten or deleted.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.operators.ordering import latest_per_key
from tallyforge.runtime import to_struct_type, map_concurrently, create_df_from_rows
from tallyforge.sources import files

FULL, MERGED_FROM = "full", "merged-from-"
COMMIT_NUMBER_WIDTH = 10
LAYOUT_FILE = "_layout.json"
MAX_LAYOUT_BYTES = 2**24
# Compaction treats commits below the small threshold as equal in size, and skips appended ones above the large one.
SMALL_COMMIT_BYTES = 2**16
LARGE_COMMIT_BYTES = 2**30


class Commit(NamedTuple):
    number: int
    label: str
    path: str

    @property
    def covers_from(self) -> int:
        """The number of the oldest commit that this commit covers."""
        if self.label.startswith(MERGED_FROM):
            return int(self.label.removeprefix(MERGED_FROM))
        return 0 if self.label == FULL else self.number


@dataclass
class Table:
    """A Parquet table at ``path``. Supports only one writer at a time.

    ``schema`` allows reading the table before its first write. A table with ``keys`` is deduplicated on read, keeping
    the row with the highest ``newest_by`` value per key (by default, the latest commit). ``shown_if`` is a SQL
    predicate that selects the visible rows, and ``hidden`` lists stored columns to drop on read. These options are
    stored with each commit, so readers need only the path.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    newest_by: str = "commit"
    shown_if: str = "true"
    hidden: Sequence[str] = ()
    compact_after: int = 16

    def read(self, everything: bool = False) -> DataFrame:
        """Return a snapshot that is unaffected by later commits. ``everything`` includes hidden rows and columns."""
        if commits := list(self._current(self._list_commits())):
            return self._read(commits, everything)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return create_df_from_rows(self.spark, [], self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        return self._read([self._write(df, FULL)])

    def append(self, df: DataFrame, delivery: str) -> bool:
        """Append ``df`` and return whether it was written.

        ``delivery`` is an idempotency key: the write is skipped if it has been committed since the last replace.
        """
        if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
            raise ValueError(
                f"A delivery is named by letters, digits, '_', '.' and '-', not {delivery!r}."
            )
        label = f"delivery-{delivery}"
        relevant_commits = (
            commit
            for commit in self._history
            if commit.label in (label, FULL) and self._is_finished(commit)
        )
        if next((commit.label for commit in relevant_commits), None) == label:
            return False
        self._write(df, label)
        self._merge_newest()
        return True

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which must be unique by key. This operation is idempotent."""
        if not self.keys:
            raise ValueError("Only a table with keys can be upserted.")
        self._write(df, "upsert")
        self._merge_newest()

    def compact(self) -> None:
        """Compact the table into a single commit, so that reads no longer have to merge several."""
        self._merge(list(self._current(self._history)))

    def superseded(self) -> list[str]:
        """Return the directories of obsolete commits, which a retention job may delete.

        A delivery's directory is also what makes its append idempotent, so keep it while the delivery may be retried.
        """
        commits = list(self._list_commits())
        active_commits = set(self._current(commits))
        latest_number = max((commit.number for commit in active_commits), default=0)
        return [
            commit.path
            for commit in commits
            if commit not in active_commits and commit.number < latest_number
        ]

    def _merge_newest(self) -> None:
        """Compact the newest commits, stopping at a much larger one to limit write amplification."""
        commits = list(islice(self._current(self._history), self.compact_after + 1))
        commits_to_merge, total_bytes = [], 0
        for commit in commits if len(commits) > self.compact_after else ():
            size_bytes = max(
                files.get_dir_size_bytes(self.spark, commit.path), SMALL_COMMIT_BYTES
            )
            if (len(commits_to_merge) > 1 and size_bytes > 2 * total_bytes) or (
                size_bytes > LARGE_COMMIT_BYTES and not self.keys
            ):
                break
            commits_to_merge.append(commit)
            total_bytes += size_bytes
        self._merge(commits_to_merge)

    def _merge(self, commits: Sequence[Commit]) -> None:
        if len(commits) > 1:
            self._write(
                self._read(commits, everything=True),
                f"{MERGED_FROM}{commits[-1].covers_from}",
            )

    def _read(self, commits: Sequence[Commit], everything: bool = False) -> DataFrame:
        layout = json.loads(
            files.read_first_bytes(
                self.spark, f"{commits[0].path}/{LAYOUT_FILE}", MAX_LAYOUT_BYTES
            )
        )
        schema = StructType.fromJson(layout["schema"])
        reader = self.spark.read.option("basePath", self.path).schema(
            StructType(list(schema)).add("commit", "string")
        )
        df = reader.parquet(*(commit.path for commit in commits))
        if layout["keys"] and len(commits) > 1:
            # A key never moves between partitions, and grouping by the partition columns enables partition pruning.
            dedup_keys = list(dict.fromkeys(layout["partition_by"] + layout["keys"]))
            df = latest_per_key(df, dedup_keys, layout["newest_by"])
        df = df.select(schema.names)
        return (
            df if everything else df.filter(layout["shown_if"]).drop(*layout["hidden"])
        )

    def _write(self, df: DataFrame, label: str) -> Commit:
        number = self._history[0].number + 1 if self._history else 1
        commit = Commit(
            number,
            label,
            f"{self.path}/commit={number:0{COMMIT_NUMBER_WIDTH}d}-{label}",
        )
        self._history.insert(0, commit)
        layout = {
            name: getattr(self, name)
            for name in ("partition_by", "keys", "newest_by", "shown_if", "hidden")
        }
        layout["schema"] = to_struct_type(self.schema or df.schema).jsonValue()
        files.write_new_file(
            self.spark, f"{commit.path}/{LAYOUT_FILE}", json.dumps(layout).encode()
        )
        # Coalesce driver-local data, such as a model or summary, to avoid writing one small file per core.
        df = df.coalesce(1) if df.isLocal() else df
        writer = df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(commit.path)
        return commit

    @cached_property
    def _history(self) -> list[Commit]:
        """All commits, newest first. The single writer lists them once, then keeps the cached list up to date."""
        return list(self._list_commits())

    def _list_commits(self) -> Iterator[Commit]:
        for path in files.last_to_first(
            self.spark, f"{self.path}/commit={'?' * COMMIT_NUMBER_WIDTH}-*"
        ):
            number, _, label = path.rpartition("/commit=")[2].partition("-")
            yield Commit(int(number), label, path)

    def _is_finished(self, commit: Commit) -> bool:
        return files.exists(self.spark, f"{commit.path}/_SUCCESS")

    def _current(self, commits: Iterable[Commit]) -> Iterator[Commit]:
        covered_from = None
        for commit in commits:
            if (
                covered_from is None or commit.number < covered_from
            ) and self._is_finished(commit):
                yield commit
                if (covered_from := commit.covers_from) <= 1:
                    return


def write_tables(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Concurrently replace the table ``<output_dir>/<name>`` for each entry and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark,
        lambda name: Table(spark, f"{output_dir}/{name}").replace(tables[name]),
        tables,
    )
    return dict(zip(tables, stored_dfs))


def read_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` that a batch or streaming job wrote to ``output_dir``."""
    return Table(spark, f"{output_dir}/{name}").read()
