"""Ingestion auditing: line counts by parse status and samples of rejected lines."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyforge.runtime import map_concurrently, create_df_from_rows
from tallyforge.sources.formats import HEADER, REJECTED, VALID, get_rejected_rows

REJECT_SAMPLE_SIZE = 10
NUM_REJECT_SLOTS = 64

COUNTS_SCHEMA = """table_name string, lines_read bigint, valid_lines bigint, header_lines bigint, rejected_lines bigint,
    first_rejects array<bigint>"""
FIRST_REJECTS_SCHEMA = "table_name string, line_id bigint, line string"


class RejectedLinesError(ValueError):
    """Raised when a strict load encounters a malformed line."""


@dataclass(frozen=True)
class AuditResult:
    """``counts`` has one row per input, including empty inputs; ``first_rejects`` holds the earliest rejected lines."""

    counts: DataFrame
    first_rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"audit": self.counts, "first_rejects": self.first_rejects}


def _reject_slot() -> Column:
    return F.pmod(F.xxhash64("line_id"), F.lit(NUM_REJECT_SLOTS))


def with_reject_slot(parsed: DataFrame) -> DataFrame:
    """Add a hash bucket (``slot``) and the line id (``reject_id``) to rejected lines; both are null for other lines.

    Aggregating by slot bounds the rows per task regardless of the number of rejects, and each slot's minimum and
    maximum id help locate the earliest rejects.
    """
    is_reject = F.col("status") == REJECTED
    return parsed.withColumns(
        {
            "slot": F.when(is_reject, _reject_slot()),
            "reject_id": F.when(is_reject, F.col("line_id")),
        }
    )


def reject_range_aggregates() -> list[Column]:
    """Return the aggregates that :func:`build_audit_from_counts` requires in addition to the count."""
    return [
        F.min("reject_id").alias("first_reject"),
        F.max("reject_id").alias("last_reject"),
    ]


def audit_lines(
    inputs: Mapping[str, DataFrame], sample_sizes: Mapping[str, int] | None = None
) -> AuditResult:
    """Count the lines of each parsed input by status and fetch its first rejects.

    ``sample_sizes`` overrides the number of rejects listed, keyed by input name.
    """
    tagged_inputs = (
        with_reject_slot(parsed).select(
            F.lit(name).alias("table_name"), "status", "slot", "reject_id"
        )
        for name, parsed in inputs.items()
    )
    grouped = reduce(DataFrame.union, tagged_inputs).groupBy(
        "table_name", "status", "slot"
    )
    return build_audit_from_counts(
        grouped.agg(F.count("*").alias("count"), *reject_range_aggregates()),
        inputs,
        sample_sizes,
    )


def _fetch_first_rejects(
    name: str, parsed: DataFrame, slots: list[Row], k: int
) -> DataFrame:
    """Fetch the ``k`` earliest rejects.

    They must be in the ``k`` slots with the lowest minimum ids, so few lines need to be reparsed.
    """
    earliest_slots = sorted(slots, key=lambda slot: slot.first_reject)[:k]
    predicate = F.lit(False)
    if earliest_slots:
        max_line_id = (
            earliest_slots[-1].first_reject
            if len(earliest_slots) == k
            else max(slot.last_reject for slot in earliest_slots)
        )
        predicate = F.col("line_id").between(
            earliest_slots[0].first_reject, max_line_id
        ) & _reject_slot().isin([row.slot for row in earliest_slots])
    first_rejects = (
        get_rejected_rows(parsed.filter(predicate)).orderBy("line_id").limit(k)
    )
    return first_rejects.select(F.lit(name).alias("table_name"), "line_id", "line")


def build_audit_from_counts(
    slot_counts: DataFrame,
    inputs: Mapping[str, DataFrame],
    sample_sizes: Mapping[str, int] | None = None,
) -> AuditResult:
    """Build the audit of parsed ``inputs`` from line counts aggregated by ``table_name``, ``status`` and ``slot``."""
    spark = slot_counts.sparkSession
    count_rows = slot_counts.collect()
    samples = []
    for name, parsed in inputs.items():
        slots = [
            row
            for row in count_rows
            if row.table_name == name and row.first_reject is not None
        ]
        samples.append(
            _fetch_first_rejects(
                name, parsed, slots, (sample_sizes or {}).get(name, REJECT_SAMPLE_SIZE)
            )
        )
    rejected_lines = [
        line
        for sample in map_concurrently(spark, lambda df: df.collect(), samples)
        for line in sample
    ]

    def summarize_input(name: str) -> tuple:
        table_rows = [row for row in count_rows if row.table_name == name]
        counts = [
            sum(row["count"] for row in table_rows if row.status == status)
            for status in (VALID, HEADER, REJECTED)
        ]
        return (
            name,
            sum(counts),
            *counts,
            [line.line_id for line in rejected_lines if line.table_name == name],
        )

    return AuditResult(
        create_df_from_rows(spark, map(summarize_input, inputs), COUNTS_SCHEMA),
        create_df_from_rows(spark, rejected_lines, FIRST_REJECTS_SCHEMA),
    )


def require_no_rejects(parsed: DataFrame) -> None:
    """Raise :class:`RejectedLinesError` for the first rejected line, if there is one."""
    rejects = (
        get_rejected_rows(parsed).orderBy("line_id").select("line_id", "line").take(1)
    )
    if rejects:
        raise RejectedLinesError(
            f"Line {rejects[0].line_id} does not have the expected format: {rejects[0].line!r}"
        )
