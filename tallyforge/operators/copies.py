"""Deduplicate records with identical vectors before matching, then expand the results back to every record."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.joins import lookup_join, tiled_join
from tallyforge.runtime import materialize
from tallyforge.settings import BROADCAST_BYTES

BYTES_PER_SLOT = 64


@dataclass(frozen=True)
class Copies:
    """Groups of records with identical vectors within a catalog.

    ``distinct`` has one vector per group, with the group's smallest id, its size (``copies``) and a ``group_number``.
    ``members`` has one row per record. The two join on ``fingerprint``.
    """

    distinct: DataFrame
    members: DataFrame

    @classmethod
    def among(cls, vectors: DataFrame) -> "Copies":
        """Group duplicate ``vectors``. The input is read more than once, so it should be stored or materialized."""
        fingerprinted = vectors.selectExpr(
            "*", "unhex(sha2(concat(catalog_name, to_json(terms)), 256)) AS fingerprint"
        )
        unique, possible_duplicates = _split_unique_vectors(fingerprinted)
        grouped = possible_duplicates.groupBy("catalog_name", "fingerprint").agg(
            F.min("record_id").alias("record_id"),
            F.first("terms").alias("terms"),
            F.count("*").alias("copies"),
        )
        distinct = grouped.union(
            unique.selectExpr(
                "catalog_name", "fingerprint", "record_id", "terms", "1L AS copies"
            )
        )
        numbered = distinct.withColumn("group_number", F.monotonically_increasing_id())
        return cls(
            materialize(numbered),
            fingerprinted.select("catalog_name", "record_id", "fingerprint"),
        )

    def by_number(self) -> DataFrame:
        """Return the distinct vectors with ``group_number`` as a surrogate ``record_id``.

        The original ids may be too long to carry through a pairwise join.
        """
        return self.distinct.selectExpr(
            "catalog_name", "group_number AS record_id", "terms", "copies"
        )

    def largest_group(self) -> int:
        return self.distinct.agg(F.max("copies")).collect()[0][0] or 0

    def for_every_member(self, results: DataFrame, catalog_name: str) -> DataFrame:
        """Expand ``results``, which has at most one row per distinct ``record_id``, to the id of every group member."""
        groups = self.distinct.filter(F.col("catalog_name") == catalog_name).select(
            "record_id", "fingerprint", "copies"
        )
        group_results = materialize(groups.join(results, "record_id").drop("record_id"))
        return lookup_join(
            self._members(catalog_name), group_results, ["fingerprint"], uses="copies"
        ).select(*results.columns)

    def multiply_out(self, pairs: DataFrame, catalog_name: str) -> DataFrame:
        """Expand group-level ``pairs`` to one row per member id of the group in ``<catalog_name>_fingerprint``."""
        id_col = f"{catalog_name}_id"
        fingerprint_col = f"{catalog_name}_fingerprint"
        members = self._members(catalog_name).selectExpr(
            "record_id AS member", f"fingerprint AS {fingerprint_col}"
        )
        expanded = tiled_join(
            materialize(pairs), materialize(members), [fingerprint_col]
        )
        return expanded.withColumn(id_col, F.col("member")).select(
            *pairs.drop(fingerprint_col).columns
        )

    def _members(self, catalog_name: str) -> DataFrame:
        return self.members.filter(F.col("catalog_name") == catalog_name)


def _split_unique_vectors(vectors: DataFrame) -> list[DataFrame]:
    """Split vectors into those known to be unique and possible duplicates, shuffling only their hashes.

    Duplicate hashes are bucketed into few enough slots to always fit in a broadcast. A unique vector that collides
    with a duplicate's slot is a harmless false positive that only costs extra aggregation work.
    """
    num_slots = max(BROADCAST_BYTES.of(vectors.sparkSession) // BYTES_PER_SLOT, 1)
    vector_hash = F.xxhash64("catalog_name", "terms")
    duplicate_hashes = (
        vectors.groupBy(vector_hash.alias("hash")).count().filter("count > 1")
    )
    duplicate_slots = F.broadcast(
        materialize(
            duplicate_hashes.select(F.pmod("hash", num_slots).alias("slot")).distinct()
        )
    )
    return [
        vectors.join(
            duplicate_slots, F.pmod(vector_hash, num_slots) == F.col("slot"), how
        )
        for how in ("left_anti", "left_semi")
    ]
