"""Distributed connected components over an edge list, without requiring a component to fit in one task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import map_groups, materialize

COMPONENTS_SCHEMA = "node bigint, component bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` rows, where ``component`` is the smallest reachable id. Root nodes are omitted.

    ``links`` is an edge list with two id columns. The edges are hashed into partitions of about ``links_per_task``,
    each partition is contracted to star graphs, and pointer jumping then redirects each edge to the smallest parent of
    its root. This repeats until the stars converge. Every iteration is checkpointed, as is the result.
    """
    links = materialize(
        links.toDF("node", "component").filter("node != component").distinct()
    )
    # Hash both endpoints at first, as a hub can have any number of edges. One contraction leaves at most one per partition.
    partition_keys = ["node", "component"]
    while True:
        num_partitions = max(math.ceil(links.count() / links_per_task), 1)
        partitioned = links.withColumn(
            "part", F.pmod(F.xxhash64(*partition_keys), F.lit(num_partitions))
        )
        stars = map_groups(
            partitioned,
            "part",
            lambda groups: map(_contract_edges, groups),
            COMPONENTS_SCHEMA,
        )
        if num_partitions == 1:
            return materialize(stars)
        stars = materialize(stars.distinct())
        parents = materialize(
            stars.groupBy("node").agg(
                F.min("component").alias("above"), F.count("*").alias("stars")
            )
        )
        grandparents = materialize(
            lookup_join(
                stars,
                parents.selectExpr("node AS component", "above"),
                ["component"],
                "left",
            )
        )
        if (
            grandparents.filter("above IS NOT NULL").isEmpty()
            and parents.filter("stars > 1").isEmpty()
        ):
            return stars
        links = grandparents.selectExpr(
            "node", "coalesce(above, component) AS component"
        )
        partition_keys = ["node"]


def _contract_edges(links: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([links["node"], links["component"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "component": nodes[parents[non_roots]]}
    )
