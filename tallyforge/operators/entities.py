"""Entity resolution across two catalogs, where each entity is a connected component of the match graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.components import connected_components
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.linkage import Corpus, percent_bin, split_by_catalog
from tallyforge.operators.similarity import PAIR_KEY, find_similar_pairs
from tallyforge.operators.tfidf import RECORD_KEY
from tallyforge.runtime import materialize
from tallyforge.sources.readers import FEED, SHOP

QUALIFIED_ID_SQL = "concat(catalog_name, ':', record_id)"


def resolve_entities(corpus: Corpus, threshold_pct: int) -> DataFrame:
    """Return every record with its ``entity_id`` and the entity's ``shop_records`` and ``feed_records`` counts.

    A match is a candidate pair that meets the threshold. An entity's id is the smallest ``<catalog>:<id>`` among its
    records, and an unmatched record forms a singleton entity. Duplicates have the same matches, so each duplicate
    group is a single graph node regardless of its size.
    """
    nodes = corpus.copies.distinct.withColumnRenamed("group_number", "node")
    components = connected_components(
        _build_match_edges(corpus.copies.by_number(), threshold_pct)
    )
    components_with_roots = components.union(
        components.select("component", "component").distinct()
    )
    groups = materialize(nodes.drop("terms").join(components_with_roots, "node"))
    entities = groups.groupBy("component").agg(
        F.expr(f"min({QUALIFIED_ID_SQL}) AS entity_id"),
        *(
            F.expr(f"sum(IF(catalog_name = '{side}', copies, 0)) AS {side}_records")
            for side in (SHOP, FEED)
        ),
    )
    group_entities = materialize(
        lookup_join(groups, materialize(entities), ["component"]).drop(
            *RECORD_KEY, "node", "component"
        )
    )
    members = lookup_join(corpus.copies.members, group_entities, ["fingerprint"])
    all_records = corpus.tokenized.select(*RECORD_KEY).join(members, RECORD_KEY, "left")
    return all_records.selectExpr(
        *RECORD_KEY,
        f"coalesce(entity_id, {QUALIFIED_ID_SQL}) AS entity_id",
        *(
            f"coalesce({side}_records, bigint(catalog_name = '{side}')) AS {side}_records"
            for side in (SHOP, FEED)
        ),
    )


def _build_match_edges(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Build an edge list with the same connectivity as the candidate pairs that meet the threshold."""
    if threshold_pct > 0:
        pairs = find_similar_pairs(*split_by_catalog(nodes), threshold_pct / 100)
        return pairs.filter(percent_bin() >= threshold_pct).select(*PAIR_KEY)
    # Every candidate matches, so all nodes with a shared token are in one component. A star graph per token connects
    # them without generating all pairs.
    postings = nodes.selectExpr("record_id AS node", "explode(terms.token) AS token")
    hubs = materialize(
        postings.groupBy("token").agg(
            F.min("node").alias("hub"), F.count("*").alias("holders")
        )
    )
    return lookup_join(postings, hubs, ["token"], uses="holders").select("node", "hub")
