"""Token-level explanations of which tokens raise or lower the similarity of a shop record and a feed record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions import arrays
from tallyforge.operators import tfidf
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.linkage import split_by_catalog
from tallyforge.operators.similarity import PAIR_KEY, SIDES
from tallyforge.operators.tfidf import RECORD_KEY
from tallyforge.runtime import materialize
from tallyforge.sources.readers import FEED, SHOP


def explain_pairs(
    pairs: DataFrame, tokenized: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each pair's ``shared_tokens``, their ``contributions`` to the ``similarity``, and its unshared tokens.

    All arrays are untruncated and sorted by token. An id without a record has no tokens, and its ``shop_known`` or
    ``feed_known`` flag is false. All three inputs are read more than once; weights are computed only for the records
    referenced by a pair.
    """
    pairs_with_weights = pairs.select(*PAIR_KEY)
    for side, records in zip(
        SIDES, split_by_catalog(_build_unit_weight_maps(pairs, tokenized, frequencies))
    ):
        unit_weights = records.selectExpr(
            f"record_id AS {side}_id", f"units AS {side}_units"
        )
        pairs_with_weights = lookup_join(
            pairs_with_weights, unit_weights, [f"{side}_id"], "left"
        )
    terms_sql = "map_zip_with(nvl(shop_units, map()), nvl(feed_units, map()), (token, a, b) -> struct(token, a, b))"
    pairs_with_terms = pairs_with_weights.withColumn(
        "terms",
        arrays.with_pushdown_barrier(F.expr(f"sort_array(map_values({terms_sql}))")),
    )
    contributions = F.expr("array_compact(transform(terms, term -> term.a * term.b))")
    return pairs_with_terms.select(
        *PAIR_KEY,
        *(F.col(f"{side}_units").isNotNull().alias(f"{side}_known") for side in SIDES),
        arrays.total(contributions).alias("similarity"),
        F.expr(
            "filter(terms, term -> term.a * term.b IS NOT NULL).token AS shared_tokens"
        ),
        contributions.alias("contributions"),
        F.expr("filter(terms, term -> term.b IS NULL).token AS shop_only"),
        F.expr("filter(terms, term -> term.a IS NULL).token AS feed_only"),
    )


def _build_unit_weight_maps(
    pairs: DataFrame, tokenized: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each record referenced by a pair with ``units``, a map from each token to its normalized TF-IDF weight."""
    ids = pairs.selectExpr(
        f"stack(2, '{SHOP}', shop_id, '{FEED}', feed_id) AS (catalog_name, record_id)"
    ).distinct()
    referenced_records = materialize(tokenized.join(ids, RECORD_KEY, "left_semi"))
    entries = F.expr("collect_list(struct(token, weight / record_norm)) AS entries")
    weighted = referenced_records.join(
        tfidf.weights(referenced_records, frequencies)
        .groupBy(*RECORD_KEY)
        .agg(entries),
        RECORD_KEY,
        "left",
    )
    return materialize(
        weighted.selectExpr(
            *RECORD_KEY, "nvl(map_from_entries(entries), map()) AS units"
        )
    )
