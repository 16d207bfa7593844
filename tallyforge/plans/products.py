"""Entity resolution between a shop catalog and a product feed, using TF-IDF cosine similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import candidates, linkage, matcher, tfidf
from tallyforge.operators.audit import AuditResult, audit_lines
from tallyforge.operators.entities import resolve_entities
from tallyforge.operators.linkage import Corpus, percent_bin, split_by_catalog
from tallyforge.operators.pair_review import explain_pairs
from tallyforge.operators.similarity import PAIR_KEY
from tallyforge.operators.tfidf import RECORD_KEY
from tallyforge.runtime import (
    materialize,
    run_concurrently,
    make_scratch_path,
    create_df_from_rows,
)
from tallyforge.sources import readers
from tallyforge.sources.files import get_table_path
from tallyforge.sources.formats import GOLD_HEADER, get_valid_rows, parse_gold_pairs
from tallyforge.sources.lines import read_lines, read_words
from tallyforge.sources.tables import write_tables


def evaluate_matching(
    spark: SparkSession,
    shop: str,
    feed: str,
    stop_words: str,
    gold: str,
    output: str,
    gold_header: str = GOLD_HEADER,
) -> dict[str, DataFrame]:
    """Write the precision, recall and F-measure of matching two catalogs at each similarity threshold."""
    listings_df = readers.parse_catalogs(spark, shop, feed)
    parsed_gold_df = parse_gold_pairs(read_lines(spark, gold), gold_header)
    corpus, audit = run_concurrently(
        spark,
        lambda: Corpus.of(
            readers.get_latest_records(listings_df), read_words(spark, stop_words)
        ),
        lambda: _audit_catalogs(listings_df, gold_lines=parsed_gold_df),
    )
    histogram_df = linkage.score_histogram(
        corpus, readers.deduplicate_gold_pairs(parsed_gold_df)
    )
    counts_df = histogram_df.selectExpr(
        "sum(candidates) AS candidates", "sum(gold) AS gold_pairs"
    ).withColumns(
        {
            "records": corpus.tokenized.groupBy().count().scalar(),
            "tokens": corpus.frequencies.groupBy().count().scalar(),
        }
    )
    tables = {
        "thresholds": linkage.threshold_report(histogram_df),
        "score_histogram": histogram_df,
        "sizes": counts_df,
    }
    return write_tables(output, tables | audit.tables())


def link_catalogs(
    spark: SparkSession,
    shop: str,
    feed: str,
    stop_words: str,
    gold: str,
    output: str,
    gold_header: str = GOLD_HEADER,
) -> dict[str, DataFrame]:
    """Tune the threshold on the gold pairs, and write the ``links`` that meet it and all ``outcomes`` for review."""
    corpus, gold_pairs_df = run_concurrently(
        spark,
        lambda: Corpus.of(
            readers.read_catalogs(spark, shop, feed), read_words(spark, stop_words)
        ),
        lambda: materialize(readers.read_gold_pairs(spark, gold, gold_header)),
    )
    threshold = linkage.best_threshold(
        linkage.threshold_report(linkage.score_histogram(corpus, gold_pairs_df))
    )
    tables = write_tables(
        output, {"outcomes": linkage.label_links(corpus, gold_pairs_df, threshold)}
    )
    links_df = tables["outcomes"].filter("outcome != 'false_neg'").drop("outcome")
    return tables | write_tables(output, {"links": links_df})


def merge_catalogs(
    spark: SparkSession,
    shop: str,
    feed: str,
    stop_words: str,
    gold: str,
    output: str,
    gold_header: str = GOLD_HEADER,
) -> dict[str, DataFrame]:
    """Write every record of both catalogs with an entity ID shared by all records of the same product.

    Records are linked at the similarity threshold that scores best on the gold pairs. Gold pairs are used only for
    tuning and are not linked automatically.
    """
    listings_df = readers.parse_catalogs(spark, shop, feed)
    parsed_gold_df = parse_gold_pairs(read_lines(spark, gold), gold_header)
    corpus, audit = run_concurrently(
        spark,
        lambda: Corpus.of(
            readers.get_latest_records(listings_df), read_words(spark, stop_words)
        ),
        lambda: _audit_catalogs(listings_df, gold_lines=parsed_gold_df),
    )
    report_df = linkage.threshold_report(
        linkage.score_histogram(corpus, readers.deduplicate_gold_pairs(parsed_gold_df))
    )
    best_threshold_pct = linkage.best_threshold(report_df)
    tables = {
        "entities": resolve_entities(corpus, best_threshold_pct),
        "threshold": report_df.filter(F.col("threshold_pct") == best_threshold_pct),
    }
    return write_tables(output, tables | audit.tables())


def learn_matcher(
    spark: SparkSession,
    shop: str,
    feed: str,
    stop_words: str,
    gold: str,
    output: str,
    gold_header: str = GOLD_HEADER,
) -> dict[str, DataFrame]:
    """Link two catalogs with a classifier trained on gold pairs, using text, title, manufacturer and price features.

    The model is fitted on the training pairs and its cutoff is tuned on the validation pairs. ``test_measures``
    compares it with the similarity-threshold baseline on the test pairs.
    """
    listings_df = readers.parse_catalogs(spark, shop, feed, detailed=True)
    stop_words_df = read_words(spark, stop_words)
    parsed_gold_df = parse_gold_pairs(read_lines(spark, gold), gold_header)
    records_df, gold_pairs_df, audit = run_concurrently(
        spark,
        lambda: materialize(
            readers.get_latest_records(listings_df, "title", "manufacturer", "price")
        ),
        lambda: materialize(readers.deduplicate_gold_pairs(parsed_gold_df)),
        lambda: _audit_catalogs(listings_df, gold_lines=parsed_gold_df),
    )
    corpus = Corpus.of(records_df.select(*RECORD_KEY, "record_text"), stop_words_df)
    pair_features_df = materialize(
        matcher.compare_candidates(
            corpus, matcher.extract_attributes(records_df, stop_words_df), gold_pairs_df
        )
    )
    model = matcher.fit_matcher(pair_features_df)
    scored_df = pair_features_df.withColumn("probability", model.probability())
    cutoff_pct, test_metrics_df = matcher.evaluate_matcher(scored_df, gold_pairs_df)
    is_linked = (percent_bin("probability") >= cutoff_pct).alias("linked")
    tables = write_tables(
        output,
        {
            "candidates": scored_df.select(
                *PAIR_KEY, "split_name", "similarity", "probability", is_linked
            ),
            "matcher_weights": model.to_table(spark),
            "cutoff": create_df_from_rows(
                spark, [(cutoff_pct / 100,)], "cutoff double"
            ),
            "test_measures": test_metrics_df,
            **audit.tables(),
        },
    )
    return tables | write_tables(
        output, {"links": tables["candidates"].filter("linked").drop("linked")}
    )


def review_pairs(
    spark: SparkSession,
    shop: str,
    feed: str,
    stop_words: str,
    pairs: str,
    output: str,
    header: str = GOLD_HEADER,
) -> dict[str, DataFrame]:
    """Write the tokens that raise and lower the cosine similarity of each ID pair in the CSV at ``pairs``."""
    listings_df = readers.parse_catalogs(spark, shop, feed)
    parsed_pairs_df = parse_gold_pairs(read_lines(spark, pairs), header)
    tokenized_df, distinct_pairs_df, audit = run_concurrently(
        spark,
        lambda: materialize(
            tfidf.with_tokens(
                readers.get_latest_records(listings_df), read_words(spark, stop_words)
            )
        ),
        lambda: materialize(readers.deduplicate_gold_pairs(parsed_pairs_df)),
        lambda: _audit_catalogs(listings_df, pair_lines=parsed_pairs_df),
    )
    explanations_df = explain_pairs(
        distinct_pairs_df,
        tokenized_df,
        materialize(tfidf.document_frequencies(tokenized_df)),
    )
    return write_tables(output, {"pair_reviews": explanations_df} | audit.tables())


def score_named_pairs(
    spark: SparkSession,
    shop: str,
    feed: str,
    stop_words: str,
    pairs: str,
    output: str,
    header: str = GOLD_HEADER,
) -> dict[str, DataFrame]:
    """Write the cosine similarity of each (shop ID, feed ID) pair in the CSV at ``pairs``."""
    corpus = Corpus.of(
        readers.read_catalogs(spark, shop, feed), read_words(spark, stop_words)
    )
    scores_df = linkage.score_gold_pairs(
        corpus, readers.read_gold_pairs(spark, pairs, header)
    )
    return write_tables(output, {"pair_scores": scores_df})


def index_catalogs(
    spark: SparkSession, shop: str, feed: str, stop_words: str, output: str
) -> dict[str, DataFrame]:
    """Write an inverted index from tokens to records, and its entry count per catalog.

    The index is sorted so that a lookup by token can skip unrelated row groups. The sort key includes the record key,
    which lets the posting list of a frequent token span multiple files.
    """
    tokenized_df = tfidf.with_tokens(
        readers.read_catalogs(spark, shop, feed), read_words(spark, stop_words)
    )
    index_df = tfidf.build_inverted_index(materialize(tokenized_df))
    entry_counts_df = index_df.groupBy("catalog_name").agg(
        F.count("*").alias("entries")
    )
    return write_tables(
        output,
        {
            "inverted_index": index_df.orderBy("token", *RECORD_KEY),
            "index_entries": entry_counts_df,
        },
    )


def _audit_catalogs(listings_df: DataFrame, **extra_inputs: DataFrame) -> AuditResult:
    return audit_lines(
        dict(zip(("shop_catalog", "feed_catalog"), split_by_catalog(listings_df)))
        | extra_inputs
    )


def _get_input_paths(data_dir: str, *extra_tables: str) -> list[str]:
    return [
        get_table_path(data_dir, name)
        for name in ("shop_catalog", "feed_catalog", *extra_tables)
    ]


def _load_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_catalogs(spark, *_get_input_paths(data_dir)).drop("line_id")


def _load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_words(spark, get_table_path(data_dir, "stop_words"))


def _load_tokenized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.with_tokens(
        _load_catalog_records(spark, data_dir), _load_stop_words(spark, data_dir)
    )


def _load_tokens_and_frequencies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tokenized_df = materialize(_load_tokenized_records(spark, data_dir))
    return tokenized_df, materialize(tfidf.document_frequencies(tokenized_df))


def _load_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.of(
        _load_catalog_records(spark, data_dir), _load_stop_words(spark, data_dir)
    )


def _load_gold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_gold_pairs(spark, get_table_path(data_dir, "gold_lines"))


def product_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TP, FP and FN counts, precision, recall and F-measure at each threshold from 0 to 99 percent."""
    return evaluate_matching(
        spark,
        *_get_input_paths(data_dir, "stop_words", "gold_lines"),
        make_scratch_path(spark)
    )["thresholds"]


def catalog_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's lowercase tokens, including stop words."""
    return tfidf.with_tokens(_load_catalog_records(spark, data_dir))


def catalog_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's lowercase tokens and token count, excluding stop words."""
    return _load_tokenized_records(spark, data_dir).withColumn(
        "token_count", F.size("tokens")
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog's record count, token count and longest record."""
    return tfidf.token_totals(_load_tokenized_records(spark, data_dir))


def longest_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` records by token count."""
    return tfidf.longest_records(_load_tokenized_records(spark, data_dir), k)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequency of each token in each record, normalized by the record's token count."""
    return tfidf.term_frequencies(_load_tokenized_records(spark, data_dir))


def token_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's document frequency and IDF across both catalogs."""
    return tfidf.document_frequencies(_load_tokenized_records(spark, data_dir)).drop(
        "shared"
    )


def commonest_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 tokens with the highest document frequency, as stop word candidates."""
    return tfidf.most_common_tokens(token_idf(spark, data_dir))


def idf_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of IDF values with 50 equal-width bins."""
    return tfidf.idf_histogram(token_idf(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each token in each record, with the norm of the record's vector."""
    return tfidf.weights(*_load_tokens_and_frequencies(spark, data_dir))


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm of each record's TF-IDF vector."""
    return tfidf.compute_norms(*_load_tokens_and_frequencies(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inverted index from each token to the records that contain it."""
    return index_catalogs(
        spark, *_get_input_paths(data_dir, "stop_words"), make_scratch_path(spark)
    )["inverted_index"]


def relisting_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity between the first and latest text of each record ID listed more than once.

    A low similarity suggests that the ID was reused. Document frequencies include the first texts as well as the
    current records, so tokens that were later removed still have a weight.
    """
    grouped_listings = get_valid_rows(
        readers.parse_catalogs(spark, *_get_input_paths(data_dir))
    ).groupBy(F.struct(*RECORD_KEY).alias("pair_id"))
    first_last_exprs = (
        "min_by(record_text, line_id) AS left_text",
        "max_by(record_text, line_id) AS right_text",
    )
    texts_df = materialize(
        grouped_listings.agg(
            F.expr("count(*) AS listings"), *map(F.expr, first_last_exprs)
        )
    )
    relisted_df = texts_df.filter("listings > 1")
    stop_words_df = _load_stop_words(spark, data_dir)
    corpus_df = texts_df.selectExpr("pair_id.*", "right_text AS record_text").union(
        relisted_df.select("pair_id.*", "left_text")
    )
    frequencies_df = materialize(
        tfidf.document_frequencies(tfidf.with_tokens(corpus_df, stop_words_df))
    )
    return tfidf.compute_pair_cosine_similarity(
        relisted_df, frequencies_df, stop_words_df
    ).select("pair_id.*", "listings", "similarity")


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every shop-feed pair that shares at least one token, with its shared tokens."""
    tokenized_df = materialize(_load_tokenized_records(spark, data_dir))
    return candidates.find_shared_tokens(
        *split_by_catalog(tokenized_df),
        candidates.select_common_tokens(tfidf.document_frequencies(tokenized_df))
    )


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of every shop-feed pair that shares at least one token."""
    corpus = _load_corpus(spark, data_dir)
    return candidates.similarity_join(
        *split_by_catalog(corpus.vectors),
        candidates.select_common_tokens(corpus.frequencies)
    )


def strongly_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return all pairs with a cosine similarity of at least ``threshold``, without scoring every candidate pair."""
    return linkage.find_similar_records(_load_corpus(spark, data_dir), threshold)


def gold_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of each gold pair (hand-labelled match)."""
    return linkage.score_gold_pairs(
        _load_corpus(spark, data_dir), _load_gold_pairs(spark, data_dir)
    )


def match_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cosine similarity of the gold pairs and of all other shop-feed pairs."""
    return linkage.score_stats(
        _load_corpus(spark, data_dir), _load_gold_pairs(spark, data_dir)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of candidate pairs and gold pairs in 101 similarity bins."""
    return linkage.score_histogram(
        _load_corpus(spark, data_dir), _load_gold_pairs(spark, data_dir)
    )


def best_threshold_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true positives, false positives and false negatives at the threshold with the best F-measure."""
    return link_catalogs(
        spark,
        *_get_input_paths(data_dir, "stop_words", "gold_lines"),
        make_scratch_path(spark)
    )["outcomes"]


def best_match_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's most similar shop record, and whether they are mutual best matches."""
    return linkage.find_mutual_best_matches(_load_corpus(spark, data_dir))


def product_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its entity ID and entity size, after merging records linked at the best threshold."""
    return merge_catalogs(
        spark,
        *_get_input_paths(data_dir, "stop_words", "gold_lines"),
        make_scratch_path(spark)
    )["entities"]


def learned_product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate pair with its predicted match probability, and whether it meets the tuned cutoff."""
    return learn_matcher(
        spark,
        *_get_input_paths(data_dir, "stop_words", "gold_lines"),
        make_scratch_path(spark)
    )["candidates"]


def named_pair_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each gold pair, each shared token's contribution to the cosine similarity and the unshared tokens."""
    return review_pairs(
        spark,
        *_get_input_paths(data_dir, "stop_words", "gold_lines"),
        make_scratch_path(spark)
    )["pair_reviews"]
