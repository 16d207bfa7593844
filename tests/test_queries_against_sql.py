"""Compare every SQL-expressible query with DuckDB on the sample, edge-case and empty datasets."""

import pytest

from tallyforge.plans import (
    clicks,
    clicks_sql,
    imaging,
    imaging_sql,
    ingest,
    ingest_sql,
    movies,
    movies_sql,
    products,
    products_sql,
    songs,
    songs_sql,
    weblog,
    weblog_sql,
)
from tallyforge.streaming import movies as live_movies
from tallyforge.streaming import products as live_products
from tallyforge.streaming import results_sql
from tallyforge.streaming import weblog as live_weblog
from tests.support import assert_matches_sql, name_of, get_executed_plan, recorded_work

# These queries choose a join strategy based on input size and skew.
SIZE_DEPENDENT_CASES = [
    (ingest.gold_pair_ingest, ingest_sql.CHECKED_GOLD_PAIRS),
    (clicks.onehot_encode, clicks_sql.ONEHOT_VECTORS),
    (movies.unrated_movies, movies_sql.UNRATED_MOVIES),
    (products.tfidf_weights, products_sql.TFIDF_WEIGHTS),
    (products.candidate_pairs, products_sql.CANDIDATE_PAIRS),
    (products.similarity_join, products_sql.ALL_SIMILARITIES),
    (products.strongly_similar_pairs, products_sql.STRONG_SIMILARITIES),
    (products.gold_pair_scores, products_sql.GOLD_PAIR_SCORES),
    (products.score_histogram, products_sql.SCORE_HISTOGRAM),
    (products.best_match_per_record, products_sql.BEST_MATCHES),
    (products.named_pair_review, products_sql.PAIR_REVIEWS),
    (imaging.linear_aggregate, imaging_sql.LINEAR_AGGREGATE),
    (live_products.stream_product_matching, results_sql.BEST_SHOP_MATCHES),
]

SIZE_INDEPENDENT_CASES = [
    (ingest.access_log_ingest, ingest_sql.TYPED_REQUESTS),
    (ingest.song_ingest, ingest_sql.TYPED_SONGS),
    (ingest.ad_ingest, ingest_sql.TYPED_ADS),
    (ingest.rating_ingest, ingest_sql.TYPED_RATINGS),
    (ingest.pixel_ingest, ingest_sql.TYPED_SERIES),
    (ingest.movie_ingest, ingest_sql.CURRENT_MOVIES),
    (ingest.catalog_ingest, ingest_sql.CURRENT_RECORDS),
    (ingest.stop_word_list, ingest_sql.DISTINCT_STOP_WORDS),
    (ingest.ingest_audit, ingest_sql.LINE_AUDIT),
    (ingest.append_new_ratings, ingest_sql.TRAINING_AND_NEW_RATINGS),
    (weblog.web_log_report, weblog_sql.ALL_REPORTS),
    (weblog.content_size_stats, weblog_sql.CONTENT_SIZE_STATS),
    (weblog.status_counts, weblog_sql.STATUS_COUNTS),
    (weblog.status_share, weblog_sql.STATUS_SHARE),
    (weblog.frequent_hosts, weblog_sql.FREQUENT_HOSTS),
    (weblog.endpoint_hits, weblog_sql.ENDPOINT_HITS),
    (weblog.top_endpoints, weblog_sql.TOP_ENDPOINTS),
    (weblog.top_non200_endpoints, weblog_sql.TOP_NON200_ENDPOINTS),
    (weblog.unique_hosts, weblog_sql.UNIQUE_HOSTS),
    (weblog.daily_host_traffic, weblog_sql.DAILY_HOST_TRAFFIC),
    (weblog.not_found_count, weblog_sql.NOT_FOUND_COUNT),
    (weblog.not_found_endpoints, weblog_sql.NOT_FOUND_ENDPOINTS),
    (weblog.top_404_endpoints, weblog_sql.TOP_404_ENDPOINTS),
    (weblog.top_404_hosts, weblog_sql.TOP_404_HOSTS),
    (weblog.daily_404, weblog_sql.DAILY_404),
    (weblog.top_404_days, weblog_sql.TOP_404_DAYS),
    (weblog.hourly_404, weblog_sql.HOURLY_404),
    (songs.song_split, songs_sql.SONG_SPLIT),
    (songs.song_split_sizes, songs_sql.SPLIT_SIZES),
    (songs.song_profile, songs_sql.SONG_PROFILE),
    (songs.song_year_histogram, songs_sql.YEAR_HISTOGRAM),
    (songs.song_feature_subset, songs_sql.FEATURE_SUBSET),
    (songs.two_way_interactions, songs_sql.TWO_WAY_INTERACTIONS),
    (songs.mean_baseline, songs_sql.MEAN_BASELINE),
    (songs.squared_loss_gradient, songs_sql.BASELINE_GRADIENT),
    (clicks.feature_counts, clicks_sql.FEATURE_COUNTS),
    (clicks.field_cardinality, clicks_sql.FIELD_CARDINALITY),
    (clicks.onehot_dictionary, clicks_sql.ONEHOT_DICTIONARY),
    (clicks.feature_count_buckets, clicks_sql.FEATURE_COUNT_BUCKETS),
    (clicks.hash_features, clicks_sql.HASHED_VECTORS),
    (clicks.feature_sparsity, clicks_sql.FEATURE_SPARSITY),
    (clicks.baseline_log_loss, clicks_sql.BASELINE_LOG_LOSS),
    (movies.item_rating_stats, movies_sql.RATING_STATS),
    (movies.movie_rating_stats, movies_sql.TITLED_RATING_STATS),
    (movies.top_rated_movies, movies_sql.TOP_RATED_MOVIES),
    (movies.weighted_top_movies, movies_sql.WEIGHTED_TOP_MOVIES),
    (movies.rating_baselines, movies_sql.RATING_BASELINES),
    (movies.repeat_rating_error, movies_sql.REPEAT_RATING_ERROR),
    (products.catalog_words, products_sql.CATALOG_WORDS),
    (products.catalog_tokens, products_sql.CATALOG_TOKENS),
    (products.token_totals, products_sql.TOKEN_TOTALS),
    (products.longest_records, products_sql.LONGEST_RECORDS),
    (products.term_frequency, products_sql.TERM_FREQUENCIES),
    (products.token_idf, products_sql.TOKEN_IDF),
    (products.commonest_tokens, products_sql.MOST_COMMON_TOKENS),
    (products.idf_histogram, products_sql.IDF_HISTOGRAM),
    (products.vector_norms, products_sql.VECTOR_NORMS),
    (products.inverted_index, products_sql.INVERTED_INDEX),
    (products.relisting_similarity, products_sql.RELISTING_SIMILARITY),
    (products.match_score_stats, products_sql.MATCH_SCORE_STATS),
    (products.product_entity_resolution, products_sql.THRESHOLD_METRICS),
    (products.best_threshold_links, products_sql.BEST_THRESHOLD_LINKS),
    (imaging.series_range, imaging_sql.SERIES_RANGE),
    (imaging.volatile_pixels, imaging_sql.VOLATILE_PIXELS),
    (imaging.fractional_change, imaging_sql.FRACTIONAL_CHANGE),
    (imaging.centred_changes, imaging_sql.CENTRED_CHANGES),
    (imaging.series_folds, imaging_sql.SERIES_FOLDS),
    (imaging.series_covariance, imaging_sql.SERIES_COVARIANCE),
    (imaging.direction_group_coupling, imaging_sql.DIRECTION_COUPLING),
    (live_weblog.stream_log_ingest, results_sql.LINES_PER_SERVER),
    (live_weblog.stream_daily_hosts, results_sql.DAILY_HOSTS),
    (live_weblog.stream_hourly_404, results_sql.CLOCK_HOUR_404),
    (live_movies.stream_movie_stats, results_sql.RATED_MOVIES),
]


@pytest.mark.parametrize(
    ("query", "sql"), SIZE_INDEPENDENT_CASES + SIZE_DEPENDENT_CASES, ids=name_of
)
def test_query_matches_sql(spark, any_data, query, sql):
    with recorded_work(spark) as metrics:
        assert_matches_sql(query(spark, any_data), any_data, sql, tolerance=1e-11)
    assert metrics.plans and not any(
        "CartesianProduct" in plan or "NestedLoopJoin" in plan for plan in metrics.plans
    )


@pytest.mark.parametrize(("query", "sql"), SIZE_DEPENDENT_CASES, ids=name_of)
def test_large_input_join_strategies_match_sql(
    spark, odd_data, as_if_large, query, sql
):
    assert_matches_sql(query(spark, odd_data), odd_data, sql, tolerance=1e-11)


def test_chained_large_table_lookups_scan_input_once(spark, odd_data, as_if_large):
    assert (
        get_executed_plan(clicks.onehot_encode(spark, odd_data)).count("FileScan") == 1
    )
    assert (
        get_executed_plan(products.gold_pair_scores(spark, odd_data)).count(
            "Scan ExistingRDD[shop_id"
        )
        == 1
    )
