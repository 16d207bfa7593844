"""Test that results remain correct when executor state is repeatedly lost."""

import pytest
from tallyforge.plans import (
    clicks,
    clicks_sql,
    movies,
    products,
    products_sql,
    weblog,
    weblog_sql,
)
from tests.support import assert_matches_sql, name_of
from tests.test_recommendations import assert_model_fits_ratings, load_ratings


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (weblog.web_log_report, weblog_sql.ALL_REPORTS),
        (clicks.onehot_encode, clicks_sql.ONEHOT_VECTORS),
        (products.product_entity_resolution, products_sql.THRESHOLD_METRICS),
    ],
    ids=name_of,
)
def test_queries_tolerate_executor_loss(
    spark, sample_data, losing_executors, query, sql
):
    assert_matches_sql(query(spark, sample_data), sample_data, sql)


def test_als_tolerates_executor_loss(spark, sample_data, losing_executors):
    assert_model_fits_ratings(
        movies.als_factors(spark, sample_data), load_ratings(sample_data, "train")
    )
