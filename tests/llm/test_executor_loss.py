"""Check that operators that shuffle return the same rows under repeated executor loss."""

import pytest

from tallyforge.llm import queries
from tests.support import assert_rows_equal, name_of, collect_tuples


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.repeated_passages, queries.source_mixture],
    ids=name_of,
)
def test_results_are_unchanged_by_executor_loss(spark, sample_data, request, query):
    expected = collect_tuples(query(spark, sample_data))
    request.getfixturevalue("losing_executors")
    assert_rows_equal(query(spark, sample_data), expected)
