"""Tests that jobs recompute shuffle output lost mid-run and return the same results."""

import pytest

from matinee.queries import factors, factors_sql, statistics, statistics_sql
from tests.shuffle_loss import losing_shuffles
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (factors.factor_similarity, factors_sql.FACTOR_SIMILARITY),
        (statistics.best_rated_movies, statistics_sql.BEST_RATED_MOVIES),
    ],
    ids=["tiles", "numbering"],
)
def test_shuffle_output_loss_does_not_change_results(spark, odd_folder, query, sql):
    with losing_shuffles(spark) as affected_job_ids:
        actual = query(spark, odd_folder).toArrow()

    assert affected_job_ids
    assert_same_rows(actual, run_sql(odd_folder, sql))
