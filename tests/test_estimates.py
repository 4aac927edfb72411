"""Test approximations and samples against exact results."""

import bisect
import collections

import pytest

from feedloom.definitions import definition
from feedloom.plans.history.trends import approx_distinct_venues
from feedloom.plans.matching.names import approx_cross_feed_matches
from feedloom.plans.quality.profiles import audit_sample, frequent_values
from feedloom.plans.reports.cinemas import approx_seat_quantiles
from tests.support import collect_sorted, run_sql, to_tuples


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, query):
    return to_tuples(run_sql(folder, f"WITH {definition('feed_rows')} {query}"))


def test_audit_sample_covers_all_strata_without_bias(spark, data_dir):
    strata_rows = run_exact_query(
        data_dir,
        "SELECT categoria, provincia, list(id ORDER BY id) FROM stored_venues GROUP BY ALL",
    )
    strata = {(category, province): ids for category, province, ids in strata_rows}
    sample = collect_sorted(audit_sample(spark, data_dir))
    assert collections.Counter(row[1:3] for row in sample) == {
        key: min(5, len(ids)) for key, ids in strata.items()
    }
    assert sum(row[5] for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )
    in_lower_half = [
        strata[row[1:3]].index(row[0]) < row[4] / 2 for row in sample if row[4] >= 20
    ]
    assert sum(in_lower_half) / len(in_lower_half) == pytest.approx(0.5, abs=0.1)
