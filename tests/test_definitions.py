"""Test that named queries match their SQL definitions on sample and adversarial data."""

import pyarrow as pa
import pytest

from appgauge.plans.catalog import discover_named_queries
from appgauge.plans.definitions import get_query_definition
from tests.compare import assert_same_table, run_sql
from tests.prefetch import run_cases

QUERIES = discover_named_queries()
DEFINED_QUERIES = [name for name in QUERIES if get_query_definition(name)]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, hostile_dir):
    def run_case(name, data):
        data_dir = {"sample": sample_dir, "hostile": hostile_dir}[data]
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            get_query_definition(name), data_dir
        )

    yield from run_cases(request, run_case)


@pytest.mark.parametrize("data", ["sample", "hostile"])
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(request, outcomes, name, data):
    actual, expected = outcomes[request.node.nodeid].result()
    assert expected.num_rows > 0, "an empty result would prove nothing"
    assert_same_table(actual, expected)


def test_only_approximate_queries_and_board_refresh_lack_sql_definitions():
    approx_queries = {
        "rolling_active_users",
        "pacing_curve",
        "dropoff_curve",
        "balance_quantiles",
    }
    assert set(QUERIES) - set(DEFINED_QUERIES) == approx_queries | {"board_refresh"}


@pytest.mark.parametrize(
    "other",
    [
        {"app": ["a", "b"], "pct": [1.0, 2.001]},
        {"app": ["a", "b"], "pct": [1.0, None]},
        {"app": ["a", "a"], "pct": [1.0, 2.0]},
        {"app": ["a", "b"], "pct": [1, 2]},
        {"app": ["a"], "pct": [1.0]},
    ],
)
def test_assert_same_table_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"app": ["a", "b"], "pct": [1.0, 2.0]}), pa.table(other)
        )
