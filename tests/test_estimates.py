"""Test that sketch-based estimates stay within their error bounds and other columns are exact."""

import pytest

from appgauge.plans.activity import rolling_active_users
from appgauge.plans.definitions import definition
from appgauge.plans.monetization import balance_quantiles
from appgauge.plans.progression import dropoff_curve, pacing_curve
from tests.compare import assert_same_table, run_sql


@pytest.fixture(params=["sample_dir", "hostile_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def paired_rows(actual, exact, *keys):
    order = [(key, "ascending") for key in keys]
    assert exact.num_rows > 0
    return zip(
        actual.sort_by(order).to_pylist(), exact.sort_by(order).to_pylist(), strict=True
    )


def assert_quantile(estimate, observations, quantile, rank_error):
    if not observations:
        assert estimate is None
        return
    assert estimate in observations
    count_below = sum(v < estimate for v in observations)
    count_above = sum(v > estimate for v in observations)
    assert count_below <= (quantile + rank_error) * len(observations)
    assert count_above <= (1 - quantile + rank_error) * len(observations)


def test_rolling_users_are_within_five_percent_or_two_users(spark, data_dir):
    actual = rolling_active_users(spark, data_dir).toArrow()
    exact = run_sql(definition("exact_rolling_active_users"), data_dir)
    assert_same_table(
        actual.select(["app", "day", "dau"]), exact.select(["app", "day", "dau"])
    )
    for actual_row, exact_row in paired_rows(actual, exact, "app", "day"):
        for metric in ("wau", "total_users"):
            tolerance = max(2, 0.05 * exact_row[metric]) if exact_row[metric] else 0
            assert abs(actual_row[metric] - exact_row[metric]) <= tolerance


@pytest.mark.parametrize(
    ("query", "median", "keys"),
    [
        (pacing_curve, "median_elapsed", ("app", "track", "pct")),
        (dropoff_curve, "median_days", ("app", "mark")),
    ],
)
def test_medians_are_within_one_percent_rank_error(
    spark, data_dir, query, median, keys
):
    actual = query(spark, data_dir).toArrow()
    exact = run_sql(definition(f"exact_{query.__name__}"), data_dir)
    assert_same_table(actual.drop_columns(median), exact.drop_columns("contributions"))
    for actual_row, exact_row in paired_rows(actual, exact, *keys):
        assert_quantile(actual_row[median], exact_row["contributions"], 0.5, 0.01)


def test_balance_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    actual = balance_quantiles(spark, data_dir).toArrow()
    exact = run_sql(definition("exact_balance_quantiles"), data_dir)
    exact_columns = ["app", "users", "max_balance"]
    assert_same_table(actual.select(exact_columns), exact.select(exact_columns))
    for actual_row, exact_row in paired_rows(actual, exact, "app"):
        for percentile in (50, 75, 90, 99):
            assert_quantile(
                actual_row[f"p{percentile}"],
                exact_row["contributions"],
                percentile / 100,
                0.005,
            )
        assert (
            actual_row["p50"]
            <= actual_row["p75"]
            <= actual_row["p90"]
            <= actual_row["p99"]
            <= actual_row["max_balance"]
        )
