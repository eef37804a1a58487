"""End-to-end tests for the dashboard refresh job."""

from dataclasses import replace
from unittest.mock import Mock, patch

import pytest

from appgauge import Store, Tables
from appgauge.jobs import board, feeds, revenue
from appgauge.jobs.per_app import Failures
from appgauge.plans import board as queries
from appgauge.plans.history import History
from appgauge.settings import DEMO_SETTINGS
from tests.compare import assert_same_table

FIRST_RUN = replace(DEMO_SETTINGS, earlier_metrics_runs=(), earlier_sync_runs=())


def test_interrupted_refresh_resumes_and_matches_ad_hoc_reports(
    spark, store, hostile_dir
):
    tables = Tables(spark, hostile_dir)
    with patch.object(revenue, "stored_books", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            board.refresh_board(store, tables, FIRST_RUN)
    synced_dirs = store.folders(feeds.AD_REVENUE)

    store = Store(spark, store.root)
    assert not board.refresh_board(store, tables, FIRST_RUN)
    assert store.folders(feeds.AD_REVENUE) == synced_dirs
    assert store.mark("refresh.open") is None
    assert store.mark("revenue.coverage")["months"] == ["202412", "202501", "202503"]
    assert not store.read(revenue.UNCONVERTED).filter("currency = 'XXX'").isEmpty()
    assert_same_table(
        store.read(revenue.REVENUE), History(spark, hostile_dir, FIRST_RUN).revenue()
    )
    for query in (
        queries.app_scorecard,
        queries.monthly_cash_profit,
        queries.conversion_audit,
    ):
        published = store.read(store.tables()[query.__name__])
        assert_same_table(published, query(spark, hostile_dir, FIRST_RUN))


def test_resumed_refresh_reports_apps_that_failed_before_interruption(spark, store):
    step_with_failed_app = Mock(
        __name__="first", return_value=Failures(broken="unreadable export")
    )
    step_interrupted_once = Mock(
        __name__="second", side_effect=[InterruptedError, None]
    )
    with patch.object(
        board, "ROUTINE", ((step_with_failed_app,), (step_interrupted_once,))
    ):
        with pytest.raises(InterruptedError):
            board.refresh_board(store, None, DEMO_SETTINGS)
        assert list(
            board.refresh_board(Store(spark, store.root), None, DEMO_SETTINGS)
        ) == ["broken"]
    step_with_failed_app.assert_called_once()
