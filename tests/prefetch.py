"""Run the selected cases of a parametrized test concurrently, since each is mostly blocked."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_WORKERS = 5


def run_cases(
    request: pytest.FixtureRequest, case_fn: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``case_fn(**params)`` for each test using the fixture; yield futures by node ID."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(_WORKERS)
    yield {test.nodeid: pool.submit(case_fn, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
