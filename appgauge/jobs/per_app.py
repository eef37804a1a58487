"""Run a job for a batch of apps, isolating failures caused by an individual app's bad input."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from appgauge.operators.validation import MALFORMED_RECORD, InvalidInputError
from appgauge.sinks.store import Store

log = logging.getLogger(__name__)

_ERROR_CHARS = 500
# Matches Spark errors caused by unreadable files or invalid values.
_INPUT_ERROR = re.compile(
    f"FAILED_READ_FILE|{MALFORMED_RECORD}|SQLSTATE: 22|ArithmeticException|DateTimeException"
)


class Failures(dict[str, str]):
    """Mapping of each failed app to its error message."""

    def raise_if_any(self) -> None:
        """Raise if any app failed. Intended for callers that cannot accept partial results."""
        if self:
            raise RuntimeError(f"The result would lack these apps: {dict(self)}")


def app_names(registry: DataFrame, include: Collection[str] | None = None) -> list[str]:
    """Return the sorted app names in ``registry``, restricted to ``include`` if given."""
    names = (app for (app,) in registry.select("app").collect())
    return sorted(name for name in names if include is None or name in include)


def filter_by_apps(df: DataFrame, apps: Collection[str]) -> DataFrame:
    """Filter rows to ``apps`` with a predicate that can be pushed down to the scan."""
    return df.filter(col("app").isin(*apps))


def run_for_apps(
    store: Store,
    job_name: str,
    apps: Sequence[str],
    refresh: Callable[[Sequence[str]], None],
    record_failures: Callable[[Failures], None] = lambda failures: None,
) -> Failures:
    """Call ``refresh`` for all apps in one batch, bisecting on input errors to isolate failed apps.

    ``refresh`` must commit atomically. Failed apps keep their stored data. They are returned with
    their errors, which are also passed to ``record_failures`` and saved in the mark
    ``<job_name>.failures``. The job then raises if every app failed. Errors not caused by input,
    such as running out of memory, are raised immediately.
    """
    errors = _isolate_failures(apps, refresh)
    failures = Failures(
        {app: str(error)[:_ERROR_CHARS] for app, error in errors.items()}
    )
    record_failures(failures)
    for app, message in failures.items():
        log.warning("%s failed for %s: %s", job_name, app, message)
    failures_key = f"{job_name}.failures"
    previous = store.mark(failures_key, {})
    current = {
        app: message for app, message in previous.items() if app not in apps
    } | failures
    if current != previous:
        store.commit(marks={failures_key: current})
    if errors and len(errors) == len(apps):
        raise errors[apps[0]]
    return failures


def _isolate_failures(
    apps: Sequence[str], refresh: Callable[[Sequence[str]], None]
) -> dict[str, Exception]:
    if not apps:
        return {}
    try:
        refresh(apps)
    except (InvalidInputError, PySparkException, Py4JJavaError) as error:
        is_input_error = isinstance(error, InvalidInputError) or _INPUT_ERROR.search(
            str(error)
        )
        if "OutOfMemory" in str(error) or not is_input_error:
            raise
        if len(apps) == 1:
            return {apps[0]: error}
        middle = len(apps) // 2
        return _isolate_failures(apps[:middle], refresh) | _isolate_failures(
            apps[middle:], refresh
        )
    return {}
