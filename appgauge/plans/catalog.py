"""Catalog of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from appgauge.plans import (
    activity,
    board,
    fraud,
    monetization,
    money,
    progression,
    retention,
    runs,
    users,
    widgets,
)

TOPIC_MODULES = (
    activity,
    retention,
    users,
    progression,
    widgets,
    monetization,
    fraud,
    money,
    board,
    runs,
)


def discover_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the topic modules' public functions that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
