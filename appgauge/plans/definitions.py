"""DuckDB reference SQL for the named queries, assuming `DEMO_SETTINGS`.

The files in ``sql/`` favor easy verification over performance, and the tests compare the Spark
results against them. A file can declare dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_DIRECTIVE = "-- uses:"

# SQL files are named after their query or, for jobs, after the table the job returns.
JOB_RESULTS = {
    "portfolio_metrics_job": "daily_activity",
    "game_widgets_job": "declared_funnels",
    "ingame_report_job": "ingame_headline",
    "live_report_job": "live_summary",
    "user_snapshot_job": "user_profiles",
    "rollup_report_job": "daily_history",
    "anomaly_watch_job": "alert_levels",
    "country_roi_job": "country_roi",
    "feedback_count_sync": "trailing_feedback",
    "ledger_entry_load": "hand_ledger",
    "primary_purchase_sync": "primary_purchases",
    "event_purchase_sync": "event_revenue",
    "declared_ladder_job": "ladder_funnels",
    "ledger_journal_job": "ledger_journal",
    "payment_dispute_job": "dispute_evidence",
}


def get_query_definition(query_name: str) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL file.

    Queries with approximate or non-deterministic results have no reference SQL.
    """
    name = JOB_RESULTS.get(query_name, query_name)
    return definition(name) if _get_sql_file(name).is_file() else None


def definition(name: str) -> str:
    """Build a self-contained SQL statement over views named after the raw tables."""
    sql_by_name: dict[str, str] = {}
    _collect_sql_with_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _get_sql_file(name: str) -> Traversable:
    return files(__package__).joinpath("sql", f"{name}.sql")


def _collect_sql_with_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    """Add a file's SQL to ``sql_by_name`` after recursively adding its dependencies."""
    if name in sql_by_name:
        return
    sql = _get_sql_file(name).read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_sql_with_dependencies(dependency.strip(), sql_by_name)
    sql_by_name[name] = sql
