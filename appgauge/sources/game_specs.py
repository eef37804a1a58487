"""Reader for the JSON document that defines each game's widgets.

    {"games": {"tilefall": {"title": "Tilefall", "days": 14, "widgets": [
        {"kind": "funnel", "steps": [{"label": "Tutorial", "prefix": "tutorial_"},
                                     {"label": "Paid", "event": "purchase"}]},
        {"kind": "levels", "param": "level", "max_level": 60,
         "start": {"event": "level_start"},
         "clear": {"event": "level_end", "filters": [{"param": "result", "accept": ["win"]}]},
         "fail": {"event": "level_end", "filters": [{"param": "result", "accept": ["lose"]}]}},
        {"kind": "breakdown", "event": "ad_impression", "param": "placement"}]}}}

Each step, ``start``, ``clear`` and ``fail`` matches either an ``event`` name or a literal name
``prefix``, and may filter on parameters. A ``ladder`` has steps like a funnel, but reaching a step
implies the earlier ones unless it is a ``side`` step. ``breakdown``, ``maxval`` and ``crosstab``
work as in the registry. A game may have any number of widgets of each kind.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from appgauge.files import HadoopFileSystem
from appgauge.operators.game_widgets import WIDGET_KINDS, LEVEL_ROLES
from appgauge.operators.validation import InvalidInputError

MAX_DAYS = 36_500

_EVENT_MATCH_SCHEMA = """struct<label: string, event: string, prefix: string, side: boolean,
    filters: array<struct<param: string, accept: array<string>>>>"""
GAME_SCHEMA = f"""
    app string, title string, note string, days int,
    widgets array<struct<
        kind: string, title: string, steps: array<{_EVENT_MATCH_SCHEMA}>,
        start: {_EVENT_MATCH_SCHEMA}, clear: {_EVENT_MATCH_SCHEMA}, fail: {_EVENT_MATCH_SCHEMA}, max_level: int,
        event: string, param: string, as_number: boolean, dim: string, split: string>>"""


def read_game_specs(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the raw game specs, keyed by app."""
    return json.loads(HadoopFileSystem(spark, path).read_bytes(path))["games"]


def create_games_df(spark: SparkSession, specs: Mapping[str, Any]) -> DataFrame:
    """Validate game specs and convert them to a DataFrame with `GAME_SCHEMA`.

    Raises:
        InvalidInputError: If a spec has an unknown key or kind, or a value of the wrong type. A
            misspelled key would otherwise disable a filter and produce plausible but wrong metrics.
    """
    schema = StructType.fromDDL(GAME_SCHEMA)
    games = [
        _validate_type(spec or {}, schema, app) | {"app": app}
        for app, spec in specs.items()
    ]
    for game in games:
        _validate_game_semantics(game)
    return spark.createDataFrame(pa.Table.from_pylist(games, to_arrow_schema(schema)))


def _validate_type(value: Any, data_type: DataType, path: str) -> Any:
    """Validate and return a JSON ``value``, converting integers where a string is expected."""
    match value, data_type:
        case dict(), StructType():
            if unknown_keys := value.keys() - set(data_type.names):
                raise InvalidInputError(
                    f"{path} has the unknown key {min(unknown_keys)}"
                )
            return {
                k: _validate_type(v, data_type[k].dataType, f"{path}.{k}")
                for k, v in value.items()
            }
        case list(), ArrayType():
            return [
                _validate_type(v, data_type.elementType, f"{path}[{n}]")
                for n, v in enumerate(value, 1)
            ]
        case (None, _) | (str(), StringType()) | (bool(), BooleanType()):
            return value
        case int(), StringType():
            return json.dumps(value)
        case int(), IntegerType() if (
            not isinstance(value, bool) and -(2**31) <= value < 2**31
        ):
            return value
    raise InvalidInputError(f"{path} must be of type {data_type.typeName()}")


def _validate_game_semantics(game: dict) -> None:
    if not 0 <= (game.get("days") or 0) <= MAX_DAYS:
        raise InvalidInputError(f"{game['app']}.days must be from 0 to {MAX_DAYS}")
    for position, widget in enumerate(game.get("widgets") or (), 1):
        path = f"{game['app']}.widgets[{position}]"
        if (widget or {}).get("kind") not in WIDGET_KINDS:
            raise InvalidInputError(f"{path} must be of kind {', '.join(WIDGET_KINDS)}")
        for event_match in filter(
            None, [*(widget.get("steps") or ()), *map(widget.get, LEVEL_ROLES)]
        ):
            if None not in (event_match.get("event"), event_match.get("prefix")):
                raise InvalidInputError(
                    f"{path} names both an event and a prefix in one place"
                )
