"""Conform tables with different nested schemas to a target schema and report the field changes.

Fields are matched by name at every depth, including inside arrays, regardless of order and case.
Spark's built-in cast matches struct fields by position, which could silently swap string fields.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    NullType,
    NumericType,
    StructType,
    TimestampType,
)

from appgauge.functions.numbers import finite_or_null, zero_if_null
from appgauge.operators.validation import InvalidInputError, raise_row_error

KEPT = "kept"
CAST = "cast"
FILLED = "filled"
DROPPED = "dropped"

Path = tuple[str, ...]


class FieldAction(NamedTuple):
    """The action `conform_to_schema` applies to a leaf field, and its source type, if any."""

    field: str
    action: str
    found_as: str | None


def plan_field_actions(
    source_schema: StructType, target_schema: StructType
) -> list[FieldAction]:
    """Return the action for every leaf field in either schema, by dotted path. Reads no data."""
    source_leaves = {
        ".".join(path).lower(): (path, source_type)
        for path, source_type in _iter_leaf_fields(source_schema)
    }
    actions = []
    for path, target_type in _iter_leaf_fields(target_schema):
        _, source_type = source_leaves.pop(".".join(path).lower(), (path, None))
        action = (
            FILLED
            if source_type is None
            else KEPT if source_type == target_type else CAST
        )
        actions.append(FieldAction(".".join(path), action, source_type))
    return actions + [
        FieldAction(".".join(path), DROPPED, source_type)
        for path, source_type in source_leaves.values()
    ]


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform every row of ``df`` to exactly ``target_schema``.

    Missing fields are filled with null and extra fields are dropped. Null structs, arrays and array
    elements stay null. Casts are lossless: a non-numeric string cast to a number, or a fraction
    that would be truncated, fails the read. Timestamps cast to long become epoch microseconds.

    Raises:
        InvalidInputError: If a field is a struct or an array in only one of the schemas.
    """
    quoted_cols = {name: col(f"`{name.replace('`', '``')}`") for name in df.columns}
    return df.select(*_conform_fields(quoted_cols, df.schema, target_schema, ()))


def build_value_count_exprs(schema: StructType) -> dict[str, Column]:
    """Build per-row non-null counts for each leaf field, counting array elements and skipping NaN."""
    return {
        ".".join(path): _count_leaf_values(
            col(path[0]), schema[path[0]].dataType, path[1:]
        )
        for path, _ in _iter_leaf_fields(schema)
    }


def _iter_leaf_fields(
    data_type: DataType, path: Path = ()
) -> Iterator[tuple[Path, str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, path)
    else:
        yield path, data_type.simpleString()


def _conform_fields(
    parent: Column | dict[str, Column],
    source_schema: StructType,
    target_schema: StructType,
    path: Path,
) -> Iterator[Column]:
    source_fields = {field.name.lower(): field for field in source_schema}
    for field in target_schema:
        value = lit(None).cast(field.dataType)
        if source_field := source_fields.get(field.name.lower()):
            value = _conform_value(
                parent[source_field.name],
                source_field.dataType,
                field.dataType,
                (*path, field.name),
            )
        yield value.alias(field.name)


def _conform_value(
    value: Column, source_type: DataType, target_type: DataType, path: Path
) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    match source_type, target_type:
        case StructType(), StructType():
            return when(
                value.isNotNull(),
                struct(*_conform_fields(value, source_type, target_type, path)),
            )
        case ArrayType(elementType=source_element_type), ArrayType(
            elementType=target_element_type
        ):
            return transform(
                value,
                lambda element: _conform_value(
                    element, source_element_type, target_element_type, path
                ),
            )
        case NullType(), _:
            return value.cast(target_type)
        case TimestampType(), LongType():
            return unix_micros(value)
        case AtomicType(), AtomicType():
            return _cast_lossless(value, source_type, target_type, ".".join(path))
    raise InvalidInputError(
        f"{'.'.join(path)} is {source_type.typeName()}, not {target_type.typeName()}"
    )


def _cast_lossless(
    value: Column, source_type: DataType, target_type: DataType, field_name: str
) -> Column:
    converted = value.try_cast(target_type)
    is_lossless = converted.isNotNull()
    if isinstance(source_type, NumericType):
        is_lossless = converted.try_cast(source_type).eqNullSafe(value)
    error_prefix = lit(f"{field_name} cannot become {target_type.simpleString()}: ")
    error_message = concat(error_prefix, value.cast("string"))
    return when(value.isNull() | is_lossless, converted).otherwise(
        raise_row_error(error_message)
    )


def _count_leaf_values(value: Column, data_type: DataType, path: Path) -> Column:
    if isinstance(data_type, StructType):
        return _count_leaf_values(value[path[0]], data_type[path[0]].dataType, path[1:])
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return zero_if_null(
            aggregate(
                value,
                lit(0),
                lambda acc, x: acc + _count_leaf_values(x, element_type, path),
            )
        )
    is_float = isinstance(data_type, FloatType | DoubleType)
    return (finite_or_null(value) if is_float else value).isNotNull().cast("int")
