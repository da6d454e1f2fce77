"""Typed reading of an observation's required values.

An observation is usable when every required leaf below is present, not null
and of its type, and its ``weather`` list is a non-empty array of complete
conditions. The same reader serves message bodies (one parsed VARIANT per
message) and landed raw rows (one JSON text column per payload object).
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import json_values as J

# Required leaves in rule order: (path, type, column name). Numbers first, then
# 32-bit integers, 64-bit integers and strings. ``weather`` is checked apart.
REQUIRED_LEAVES = (
    ("coord.lon", "number", "coord_lon"),
    ("coord.lat", "number", "coord_lat"),
    ("main.temp", "number", "main_temp"),
    ("main.feels_like", "number", "main_feels_like"),
    ("main.temp_min", "number", "main_temp_min"),
    ("main.temp_max", "number", "main_temp_max"),
    ("wind.speed", "number", "wind_speed"),
    ("main.pressure", "int32", "main_pressure"),
    ("main.humidity", "int32", "main_humidity"),
    ("visibility", "int32", "visibility"),
    ("wind.deg", "int32", "wind_deg"),
    ("clouds.all", "int32", "clouds_all"),
    ("sys.type", "int32", "sys_type"),
    ("sys.id", "int32", "sys_id"),
    ("timezone", "int32", "timezone"),
    ("dt", "int64", "dt"),
    ("sys.sunrise", "int64", "sys_sunrise"),
    ("sys.sunset", "int64", "sys_sunset"),
    ("sys.country", "string", "sys_country"),
    ("name", "string", "name"),
)
LEAF_COLUMNS = tuple(c for _, _, c in REQUIRED_LEAVES)

_READERS: dict[str, Callable[[Column], Column]] = {
    "number": J.as_number,
    "int32": J.as_int,
    "int64": J.as_long,
    "string": J.as_string,
}

_SQL_TYPES = {"number": "double", "int32": "int", "int64": "bigint", "string": "string"}
_CONDITIONS = "array<struct<id: int, main: string, description: string>>"

# Typed observation columns produced by ``typed_leaves`` (plus ``conditions``).
OBSERVATION_COLUMNS = LEAF_COLUMNS + ("conditions",)


def typed_leaves(
    section: Callable[[str], Column], typed: dict[str, Column] | None = None
) -> dict[str, Column]:
    """Typed required values, keyed by column name, plus ``conditions``.

    ``section(name)`` gives the VARIANT of a top-level payload member.
    ``typed`` supplies already-typed top-level values (for example the raw
    table's ``dt`` column) that are used as they are.
    """
    typed = typed or {}
    out: dict[str, Column] = {}
    for path, kind, column in REQUIRED_LEAVES:
        head, _, leaf = path.partition(".")
        if not leaf and head in typed:
            out[column] = typed[head]
            continue
        value = J.member(section(head), f"$.{leaf}") if leaf else section(head)
        out[column] = _READERS[kind](value)
    out["conditions"] = J.conditions(section("weather"))
    return out


def _usual_schema() -> str:
    """The required leaves and ``base`` as a schema for ``from_json``."""
    members: dict[str, list[str]] = {"weather": [_CONDITIONS], "base": ["string"]}
    for path, kind, _ in REQUIRED_LEAVES:
        head, _, leaf = path.partition(".")
        members.setdefault(head, []).append(f"{leaf}: {_SQL_TYPES[kind]}" if leaf else _SQL_TYPES[kind])
    nested = {path.partition(".")[0] for path, _, _ in REQUIRED_LEAVES if "." in path}
    return ", ".join(f"{k} struct<{', '.join(v)}>" if k in nested else f"{k} {v[0]}" for k, v in members.items())


def read_usual(text: Column) -> Column:
    """The required values of a message written in the usual way, all read in one pass over its text."""
    return F.from_json(text, _usual_schema())


def is_usual(seen: Column) -> Column:
    """Whether ``read_usual`` found every value, each surely of its type.

    It also takes ``"NaN"`` for a number and turns numbers, literals, objects and arrays
    into strings (one beyond any double into a quoted ``"Infinity"``). A message with anything that could be one of these isn't usual, nor is
    one with quoted integers: ``typed_leaves`` has to judge it.
    """
    sure = seen["base"].isNotNull() & F.coalesce(J.conditions_valid(seen["weather"]), F.lit(False))
    for path, kind, _ in REQUIRED_LEAVES:
        value = _at(seen, path)
        sure &= value.between(-sys.float_info.max, sys.float_info.max) if kind == "number" else value.isNotNull()
    strings = [_at(seen, path) for path, kind, _ in REQUIRED_LEAVES if kind == "string"]
    texts = F.concat_ws("\n", *strings, seen["weather"]["main"], seen["weather"]["description"])
    return F.coalesce(sure & ~texts.rlike(r'(?m)^(?:[-\d\[{"]|true$|false$)'), F.lit(False))


def usual_leaves(seen: Column) -> dict[str, Column]:
    """The same columns as ``typed_leaves`` for a usual message."""
    return {column: _at(seen, path) for path, _, column in REQUIRED_LEAVES} | {"conditions": seen["weather"]}


def _at(record: Column, path: str) -> Column:
    for name in path.split("."):
        record = record[name]
    return record


def failing_leaves(leaves: dict[str, Column]) -> Column:
    """Paths of the required values that are unusable, in rule order; 'weather' last."""
    flags = [F.when(leaves[column].isNull(), F.lit(path)) for path, _, column in REQUIRED_LEAVES]
    flags.append(F.when(~F.coalesce(J.conditions_valid(leaves["conditions"]), F.lit(False)), F.lit("weather")))
    return F.array_compact(F.array(*flags))
