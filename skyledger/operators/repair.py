"""Mending observations that a known fault of their sender made unusable."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values as J

MEMBERS = "map<string,variant>"


@dataclass(frozen=True)
class Repair:
    """What to mend. ``names`` maps misspelt top-level keys to the right ones; ``values``
    gives a leaf (such as ``sys.country``) the value it gets where it is absent."""

    names: dict[str, str] = field(default_factory=lambda: {"visibilty": "visibility"})
    values: dict[str, object] = field(default_factory=lambda: {"sys.country": ""})


def _renamed(members: Column, wrong: str, right: str) -> Column:
    """A misspelt key gets the right name, unless the object has that too."""
    others = F.map_filter(members, lambda key, _: key != wrong)
    due = F.map_contains_key(members, wrong) & ~F.map_contains_key(members, right)
    return F.when(due, F.map_concat(others, F.create_map(F.lit(right), F.element_at(members, wrong)))).otherwise(members)


def _filled(members: Column, path: str, value: object) -> Column:
    """An absent leaf gets a value; one that holds null isn't absent, and its parent must be an object."""
    head, _, leaf = path.partition(".")
    new = F.parse_json(F.lit(json.dumps(value)))
    if not leaf:
        return F.when(F.map_contains_key(members, head), members).otherwise(F.map_concat(members, F.create_map(F.lit(head), new)))
    section = F.try_variant_get(F.try_element_at(members, F.lit(head)), "$", MEMBERS)
    others = F.map_filter(members, lambda key, _: key != head)
    whole = F.to_variant_object(F.map_concat(section, F.create_map(F.lit(leaf), new)))
    return F.when(~F.map_contains_key(section, leaf), F.map_concat(others, F.create_map(F.lit(head), whole))).otherwise(members)


def mend(parsed: DataFrame, repair: Repair) -> DataFrame:
    """Records with the ``payload`` mended; it must be a JSON object in every row."""
    steps = [lambda m, w=w, r=r: _renamed(m, w, r) for w, r in repair.names.items()]
    steps += [lambda m, p=p, v=v: _filled(m, p, v) for p, v in repair.values.items()]
    rows = J.compute_once(parsed, {"_members": F.try_variant_get(F.col("payload"), "$", MEMBERS)})
    for step in steps:
        rows = J.compute_once(rows.withColumnRenamed("_members", "_before"), {"_members": step(F.col("_before"))}).drop("_before")
    return J.compute_once(rows.drop("payload"), {"payload": F.to_variant_object("_members")}).drop("_members")
