"""Landed raw rows: reading their JSON text columns back into typed values.

The raw table keeps six payload members as JSON text. These operators expand
them again -- into typed leaf columns, one row per listed weather condition,
or a re-serialised observation -- and judge whether a row is usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values as J
from skyledger.operators.observations import REQUIRED_LEAVES, failing_leaves, typed_leaves
from skyledger.schemas import JSON_TEXT_FIELDS

# Columns of the flattened objects, grouped by payload member.
FLAT_COLUMNS = (
    "coord_lon", "coord_lat", "main_temp", "main_feels_like", "main_temp_min", "main_temp_max",
    "main_pressure", "main_humidity", "visibility", "wind_speed", "wind_deg", "clouds_all",
    "sys_type", "sys_id", "sys_country", "sys_sunrise", "sys_sunset",
)

# Kind each JSON text column must parse to.
_TEXT_KINDS = {"coord": "object", "weather": "array", "main": "object", "wind": "object", "clouds": "object", "sys": "object"}


def with_raw_checks(raw: DataFrame) -> DataFrame:
    """Raw rows plus typed values, ``problems`` and ``usable``.

    ``problems`` lists, in order: 'no_stamp' when a stamp is missing,
    'bad_json' when a JSON text column is NULL, not JSON or the wrong kind,
    then every unusable required leaf. Each JSON text column is parsed once.
    """
    typed_cols = ("dt", "timezone", "name", "visibility")
    renamed = raw.select(*[F.col(c).alias(f"_raw_{c}") if c in typed_cols else F.col(c) for c in raw.columns])
    texts = {k: F.col(k) for k in JSON_TEXT_FIELDS}
    texts["visibility"] = F.col("_raw_visibility")
    parsed = J.compute_once(renamed, {f"_s_{k}": J.parse_strict(v) for k, v in texts.items()})
    sections = {k: F.col(f"_s_{k}") for k in texts}
    leaves = typed_leaves(
        lambda name: sections[name],
        typed={"dt": F.col("_raw_dt"), "timezone": F.col("_raw_timezone"), "name": F.col("_raw_name")},
    )
    wrong_kind = [
        ~F.coalesce(J.is_object(sections[k]) if want == "object" else J.is_array(sections[k]), F.lit(False))
        for k, want in _TEXT_KINDS.items()
    ]
    bad_json = wrong_kind[0]
    for flag in wrong_kind[1:]:
        bad_json = bad_json | flag
    checked = J.compute_once(parsed, {**leaves, "_bad_json": bad_json})
    no_stamp = F.col("date_downloads").isNull() | F.col("time_downloads").isNull()
    problems = F.concat(
        F.array_compact(F.array(F.when(no_stamp, F.lit("no_stamp")), F.when(F.col("_bad_json"), F.lit("bad_json")))),
        failing_leaves({k: F.col(k) for k in leaves}),
    )
    dropped = [f"_s_{k}" for k in texts] + ["_bad_json"] + [f"_raw_{c}" for c in typed_cols]
    return J.compute_once(checked, {"problems": problems}).withColumn("usable", F.size("problems") == 0).drop(*dropped)


def flatten_objects(raw: DataFrame) -> DataFrame:
    """One row per raw row with every required leaf as a typed column; never fails."""
    return with_raw_checks(raw).select("id", *FLAT_COLUMNS)


def explode_conditions(raw: DataFrame) -> DataFrame:
    """One row per element of each row's ``weather`` array, with its position from 0."""
    typed = J.conditions(J.parse_strict(raw["weather"]))
    return raw.select("id", F.posexplode(typed).alias("pos", "c")).select(
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.id").alias("condition_id"),
        F.col("c.main").alias("main"),
        F.col("c.description").alias("description"),
    )


def first_condition_per_observation(raw: DataFrame) -> DataFrame:
    """The condition a fact carries -- the first listed -- and how many were listed.

    Read positionally from the array, so no shuffle or top-1 window is needed.
    """
    typed = J.conditions(J.parse_strict(raw["weather"]))
    return (
        raw.select("id", typed.alias("c"))
        .where(F.size("c") > 0)
        .select(
            "id",
            F.col("c")[0]["id"].alias("condition_id"),
            F.col("c")[0]["main"].alias("main"),
            F.col("c")[0]["description"].alias("description"),
            F.size("c").cast("int").alias("n_conditions"),
        )
    )


def encode_observation(leaves: dict[str, Column], base: Column) -> Column:
    """One JSON object with the eleven keys and only the required leaves, typed; nulls kept."""

    def group(prefix: str) -> Column:
        fields = [(p.split(".")[1], c) for p, _, c in REQUIRED_LEAVES if p.startswith(prefix + ".")]
        return F.struct(*[leaves[c].alias(f) for f, c in fields])

    record = F.struct(
        group("coord").alias("coord"),
        leaves["conditions"].alias("weather"),
        base.alias("base"),
        group("main").alias("main"),
        leaves["visibility"].alias("visibility"),
        group("wind").alias("wind"),
        group("clouds").alias("clouds"),
        leaves["dt"].alias("dt"),
        group("sys").alias("sys"),
        leaves["timezone"].alias("timezone"),
        leaves["name"].alias("name"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
