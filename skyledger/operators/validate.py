"""Message validation: decode, parse once, check fields and values, give a reason.

Every record ends either accepted (``reason`` NULL) or rejected with the first
reason that applies, in this order:

* ``bad_encoding``   -- the value is NULL or not valid UTF-8;
* ``malformed_json`` -- the text is not exactly one strict JSON value;
* ``missing_field``  -- not an object, or one of the eleven keys is absent
  (a key holding null is present);
* ``invalid_value``  -- a required leaf is null, absent or not of its type.

Bad data never fails a job: every check is a ``try_`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values as J
from skyledger.operators.observations import (
    LEAF_COLUMNS,
    OBSERVATION_COLUMNS,
    failing_leaves,
    is_usual,
    read_usual,
    typed_leaves,
    usual_leaves,
)
from skyledger.schemas import REQUIRED_FIELDS

REASONS = ("bad_encoding", "malformed_json", "missing_field", "invalid_value")


def decoded_body(value: Column) -> Column:
    """The message bytes as text; NULL when NULL or not valid UTF-8 (never replaced)."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse(records: DataFrame) -> DataFrame:
    """Add ``body`` (decoded text), ``payload`` (VARIANT) and ``is_object`` only."""
    body = F.col("body")
    decoded = J.compute_once(records, {"body": decoded_body(F.col("value"))})
    staged = J.compute_once(decoded, {"payload": J.parse_strict(body)})
    is_object = F.when(body.isNotNull(), F.coalesce(F.col("payload").isNotNull() & J.starts_object(body), F.lit(False)))
    return staged.withColumn("is_object", is_object)


def inspect(records: DataFrame) -> DataFrame:
    """Add everything validation knows about each record.

    Columns added: ``body``, ``payload`` (VARIANT), ``is_object``, ``missing``
    (absent top-level keys), ``bad`` (unusable required leaves, only for
    objects holding all eleven keys), ``reason``, the typed observation values
    and ``conditions``. Unused columns are pruned by the optimizer, so callers
    pay only for what they select.
    """
    body = F.col("body")
    decoded = J.compute_once(records, {"body": decoded_body(F.col("value"))})
    staged = J.compute_once(decoded, {"payload": J.parse_strict(body), "_seen": read_usual(body)})
    usual = F.col("payload").isNotNull() & J.starts_object(body) & is_usual(F.col("_seen"))
    return _inspect(J.compute_once(staged, {"_usual": usual}))


def inspect_payload(staged: DataFrame) -> DataFrame:
    """The same for records that have their ``body`` and ``payload`` already."""
    return _inspect(staged)


def _inspect(staged: DataFrame) -> DataFrame:
    """Judge each record by its ``payload``, or take the values already seen in a usual one.

    Reading every value from the VARIANT takes several times as long as the usual
    message needs. That is left to the others, inside ``transform``, so that the code
    generated for a row stays small enough for the JVM to compile.
    """
    body = F.col("body")
    payload = F.col("payload")
    usual = F.col("_usual") if "_usual" in staged.columns else F.lit(False)
    none = F.array().cast("array<string>")
    is_object = F.when(body.isNotNull(), F.coalesce(payload.isNotNull() & J.starts_object(body), F.lit(False)))
    missing = F.array_compact(
        F.array(*[F.when(J.member(payload, f"$.{k}").isNull(), F.lit(k)) for k in REQUIRED_FIELDS])
    )
    leaves = F.transform(F.array(payload), lambda p: _struct(typed_leaves(lambda name: J.member(p, f"$.{name}"))))[0]
    if "_seen" in staged.columns:
        leaves = F.when(usual, _struct(usual_leaves(F.col("_seen")))).otherwise(leaves)
    checked = J.compute_once(
        staged, {"is_object": is_object, "_missing": F.when(usual, none).otherwise(missing), "_leaves": leaves}
    )
    flat = checked.select(
        *[c for c in checked.columns if c not in ("_seen", "_leaves")], *[F.col("_leaves")[c].alias(c) for c in OBSERVATION_COLUMNS]
    )
    has_all = F.col("is_object") & (F.size("_missing") == 0)
    bad = F.when(usual, none).when(has_all, failing_leaves({c: F.col(c) for c in OBSERVATION_COLUMNS}))
    with_bad = J.compute_once(flat, {"bad": bad})
    reason = (
        F.when(body.isNull(), F.lit("bad_encoding"))
        .when(payload.isNull(), F.lit("malformed_json"))
        .when(~has_all, F.lit("missing_field"))
        .when(F.size(F.col("bad")) > 0, F.lit("invalid_value"))
    )
    out = J.compute_once(with_bad, {"reason": reason, "missing": F.when(F.col("is_object"), F.col("_missing"))})
    return out.drop("_missing", "_usual")


def _struct(columns: dict[str, Column]) -> Column:
    return F.struct(*[c.alias(name) for name, c in columns.items()])


def raw_texts(payload: Column) -> dict[str, Column]:
    """The eleven payload members of an accepted, inspected message as the raw table keeps them.

    Objects and the ``weather`` array become JSON text with unknown nested keys
    kept; ``base`` and ``visibility`` become the text of the value; ``dt``,
    ``timezone`` and ``name`` are the typed values.
    """
    typed = ("dt", "timezone", "name")
    return {k: F.col(k) if k in typed else F.try_variant_get(payload, f"$.{k}", "string") for k in REQUIRED_FIELDS}


def decode_messages(records: DataFrame) -> DataFrame:
    return parse(records).select("partition", "offset", "body", "is_object")


def validate_messages(records: DataFrame) -> DataFrame:
    return inspect(records).select("partition", "offset", "reason")


def require_fields(records: DataFrame) -> DataFrame:
    """Object messages lacking any of the eleven keys, with the absent names in payload order."""
    return (
        inspect(records)
        .where(F.col("is_object") & (F.size("missing") > 0))
        .select("partition", "offset", "missing")
    )


def enforce_not_null(records: DataFrame) -> DataFrame:
    """Objects holding all eleven keys whose required values are unusable, naming the leaves."""
    return inspect(records).where(F.size("bad") > 0).select("partition", "offset", "bad")


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Rejected records, unchanged, with their reason."""
    return (
        inspect(records)
        .where(F.col("reason").isNotNull())
        .select("value", "partition", "offset", "timestamp", "reason")
    )


__all__ = [
    "REASONS",
    "LEAF_COLUMNS",
    "decode_messages",
    "decoded_body",
    "enforce_not_null",
    "inspect",
    "quarantine_messages",
    "raw_texts",
    "require_fields",
    "validate_messages",
]


# Reference SQL (DuckDB, over a view named ``topic_messages``) giving each
# record's validation reason by the same rules, written independently of the
# Spark code above with DuckDB's JSON functions.
_INT32 = "-2147483648 AND 2147483647"
_INT64 = "-9223372036854775808 AND 9223372036854775807"


def _sql_int(path: str, bounds: str, doc: str = "doc") -> str:
    text = f"json_extract_string({doc}, '{path}')"
    return (
        f"((json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"OR (json_type({doc}, '{path}') = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+'))) "
        f"AND TRY_CAST({text} AS HUGEINT) BETWEEN {bounds})"
    )


def _sql_leaf(path: str, kind: str) -> str:
    p = "$." + path
    if kind == "number":
        return f"(json_type(doc, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"
    if kind == "int32":
        return _sql_int(p, _INT32)
    if kind == "int64":
        return _sql_int(p, _INT64)
    return f"(json_type(doc, '{p}') = 'VARCHAR')"


def _reasons_sql(with_doc: bool = False) -> str:
    from skyledger.operators.observations import REQUIRED_LEAVES

    present = " AND ".join(f"json_exists(doc, '$.{k}')" for k in REQUIRED_FIELDS)
    leaves = " AND ".join(_sql_leaf(p, k) for p, k, _ in REQUIRED_LEAVES)
    element = (
        f"{_sql_int('$.id', _INT32, 'e')} AND json_type(e, '$.main') = 'VARCHAR' "
        "AND json_type(e, '$.description') = 'VARCHAR'"
    )
    weather = (
        "(json_type(doc, '$.weather') = 'ARRAY' AND json_array_length(doc, '$.weather') > 0 "
        f"AND list_bool_and(list_transform(json_extract(doc, '$.weather[*]'), lambda e: {element})))"
    )
    return f"""
WITH records AS (
    SELECT "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
    FROM topic_messages GROUP BY "partition", "offset"
), decoded AS (
    SELECT "partition", "offset", value, ts, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS body
    FROM records
), parsed AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND trim(body, ' ' || chr(9) || chr(10) || chr(13)) <> ''
                   THEN body::JSON END AS doc
    FROM decoded
)
SELECT "partition", "offset",
    CASE WHEN body IS NULL THEN 'bad_encoding'
         WHEN doc IS NULL THEN 'malformed_json'
         WHEN json_type(doc) <> 'OBJECT' OR NOT ({present}) THEN 'missing_field'
         WHEN NOT coalesce({leaves} AND {weather}, false) THEN 'invalid_value'
    END AS reason{", doc, ts" if with_doc else ""}
FROM parsed
"""


MESSAGE_REASONS_SQL = _reasons_sql()

# Accepted records with their parsed document and raw id, for the dimension SQL.
ACCEPTED_DOCS_SQL = f"""
SELECT "partition", "offset", doc, ts, row_number() OVER (ORDER BY "partition", "offset") AS id
FROM ({_reasons_sql(with_doc=True)}) WHERE reason IS NULL
"""

# Accepted records numbered 1, 2, 3 in (partition, offset) order.
RAW_IDS_SQL = f"""
SELECT "partition", "offset", row_number() OVER (ORDER BY "partition", "offset") AS id
FROM ({MESSAGE_REASONS_SQL}) WHERE reason IS NULL
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH r AS ({MESSAGE_REASONS_SQL})
SELECT reason, count(*) AS messages, count(*) / (SELECT count(*) FROM r) AS share
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
