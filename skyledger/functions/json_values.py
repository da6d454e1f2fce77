"""Reading JSON text strictly and pulling typed leaves out of it.

Bodies are parsed once into Spark's VARIANT type and every leaf is read from
that value, so a message is never re-parsed per field. Everything here is a
built-in expression and runs inside whole-stage code generation.

Type rules for a leaf (absent, JSON null or the wrong kind all give SQL NULL):

* number  -- a JSON number (integer, fraction or exponent form);
* int32 / int64 -- a JSON integer, or a JSON string holding only an optional
  minus sign and digits; anything with a fraction is rejected, as is a value
  outside the type's range;
* string  -- a JSON string (empty allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")
_INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_strict(text: Column) -> Column:
    """Parse text that must be exactly one JSON value; NULL otherwise.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows, so trailing junk would pass. Counting the elements of ``[0,text]``
    rejects anything after the value except a ``]``, which would close that array
    early; in ``[text,0]`` such a ``]`` leaves one element instead of two. Together
    they leave only white space after the value.
    """
    alone = (F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]"))) == 2) & (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    )
    return F.when(alone, F.try_parse_json(text))


def starts_object(text: Column) -> Column:
    """True when the first non-blank character of the text opens an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def member(value: Column, path: str) -> Column:
    """The VARIANT at a JSON path: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(value, path, "variant")


def kind(value: Column) -> Column:
    """Spark's name for the variant's type, e.g. ``BIGINT``, ``STRING``, ``OBJECT<...>``."""
    return F.schema_of_variant(value)


def as_number(value: Column) -> Column:
    """A JSON number as DOUBLE."""
    k = kind(value)
    return F.when(k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))


def _integer_text(value: Column) -> Column:
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    return F.when((k.isin(*_INTEGER_KINDS) | (k == "STRING")) & text.rlike(_INTEGER_TEXT), text)


def as_int(value: Column) -> Column:
    """A JSON integer or quoted integer that fits in 32 bits."""
    return _integer_text(value).try_cast("int")


def as_long(value: Column) -> Column:
    """A JSON integer or quoted integer that fits in 64 bits."""
    return _integer_text(value).try_cast("bigint")


def as_string(value: Column) -> Column:
    """A JSON string."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_text(value: Column) -> Column:
    """Any scalar as its text (a string's content, a number as written); NULL for JSON null."""
    return F.try_variant_get(value, "$", "string")


def as_json(value: Column) -> Column:
    """The value serialised back to JSON text."""
    return F.to_json(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_array(value: Column) -> Column:
    return kind(value).startswith("ARRAY")


def conditions(value: Column) -> Column:
    """The ``weather`` array as ``array<struct<id int, main string, description string>>``.

    Elements keep their order; a field that is absent or of the wrong kind is
    NULL in its element. NULL when the value is not an array.
    """
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.transform(
        elements,
        lambda e: F.struct(
            as_int(member(e, "$.id")).alias("id"),
            as_string(member(e, "$.main")).alias("main"),
            as_string(member(e, "$.description")).alias("description"),
        ),
    )


def conditions_valid(typed: Column) -> Column:
    """A non-empty condition array whose every element has all three fields."""
    return (F.size(typed) > 0) & F.forall(
        typed, lambda c: c["id"].isNotNull() & c["main"].isNotNull() & c["description"].isNotNull()
    )


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row.

    Predicate pushdown substitutes a column's definition into every filter
    that mentions it; for a JSON parse referenced by dozens of leaf readers
    that would re-parse the body for each of them. The columns are computed in
    an ordinary projection (where shared subexpressions are evaluated once)
    and then passed through a one-element ``inline`` generator, which keeps
    them as plain attributes that filters cannot be pushed beneath.
    """
    temp = {n: f"_once_{n}" for n in columns}
    computed = df.select("*", *[c.alias(temp[n]) for n, c in columns.items()])
    fenced = computed.select(
        *[F.col(c) for c in df.columns],
        F.inline(F.array(F.struct(*[F.col(temp[n]).alias(n) for n in columns]))),
    )
    return fenced
