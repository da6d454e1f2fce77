"""Small scalar expressions of the fact load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_int(x: Column) -> Column:
    """Round to an integer with halves to even (2.5 -> 2, 3.5 -> 4, 3.6 -> 4)."""
    return F.bround(x, 0).try_cast("int")


def row_hash(*parts: Column) -> Column:
    """MD5 of the decimal texts joined with no separator, in 8-4-4-4-12 form.

    The formula is kept so that hashes match those already stored. Its input is
    ambiguous -- (11, 1, 11) and (111, 1, 1) give the same text -- so the hash
    is never used as a key.
    """
    digest = F.md5(F.concat(*[p.cast("string") for p in parts]))
    return F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
