"""Document fingerprints by winnowing: of every window of hashed word sequences, the smallest.

Any passage of at least ``GRAM + WINDOW - 1`` words that two texts share gives them a
common hash. In scripts written without spaces, and in words longer than ``LONGEST``
characters, each character counts as a word. Positions are kept, so that a match can be located. Both the rolling hash
and the sliding minimum are built by doubling: two neighbouring stretches make one of
twice the length. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words per hashed sequence and sequences per window; both are powers of two.
GRAM = 4
WINDOW = 16
PRIME = (1 << 31) - 1
BASE = 1_000_003
_POSITIONS = 1 << 32
SPACE = r"[\x20\x09-\x0D]+"
LONGEST = 40
#: Thai, Lao, Tibetan, Burmese, Khmer, and Chinese and Japanese with their punctuation.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u19E0-\u19FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"


def _pairs(column: str, step: int, join) -> Column:
    """``join(a[i], a[i + step])`` for all i; arrays of at most ``step`` elements stay as they are."""
    size = F.size(column)
    return F.when(
        size > step, F.zip_with(F.slice(column, F.lit(1), size - step), F.slice(column, F.lit(step + 1), size - step), join)
    ).otherwise(F.col(column))


def _rolled(power: int):
    return lambda a, b: (a * power + b) % PRIME


def _words(text: Column) -> Column:
    """The words of a text, with single characters where words aren't set apart."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    # Looking for a long word first is cheaper than taking every word's length.
    long = rf"[^\x20\x09-\x0D]{{{LONGEST + 1}}}"
    words = F.filter(F.split(spaced, SPACE), lambda w: w != "")
    cut = F.flatten(F.transform(words, lambda w: F.when(F.length(w) > LONGEST, F.split(w, "")).otherwise(F.array(w))))
    return F.when(spaced.rlike(long), F.filter(cut, lambda w: w != "")).otherwise(words)


def add_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the selected hashes with their word positions, in text order, as integers.

    Ties go to the rightmost sequence. A text of fewer than ``GRAM`` words gives shorter
    sequences; a null, empty or blank text has an empty fingerprint. Read the integers
    with ``hashes`` and ``positions``.
    """
    step = "_" * max(map(len, [name, *df.columns])) + name  # longer than any column there is
    words = _words(F.coalesce(text_col, F.lit("")))
    out = df.withColumn(step, F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME))))
    length, power = 1, BASE
    while length < GRAM:
        out = out.withColumn(step, _pairs(step, length, _rolled(power)))
        length, power = 2 * length, power * power % PRIME
    # The hash leads, then the position from the right: the minimum is the rightmost smallest hash.
    out = out.withColumn(step, F.transform(step, lambda h, i: h * _POSITIONS + (_POSITIONS - 1 - i)))
    length = 1
    while length < WINDOW:
        out = out.withColumn(step, _pairs(step, length, lambda a, b: F.least(a, b)))
        length *= 2
    return out.withColumn(name, F.array_distinct(step)).drop(step)


def hashes(fingerprint: Column | str) -> Column:
    return F.transform(fingerprint, lambda x: F.shiftright(x, 32))


def positions(fingerprint: Column | str) -> Column:
    return F.transform(fingerprint, lambda x: F.lit(_POSITIONS - 1) - x.bitwiseAND(F.lit(_POSITIONS - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes among all hashes of two arrays; 1 for two empty ones."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(fingerprint: Column | str) -> Column:
    """The fingerprint as hexadecimal ``hash@position`` entries."""
    return F.array_join(
        F.transform(fingerprint, lambda x: F.concat(F.hex(F.shiftright(x, 32)), F.lit("@"), F.hex(F.lit(_POSITIONS - 1) - x.bitwiseAND(F.lit(_POSITIONS - 1))))), " "
    )
