"""Quality rules: how much of a text is made of repeated word sequences and lines.

Each text is cut into words at ASCII white space. The hashes of its word n-grams,
for n from 2 to 10, are rolled forward one length at a time in numpy; equal hashes
mark repeated n-grams. The rules limit the share of characters that lie inside
repeated n-grams and repeated lines, with two more limits on symbols and capitals.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that clean prose rarely needs.
SYMBOLS = b"#*$%&|<>"
#: Largest share of a text's word characters inside the copies of its most frequent n-gram.
TOP_GRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
#: Largest share of word characters inside n-grams that occurred earlier in the text.
REPEATED_GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that occurred earlier in the text.
REPEATED_LINE_LIMIT = 0.20
#: Most symbols per word.
SYMBOL_LIMIT = 0.10
#: Largest share of capitals among the ASCII letters.
CAPITALS_LIMIT = 0.50
#: A text with fewer words says too little.
FEWEST_WORDS = 10
#: Largest percentage of words inside repeated five-word windows.
REPEATED_WORDS_PERCENT = 20

REPORT_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " top_gram_share double, repeated_gram_share double, repeated_line_share double,"
    " base_failed boolean, kept boolean"
)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie inside a window of ``length`` words that begins at a marked start."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[: len(starts)] += starts
    edges[length : length + len(starts)] -= starts
    return np.cumsum(edges[:n_words]) > 0


def measure(text: bytes | None) -> tuple:
    """The report of one UTF-8 text, in the order of ``REPORT_TYPE``. A null text has no words."""
    text = text or b""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    dup_lines = sum(lines.values()) - len(lines)

    sizes = np.fromiter(map(len, words), np.int64, n)
    total = max(1, len(joined))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    grams, repeat_words = hashes, 0
    top_share = worst_top = worst_repeat = repeat_share = 0.0
    for length in range(2, 11):
        if n < length:
            break
        grams = grams[:-1] * _BASE + hashes[length - 1 :]
        order = np.argsort(grams, kind="stable")
        ranked = grams[order]
        same = ranked[1:] == ranked[:-1]
        if not same.any():
            break  # no longer n-gram can repeat
        if length in TOP_GRAM_LIMITS:
            bounds = np.flatnonzero(np.concatenate(([True], ~same, [True])))
            copies = np.diff(bounds)
            if copies.max() > 1:
                # Of equally frequent sequences, the longest in characters counts.
                first = order[bounds[:-1][copies == copies.max()]]
                share = copies.max() * (ends[first + length] - ends[first]).max() / total
                top_share, worst_top = max(top_share, share), max(worst_top, share / TOP_GRAM_LIMITS[length])
            continue
        later = np.zeros(len(grams), bool)
        later[order[1:][same]] = True
        if length == 5:
            every = later.copy()
            every[order[:-1][same]] = True
            repeat_words = int(_covered(every, length, n).sum())
        share = sizes[_covered(later, length, n)].sum() / total
        repeat_share = max(repeat_share, share)
        worst_repeat = max(worst_repeat, share / REPEATED_GRAM_LIMITS[length])

    line_share = sum(len(line) * (k - 1) for line, k in lines.items()) / max(1, len(text))
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    letters = capitals + len(joined) - len(joined.translate(None, _SMALL))
    base_failed = n < FEWEST_WORDS or 100 * repeat_words > REPEATED_WORDS_PERCENT * n
    kept = not (
        base_failed
        or worst_top > 1
        or worst_repeat > 1
        or line_share > REPEATED_LINE_LIMIT
        or symbols > SYMBOL_LIMIT * n
        or capitals > CAPITALS_LIMIT * letters
    )
    return (n, chars, symbols, dup_lines, repeat_words, top_share, repeat_share, line_share, base_failed, kept)


_FIELDS = [field.split()[0] for field in REPORT_TYPE.split(",")]


def _reports(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=_FIELDS)


def quality_report(text: Column | str) -> Column:
    """A struct of measures and the verdict ``kept`` for each text.

    Empty, blank and null texts have no words, so they are not kept. Very long
    texts are measured whole. Equal texts get equal reports.
    """
    column = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(_reports, REPORT_TYPE)(column.cast("binary"))
