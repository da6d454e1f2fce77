"""Token counts of whole texts, also of those too long to encode at once.

A long text is encoded in overlapping chunks with offsets. Two neighbouring chunks are
spliced where both have a token boundary that is proven stable: no piece of the
vocabulary holds the two characters around it side by side, so no merge can cross it.
If an overlap has no such boundary, it is widened.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1 << 15
OVERLAP = 1 << 8
_SPACE = "▁"  # stands for a space in the pieces


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model without text normalisation gives."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        self._chunk, self._overlap = chunk, overlap
        self._joined: set[tuple[str, str]] = set()
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                piece = model.id_to_piece(i)
                self._joined.update(zip(piece, piece[1:], strict=False))

    def _begins(self, text: str, start: int) -> list[int]:
        """Where the tokens of ``text``, itself at ``start`` of a longer text, begin."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte; the model counts bytes
        begins = [piece.begin for piece in self._model.encode(text, return_type="proto").pieces]
        return (character[begins] + start).tolist()

    def _splice(self, text: str, left: list[int], right: list[int], start: int) -> int | None:
        """The last stable token boundary after ``start`` that both encodings share."""
        for at in sorted(set(left[bisect_left(left, start + 1) :]).intersection(right), reverse=True):
            pair = tuple(_SPACE if c == " " else c for c in text[at - 1 : at + 1])
            if pair not in self._joined:
                return at
        return None

    def _count_long(self, text: str) -> int:
        total, counted, stop, overlap = 0, 0, self._chunk, self._overlap
        start, left = 0, self._begins(text[:stop], 0)
        while stop < len(text):
            following = max(counted, stop - overlap)
            end = following + max(self._chunk, 2 * overlap)
            right = self._begins(text[following:end], following)
            at = self._splice(text, left, right, following)
            if at is None:
                if following == counted:  # the overlap is the whole chunk: encode a longer one
                    stop = min(len(text), start + 2 * (stop - start))
                    left = self._begins(text[start:stop], start)
                overlap *= 2
                continue
            total += bisect_left(left, at) - (bisect_left(left, counted) if counted else 0)
            start, left, counted, stop, overlap = following, right, at, end, self._overlap
        return total + len(left) - (bisect_left(left, counted) if counted else 0)

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; none for an empty or null text."""
        texts = [text or "" for text in texts]
        short = iter(self._model.encode([t for t in texts if len(t) <= self._chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self._chunk else self._count_long(t) for t in texts]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column | str, model: str) -> Column:
    """The number of tokens of each text, without begin and end tokens."""

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model)
        for texts in batches:
            found = [n for at in range(0, len(texts), 500) for n in counter.count(texts.iloc[at : at + 500].tolist())]
            yield pd.Series(found, dtype="int64")

    counts.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(counts, "bigint")(text)
