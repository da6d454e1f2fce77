"""License scans: which licence wordings a text contains, how completely and where.

The templates' word sequences are winnowed into an inverted index. A text's sequences
that occur in the index name candidate templates and where to look. A sequence
alignment within a narrow band around that place then finds the matching words, so
small changes of wording are tolerated, except in the phrases that tell licences apart.
Full licence texts are aligned passage by passage, as parts may be missing or added.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.license_texts import TELLING, TEMPLATES

#: Words per indexed sequence, and sequences per window of the winnowing.
GRAM = 3
WINDOW = 3
#: Words by which an alignment may drift from the place where it was found.
BAND = 8
#: Least share of a template's words that a report needs.
LEAST_COVERAGE = 0.8
#: Words per passage of a long template.
PASSAGE = 128
#: Least share of a long template's indexed sequences in a text worth aligning. A text with
#: four fifths of the words has two fifths of the sequences or more.
LEAST_SEQUENCES = 0.1
MATCH, MISMATCH, GAP = 2, -1, -1

_WORD = re.compile(r"\w+")
_FOUND = "array<struct<license: string, coverage: double, matched_words: int, start: bigint, end: bigint>>"


def _line(words: np.ndarray) -> str:
    """Word numbers as the characters of a string, which is quick to search."""
    return words.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


class LicenseScanner:
    def __init__(
        self, templates: dict[str, str], least_coverage: float = LEAST_COVERAGE, telling: dict[str, list[str]] = TELLING
    ):
        cut = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        known = sorted({word for words in cut.values() for word in words})
        self._number = {word: i for i, word in enumerate(known, 1)}
        self._base = len(known) + 1
        self._templates = {name: np.array([self._number[w] for w in words]) for name, words in cut.items() if words}
        self._least = least_coverage
        self._telling = {
            name: [_line(np.array([self._number.get(w, 0) for w in _WORD.findall(phrase.lower())])) for phrase in telling.get(name, [])]
            for name in self._templates
        }
        self._indexed: dict[str, int] = {}
        self._index: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self._templates.items():
            grams = self._grams(words)
            # Multiplying spreads the sequences' numbers, so that common words aren't preferred.
            order = (grams * 0x9E3779B1) % (1 << 32)
            width = min(WINDOW, len(grams))
            chosen = {i + width - 1 - int(np.argmin(order[i : i + width][::-1])) for i in range(len(grams) - width + 1)}
            self._indexed[name] = len(chosen)
            for at in sorted(chosen):
                self._index[int(grams[at])].append((name, at))
        self._keys = np.array(sorted(self._index))

    def _grams(self, words: np.ndarray) -> np.ndarray:
        """One number per sequence of ``GRAM`` words; 0 if it holds a word of no template."""
        size = max(0, len(words) - GRAM + 1)
        total, valid = np.zeros(size, np.int64), np.ones(size, bool)
        for i in range(GRAM):
            part = words[i : i + size]
            total = total * self._base + part
            valid &= part > 0
        return np.where(valid, total, 0)

    def _align(self, words: np.ndarray, template: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """Matched words, first and last word of the best local alignment near ``template`` moved by ``shift``."""
        best, row = (0, 0, 0, 0), {}
        for i, wanted in enumerate(template.tolist()):
            new: dict[int, tuple[int, int, int]] = {}  # text word: score, matched words, first word
            for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
                same = words[j] == wanted
                score, matched, first = row.get(j - 1, (0, 0, j))
                options = [(score + (MATCH if same else MISMATCH), matched + same, first if score else j)]
                for near in (row.get(j), new.get(j - 1)):
                    if near:
                        options.append((near[0] + GAP, near[1], near[2]))
                top = max(options)
                if top[0] > 0:
                    new[j] = top
                    if (top[0], top[1]) > best[:2]:
                        best = (top[0], top[1], top[2], j)
            row = new
        return best[1:] if best[0] else None

    def _align_long(self, words: np.ndarray, template: np.ndarray, pairs: list[tuple[int, int]]) -> tuple[int, int, int] | None:
        """Like ``_align``, for one copy of a long template; ``pairs`` are places in the template and the text."""
        shifts: dict[int, Counter[int]] = defaultdict(Counter)
        for offset, at in pairs:
            shifts[offset // PASSAGE][at - offset] += 1
        # Start where the text follows the template longest.
        (start, shift), _ = max((((k, s), n) for k, seen in shifts.items() for s, n in seen.items()), key=lambda x: x[1])
        spans, matched = [], 0
        for passages in (range(start, len(template) // PASSAGE + 1), range(start - 1, -1, -1)):
            near = shift
            for k in passages:
                if k not in shifts:
                    continue
                near_shift = max(shifts[k], key=lambda s: (shifts[k][s] - abs(s - near) / PASSAGE, -s))
                if abs(near_shift - near) > len(template) // 4:
                    continue  # of another copy, or a common phrase
                part = template[k * PASSAGE : (k + 1) * PASSAGE]
                at = near_shift + k * PASSAGE
                same = at >= 0 and np.array_equal(words[at : at + len(part)], part)
                found = (len(part), at, at + len(part) - 1) if same else self._align(words, part, at)
                if found and found[0] * 2 > len(part):
                    near = near_shift
                    matched += found[0]
                    spans.append(found[1:])
        return (matched, min(a for a, _ in spans), max(b for _, b in spans)) if spans else None

    def _long_copies(self, words: np.ndarray, name: str, pairs: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """Every copy of a long template."""
        while len({offset for offset, _ in pairs}) >= LEAST_SEQUENCES * self._indexed[name]:
            found = self._align_long(words, self._templates[name], pairs)
            if not found:
                return
            yield found
            left = [(offset, at) for offset, at in pairs if not found[1] - GRAM < at <= found[2]]
            if len(left) == len(pairs):
                return
            pairs = left

    def _short_copies(self, words: np.ndarray, line: str, name: str, shifts: set[int]) -> Iterator[tuple[int, int, int]]:
        """Alignments of a template at every place where it may stand and its telling phrases do."""
        template, last = self._templates[name], None
        for shift in sorted(shifts):
            if last is not None and shift - last <= BAND // 2:
                continue  # within the band of the alignment just made
            last = shift
            around = line[max(0, shift - BAND) : max(0, shift + len(template) + BAND)]
            if all(phrase in around for phrase in self._telling[name]) and (found := self._align(words, template, shift)):
                yield found

    def scan(self, text: str | None) -> list[dict]:
        """The licences found in a text, in text order; where findings overlap, the one with most words."""
        words = _WORD.findall((text or "").lower())
        number = self._number.get
        ids = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        grams = self._grams(ids)
        hits = np.flatnonzero(np.isin(grams, self._keys)) if len(self._keys) else []
        if not len(hits):
            return []
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for at in hits.tolist():
            for name, offset in self._index[int(grams[at])]:
                places[name].append((offset, at))
        line = _line(ids)
        found = []
        for name, pairs in places.items():
            template, telling = self._templates[name], self._telling[name]
            if len(template) > 2 * PASSAGE:
                alignments = self._long_copies(ids, name, pairs)
            else:
                alignments = self._short_copies(ids, line, name, {at - offset for offset, at in pairs})
            for matched, first, end in alignments:
                if matched >= self._least * len(template) and all(phrase in line[first : end + 1] for phrase in telling):
                    found.append((matched, -first, name, first, end, matched / len(template)))
        spans = None
        kept = []
        for matched, _, name, first, end, coverage in sorted(found, reverse=True):
            if all(end < a or first > b for _, a, b, _, _ in kept):
                spans = spans or [m.span() for m in _WORD.finditer(text)]
                kept.append((name, first, end, coverage, matched))
        return [
            {"license": name, "coverage": coverage, "matched_words": int(matched), "start": spans[first][0], "end": spans[end][1]}
            for name, first, end, coverage, matched in sorted(kept, key=lambda x: x[1])
        ]


@lru_cache(maxsize=2)
def _scanner(templates: tuple[tuple[str, str], ...], least_coverage: float) -> LicenseScanner:
    return LicenseScanner(dict(templates), least_coverage)


def license_report(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: dict[str, str] = TEMPLATES,
    least_coverage: float = LEAST_COVERAGE,
) -> DataFrame:
    """One row per document: ``doc_id`` and ``licenses``, the wordings found.

    Each finding has the share and number of the template's words that match, and its
    span in characters. Null, empty and licence-free texts have an empty list.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fixed = tuple(templates.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(fixed, least_coverage)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("matched_words", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = pa.array([scanner.scan(text.as_py()) for text in batch.column(1)], kind)
            yield pa.record_batch([batch.column(0), found], ["doc_id", "licenses"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, licenses {_FOUND}")
