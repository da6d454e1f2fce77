"""Which tokens of two tokenizers stand for the same characters.

Both tokenizers cut a text into byte ranges. Where both cut at the same byte, the text
falls apart into groups; a token of one is linked to every token of the other in its
group. Shared cuts are found by divide and conquer: a common end near the middle of an
interval splits it in two, and an interval without one is a group.

No token of either tokenizer reaches across the start of a run of white space, so words
are aligned once, many in one go, and remembered. Texts with a carriage return are the
exception; they are aligned whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged
from skyledger.llm.token_ids import byte_letters

#: Words remembered by one process. Beyond it, the half met last is forgotten.
REMEMBERED = 400_000
#: Groups with more links than this have them counted by pair.
LARGE_GROUP = 256
#: Pairs of ids whose counts every task holds: the most frequent ones. The others are joined.
SHARED_PAIRS = 1 << 20
#: Different pairs that a task counts before it passes the counts on.
_PAIRS_AT_ONCE = 4_000_000
_TEXTS_AT_ONCE = 500

_SPACE = "\t-\r \x85\xa0  -     　"
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The positions in ``a_ends`` of the ends that both sides have, in order.

    Both arrays rise and close with the same end. All intervals of one depth are split
    together; each looks for a common end from its middle outwards.
    """
    first, last = np.array([0]), np.array([len(a_ends) - 1])  # the last end is common
    step = np.array([0])
    cuts = [last]
    while len(first):
        at = (first + last) // 2 + np.where(step % 2, -((step + 1) // 2), step // 2)
        inside = (at >= first) & (at < last)
        ends = a_ends[np.where(inside, at, 0)]
        common = inside & (b_ends[np.searchsorted(b_ends, ends)] == ends)
        on = ~common & (step <= last - first + 1)  # an interval without a common end is a group
        cuts.append(at[common])
        first, last = (
            np.concatenate([first[common], at[common] + 1, first[on]]), np.concatenate([at[common], last[common], last[on]])
        )
        step = np.concatenate([np.zeros(2 * common.sum(), np.int64), step[on] + 1])
        open_ = first < last
        first, last, step = first[open_], last[open_], step[open_]
    return np.sort(np.concatenate(cuts))


class Aligned(NamedTuple):
    """The alignment of a stretch of text.

    ``codes`` has the pair of ids of each link, except in large groups: ``many`` counts
    the links of theirs by pair.
    """

    a: int
    b: int
    groups: int
    text: str
    codes: bytes
    many: tuple[tuple[int, int], ...]


class TokenAligner:
    """Aligns a byte-level BPE file (A) with a SentencePiece model (B)."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=b_path)
        alphabet = byte_letters()
        tokens = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self._a_bytes = [bytes(alphabet[c] for c in t) if set(t) <= alphabet.keys() else t.encode() for t in tokens]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, x))) for x in (self._a_bytes, self._b_bytes))
        self._a_names, self._a_closing = (np.array([f"{i}{mark}" for i in range(len(tokens))], object) for mark in ",|")
        self._b_names, self._b_closing = (np.array([f"{i}{mark}" for i in range(len(pieces))], object) for mark in ",;")
        self._words: dict[str, Aligned | None] = {}

    def _aligned(self, text: str, ends: list[int]) -> list[Aligned] | None:
        """The alignment of each stretch of ``text``, which end at the bytes ``ends``.

        The text starts with a space. None where a tokenizer doesn't give its bytes back.
        """
        a_ids = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b_ids = self._b.encode(text[1:], num_threads=1)  # B adds the space itself
        whole = text.encode()
        if b"".join(map(self._a_bytes.__getitem__, a_ids)) != whole or b"".join(map(self._b_bytes.__getitem__, b_ids)) != whole:
            return None
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        a_to = shared_cuts(a_ends, b_ends) + 1  # tokens of A before the end of each group
        b_to = np.searchsorted(b_ends, a_ends[a_to - 1]) + 1
        a_count, b_count = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)

        # Each group's tokens of A, then those of B, each with the mark that follows it.
        names = np.empty(len(a) + len(b), object)
        a_names, b_names = self._a_names[a], self._b_names[b]
        a_names[a_to - 1] = self._a_closing[a[a_to - 1]]
        b_names[b_to - 1] = self._b_closing[b[b_to - 1]]
        names[np.arange(len(a)) + np.repeat(b_to - b_count, a_count)] = a_names
        names[np.arange(len(b)) + np.repeat(a_to, b_count)] = b_names
        names = names.tolist()

        size = len(self._b_bytes)
        links = a_count * b_count
        large = np.flatnonzero(links > LARGE_GROUP)
        links[large] = 0
        link_to = np.cumsum(links)
        group, nth = np.repeat(np.arange(len(links)), links), np.arange(int(link_to[-1]))
        nth -= (link_to - links)[group]
        codes = a[(a_to - a_count)[group] + nth // b_count[group]] * size + b[(b_to - b_count)[group] + nth % b_count[group]]
        codes = codes.astype("<i8").tobytes()

        closing = np.searchsorted(a_ends[a_to - 1], ends)  # the last group of each stretch
        if (a_ends[a_to[closing] - 1] != ends).any():
            return None  # a group reaches over the end of a stretch
        many: dict[int, list[tuple[int, int]]] = {}
        for i in large.tolist():
            left, right = (Counter(x[to[i] - n[i] : to[i]].tolist()) for x, to, n in ((a, a_to, a_count), (b, b_to, b_count)))
            many.setdefault(int(np.searchsorted(closing, i)), []).extend((x * size + y, n * m) for x, n in left.items() for y, m in right.items())
        found, before = [], (0, 0, 0, 0)
        for i, upto in enumerate(zip(a_to[closing].tolist(), b_to[closing].tolist(), (closing + 1).tolist(), link_to[closing].tolist(), strict=True)):
            (a0, b0, g0, l0), (a1, b1, g1, l1) = before, upto
            found.append(Aligned(a1 - a0, b1 - b0, g1 - g0, "".join(names[a0 + b0 : a1 + b1]), codes[8 * l0 : 8 * l1], tuple(many.get(i, ()))))
            before = upto
        return found

    def _word(self, word: str) -> Aligned | None:
        """The alignment of a word with the white space before it, as it is inside a text."""
        found = self._aligned(" a" + word, [2, 2 + len(word.encode())])
        return found[1] if found else None

    def _whole(self, text: str) -> Aligned | None:
        found = self._aligned(" " + text, [1 + len(text.encode())])
        return found[0] if found else None

    def _learn(self, words: set[str]) -> None:
        if len(self._words) > REMEMBERED:  # the words met first recur most
            self._words = dict(islice(self._words.items(), REMEMBERED // 2))
        new = [word for word in words if word not in self._words]
        # White space at the end of a text is cut in another way when something follows.
        closed = [word for word in new if not word[-1].isspace()]
        ends = list(accumulate((len(word.encode()) for word in closed), initial=2))
        found = self._aligned(" a" + "".join(closed), ends)
        if found:
            self._words.update(zip(closed, found[1:], strict=True))
        self._words.update([(word, self._word(word)) for word in new if word not in self._words])

    def align(self, texts: list[str | None]) -> list[list[Aligned] | None]:
        """The stretches of each text, in order; None for texts without tokens."""
        cut = [_SPACED_WORD.findall(" " + text) if text and "\r" not in text else [] for text in texts]
        self._learn(set().union(*cut))
        known = self._words
        out = []
        for text, words in zip(texts, cut, strict=True):
            parts = [known[word] for word in words] if words else [self._whole(text) if text else None]
            out.append(None if None in parts else parts)
        return out


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> TokenAligner:
    return TokenAligner(a_path, b_path)


def _summed(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in rising order, with the sum of their weights."""
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[starts], np.add.reduceat(weights[order], starts) if len(starts) else starts


def aligned_texts(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's alignment: numbers of tokens, groups and links, and the links by pair of ids.

    ``groups_sha256`` is the hash of all groups written as ``a1,a2|b1;a3|b2``. ``pairs``
    and ``weights`` are 64-bit little-endian numbers: A's id times the size of B's
    vocabulary plus B's id, and how often that pair is linked. Texts that are null or
    empty, or that a tokenizer doesn't give back exactly, have no tokens.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ("n_a", "n_b", "n_groups", "n_links")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                out = []
                for parts in aligner.align(batch.column(1).to_pylist()):
                    if parts is None:
                        out.append((0, 0, 0, 0, "", b"", b""))
                        continue
                    a, b, groups, texts, codes, many = zip(*parts, strict=True)
                    joined = np.frombuffer(b"".join(codes), "<i8")
                    more = np.array([link for links in many for link in links], "<i8").reshape(-1, 2)
                    pairs, links = _summed(np.append(joined, more[:, 0]), np.append(np.ones(len(joined), "<i8"), more[:, 1]))
                    digest = hashlib.sha256("".join(texts)[:-1].encode()).hexdigest()
                    out.append((sum(a), sum(b), sum(groups), int(links.sum()), digest, pairs.tobytes(), links.tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names, "groups_sha256", "pairs", "weights"])

    return rows.mapInArrow(run, schema + ", groups_sha256 string, pairs binary, weights binary")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, ``docs`` (documents that link it) and ``best``: no pair of the same A id is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, waiting = np.empty(0, "<i8"), np.empty(0, "<i8"), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new = np.frombuffer(b"".join(waiting), "<i8")
            return _summed(np.append(codes, new), np.append(counts, np.ones(len(new), "<i8")))

        size = 0
        for batch in batches:
            for pairs in batch.column(0).to_pylist():
                waiting.append(pairs)
                size += len(pairs) // 8
                if size > _PAIRS_AT_ONCE:
                    codes, counts = merged()
                    waiting, size = [], 0
                    if len(codes) > _PAIRS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["pair", "docs"])
                        codes, counts = codes[:0], counts[:0]
        codes, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["pair", "docs"])

    summed = aligned.select("pairs").mapInArrow(count, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))
    of_a = Window.partitionBy(F.floor(F.col("pair") / F.lit(b_size)))  # at most one row for each id of B
    return summed.select("pair", "docs", (F.col("docs") == F.max("docs").over(of_a)).alias("best"))


def alignment_report(docs: DataFrame, a_path: str, b_path: str, shared_pairs: int = SHARED_PAIRS, **columns) -> DataFrame:
    """Each document's alignment, with what its links count in the whole corpus.

    ``n_best`` is the number of links whose pair no other pair of the same A id beats,
    ``count_sum`` the sum of the documents that hold each link's pair. The counts of the
    ``shared_pairs`` most frequent pairs go to every task; documents are joined with
    the counts of the others.
    """
    spark = docs.sparkSession
    from sentencepiece import SentencePieceProcessor

    b_size = SentencePieceProcessor(model_file=b_path).get_piece_size()
    aligned = staged(aligned_texts(docs, a_path, b_path, **columns).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = staged(pair_counts(aligned, b_size), "pair-counts")
    frequent = counts.orderBy(F.desc("docs"), "pair").limit(shared_pairs).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(
        (frequent["pair"].to_numpy(), frequent["docs"].to_numpy(), frequent["best"].to_numpy(zero_copy_only=False))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs_of, best_of = shared.value
        for batch in batches:
            rows, others, weights, best, total = [], [], [], [], []
            for row, codes, links in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes, links = np.frombuffer(codes, "<i8"), np.frombuffer(links, "<i8")
                at = np.searchsorted(known, codes)
                hit = at < len(known)
                hit[hit] = known[at[hit]] == codes[hit]
                at, found = at[hit], links[hit]
                rest = codes[~hit].tolist()
                # Sums over the known pairs carry a number of their own instead of a pair.
                rows += [row] * (1 + len(rest))
                others += [-1 - row, *rest]
                weights += [0, *links[~hit].tolist()]
                best += [int(found[best_of[at]].sum())] + [0] * len(rest)
                total += [int((found * docs_of[at]).sum())] + [0] * len(rest)
            values = [pa.array(v, pa.int64()) for v in (rows, others, weights, best, total)]
            yield pa.RecordBatch.from_arrays(values, ["row", "pair", "links", "n_best", "count_sum"])

    looked_up = aligned.select("row", "pairs", "weights").mapInArrow(
        look_up, "row bigint, pair bigint, links bigint, n_best bigint, count_sum bigint"
    )
    sums = looked_up.join(counts, "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.col("links") * F.coalesce("docs", F.lit(0))).alias("count_sum"),
    )
    return aligned.drop("pairs", "weights").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
