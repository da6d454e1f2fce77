"""Language-model scores by logistic context mixing.

A text is a sequence of words and an end. Each frequent word has a Huffman code; any
other word is an escape followed by the codes of its bytes. So scoring a text means
predicting bits. Each bit has three predictors: its place in the code tree alone, and
two hashed contexts of what came before. Their log-odds are added with weights, chosen
by how often the contexts were seen. The weights are fitted to all training texts, each
half predicted by the counts of the other, and refined along each text.

The counts behind the predictors come from all training texts: every task counts its
own texts, and the tables are summed by a shuffle, in two steps. Tables and codes grow
with the number of training words, up to what a task's memory holds.
"""

from __future__ import annotations

import copy
import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.staging import staged

#: Frequent words with a code of their own, in a corpus of up to GROWS_FROM words; each was seen at least FEWEST times.
CODED_WORDS = 1 << 17
FEWEST = 2
#: Slots for each of the two hashed contexts in such a corpus, as a power of two.
SLOT_BITS = 21
#: Both double whenever the corpus has four times as many words, MOST_DOUBLINGS times at most.
GROWS_FROM = 1 << 23
MOST_DOUBLINGS = 3
#: The most frequent words tell the language; the last one seen is a context.
TELLING = 64
#: Bits of one text that are scored before its weights are refined first. Each step is
#: twice as long as the one before, up to the second number.
BLOCK, LONGEST_BLOCK = 256, 1024
RATE = 0.5
#: Bits that hold a weight back when a text refines it.
INERTIA = 256
#: Sightings of a context that count as few and as many.
FEW, MANY = 1, 16
SMOOTHING = 0.4
#: Text bytes handled at once.
SLICE = 1 << 18
#: Words counted by a task before it passes them on.
COUNTED_AT_ONCE = 500_000
_PARTS = 64
_BUNDLES = 64
_BYTE_WEIGHT = 256  # code-tree weight of a byte before any was seen

#: Where the fitting starts: weights of the three predictors, by sightings (none, few, many) of both contexts.
WEIGHTS = np.array(
    [
        [[1.0, 0.0, 0.0], [0.7, 0.0, 0.7], [0.3, 0.0, 0.6]],
        [[0.8, 0.1, 0.0], [0.9, 0.3, 0.4], [0.1, 0.2, 0.7]],
        [[0.6, 0.5, 0.0], [0.4, 0.5, 0.5], [0.0, 0.4, 0.7]],
    ],
    np.float32,
).reshape(9, 3)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each integer."""
    return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def doublings(words: int) -> int:
    """How often codes and slots double for a corpus of so many words."""
    return min(MOST_DOUBLINGS, max(0, (words // GROWS_FROM).bit_length() - 1) // 2)


class CodeTree:
    """A Huffman code: for each symbol, the inner nodes on its path and the bits taken there."""

    def __init__(self, weights: np.ndarray, first_node: int = 0):
        n = len(weights)
        heap = [(w, i) for i, w in enumerate(weights.tolist())]
        heapq.heapify(heap)
        parent, side = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int8)
        total = np.zeros(2 * n - 1)
        total[:n] = weights
        for node in range(n, 2 * n - 1):
            (w0, a), (w1, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[a, b]], side[b], total[node] = node, 1, w0 + w1
            heapq.heappush(heap, (w0 + w1, node))
        ones = np.zeros(n - 1)
        right = np.flatnonzero(side[: 2 * n - 1])
        ones[parent[right] - n] = total[right]
        odds = np.log(ones / (total[n:] - ones)).astype(np.float32)
        self.__setstate__((parent.astype(np.int32), side, odds, first_node))

    def __getstate__(self) -> tuple:
        """The tree alone is sent to tasks, which lay out the paths: they are many times larger."""
        return self._tree

    def __setstate__(self, tree: tuple) -> None:
        self._tree = tree
        self.odds = tree[2]
        self._depth: np.ndarray | None = None  # until paths are asked for

    @property
    def depth(self) -> np.ndarray:
        """The number of bits in each symbol's code."""
        if self._depth is None:
            self._lay_out()
        return self._depth

    def _lay_out(self) -> None:
        parent, side, odds, first_node = self._tree
        n = len(odds) + 1
        symbols, nodes, bits = [], [], []
        symbol, at = np.arange(n), np.arange(n)
        while len(symbol := symbol[at < 2 * n - 2]):
            at = at[at < 2 * n - 2]
            symbols.append(symbol)
            bits.append(side[at])
            at = parent[at]
            nodes.append(at - n)
        order = np.argsort(np.concatenate(symbols)[::-1], kind="stable")  # from the root down
        self.node = (np.concatenate(nodes)[::-1][order] + first_node).astype(np.int32)
        self.bit = np.concatenate(bits)[::-1][order].astype(np.int8)
        self.spread = _mixed(self.node)
        self._depth = np.bincount(np.concatenate(symbols), minlength=n)
        self.start = np.cumsum(self._depth) - self._depth

    def path(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every bit of the symbols' codes: the symbol's index and the place in ``node`` and ``bit``."""
        depth = self.depth.take(symbols)
        owner = np.repeat(np.arange(len(symbols)), depth)
        at = (self.start.take(symbols) - (np.cumsum(depth) - depth)).take(owner)
        at += np.arange(len(owner))
        return owner, at


class ContextMixer:
    """Codes and predictors; ``counts`` lists the coded words, most frequent first."""

    def __init__(self, counts: list[tuple[bytes, int]], other_words: int, ends: int, slot_bits: int = SLOT_BITS):
        self.slot_bits = slot_bits
        self.word = {word: i for i, (word, _) in enumerate(counts)}
        self.escape, self.end = len(counts), len(counts) + 1
        self.words = CodeTree(np.array([n for _, n in counts] + [other_words + 1, ends + 1], np.float64))
        letters = np.full(256, 1.0 / _BYTE_WEIGHT)
        for word, _ in counts:
            letters += np.bincount(np.frombuffer(word + b" ", np.uint8), minlength=256)
        self.letters = CodeTree(letters, first_node=len(self.words.odds))
        self.odds = np.concatenate([self.words.odds, self.letters.odds])
        self.weights = WEIGHTS
        self.table: np.ndarray | None = None  # log-odds in thousandths times 4, plus the sightings' class

    def trained(self, table: np.ndarray, weights: np.ndarray) -> ContextMixer:
        """The same codes with what was learned; all else is shared."""
        model = copy.copy(self)
        model.table, model.weights = table, weights
        return model

    def coded(self, text: bytes) -> tuple[list[int], list[bytes]]:
        """The codes of a text's words and its end, and the words without one."""
        get, escape = self.word.get, self.escape
        words = text.lower().split()
        codes = [get(word, escape) for word in words]
        rare = [word for word, code in zip(words, codes, strict=True) if code == escape] if escape in codes else []
        codes.append(self.end)
        return codes, rare

    def streams(self, texts: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[np.ndarray, ...]]:
        """Two streams of bits, of words and of spelled bytes: bits per text, node, bit and both contexts' slots."""
        owners = np.array([len(codes) for codes, _ in texts])
        spellers = [i for i, (_, rare) in enumerate(texts) if rare]
        spelled = [b" ".join(texts[i][1]) + b" " for i in spellers]
        symbol = np.fromiter(chain.from_iterable(codes for codes, _ in texts), np.int64, owners.sum())
        owner = np.repeat(np.arange(len(texts)), owners)
        place = np.arange(len(symbol))
        first = np.repeat(np.cumsum(owners) - owners, owners)
        previous = np.where(place > first, np.roll(symbol, 1), -1)
        telling = np.roll(np.maximum.accumulate(np.where(symbol < TELLING, place, -1)), 1)
        language = np.where((place > first) & (telling >= first), symbol[telling], -1)
        yield self._stream(self.words, symbol, owner, len(texts), previous + 2, language + 2)
        if spelled:
            letter = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64)
            speller = np.repeat(spellers, [len(x) for x in spelled])
            history = np.zeros(len(letter), np.int64)
            known = np.ones(len(letter), bool)
            # The last telling word of the text stands for its language.
            last = telling[np.cumsum(owners) - 1]
            spoken = np.where(last >= np.cumsum(owners) - owners, symbol[last], -1)[speller] + 2
            for back in range(1, 5):  # up to four bytes of the same word
                before = np.concatenate((np.full(back, 32), letter[:-back]))[: len(letter)]
                known &= before != 32
                history = history + np.where(known, before << (8 * back - 8), 0)
                if back == 2:
                    pairs = history + (spoken << 16)
            yield self._stream(self.letters, letter, speller, len(texts), pairs, history)

    def _stream(self, tree: CodeTree, symbol, owner, n_texts: int, near, far) -> tuple[np.ndarray, ...]:
        of, at = tree.path(symbol)
        spread = tree.spread.take(at)
        slots = []
        for i, context in enumerate((near, far)):
            mixed = _mixed(context).take(of)
            mixed ^= spread
            mixed *= np.uint32(0x85EBCA6B)
            mixed >>= np.uint32(32 - self.slot_bits)
            mixed += np.uint32(i << self.slot_bits)
            slots.append(mixed.astype(np.int64))
        sizes = np.bincount(owner, tree.depth.take(symbol), n_texts).astype(np.int64)
        return sizes, tree.node.take(at), tree.bit.take(at), *slots

    def count(self, texts: list[tuple[list[int], list[bytes]]], seen: np.ndarray) -> None:
        """Add the bits of coded ``texts`` to ``seen``: zeros and ones of every slot."""
        for _, _, bit, *slots in self.streams(texts):
            for slot in slots:
                np.add.at(seen, 2 * slot + bit, np.uint32(1))

    def _inputs(self, node, near, far) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """The three predictors' log-odds of each bit, and the number of its weights."""
        near_value, far_value = self.table.take(near), self.table.take(far)
        odds = (self.odds.take(node), (near_value >> 2) * np.float32(0.001), (far_value >> 2) * np.float32(0.001))
        return odds, (near_value & 3) * 3 + (far_value & 3)

    def slopes(self, texts: list[tuple[list[int], list[bytes]]], weights: np.ndarray) -> np.ndarray:
        """For each set of weights, the gradient of the texts' log-likelihood and its curvature, as 3 + 9 numbers."""
        total = np.zeros((12, 9))
        for _, node, bit, near, far in self.streams(texts):
            odds, gate = self._inputs(node, near, far)
            chance = 1 / (1 + np.exp(-sum(w.take(gate) * x for w, x in zip(weights.T, odds, strict=True)).clip(-60, 60)))
            missed, spread = bit - chance, chance * (1 - chance)
            for i, x in enumerate(odds):
                total[i] += np.bincount(gate, missed * x, 9)
                for j, y in enumerate(odds[: i + 1]):
                    total[3 + 3 * i + j] = total[3 + 3 * j + i] = total[3 + 3 * i + j] + np.bincount(gate, spread * x * y, 9)
        return total.T

    def score(self, texts: list[tuple[list[int], list[bytes]]]) -> np.ndarray:
        """The log10 probability of each coded text."""
        total = np.zeros(len(texts))
        for sizes, node, bit, near, far in self.streams(texts):
            weights = np.tile(self.weights.T, len(texts))  # per predictor: one for each text and gate
            for text, part, onward in _blocks(sizes):
                odds, gate = self._inputs(node.take(part), near.take(part), far.take(part))
                gate = text * 9 + gate
                sign = bit.take(part) * np.float32(2) - 1
                mixed = sum(w.take(gate) * x for w, x in zip(weights, odds, strict=True))
                against = np.exp(np.minimum(-sign * mixed, 60))
                total -= np.bincount(text, np.log(1 + against), len(texts))
                if onward:
                    gate, against = gate[:onward], against[:onward]
                    missed = sign[:onward] * against / (1 + against)  # the bit minus its probability
                    seen = np.bincount(gate, minlength=9 * len(texts)) + INERTIA
                    for w, x in zip(weights, odds, strict=True):
                        w += RATE * np.bincount(gate, missed * x[:onward], len(w)) / seen
        return total / np.log(10)


def _log_odds(seen: np.ndarray) -> np.ndarray:
    """The table entries of slots whose zeros and ones were ``seen`` so often."""
    zeros, ones = seen.reshape(-1, 2).T.astype(np.float32)
    odds = np.log((ones + SMOOTHING) / (zeros + SMOOTHING)).clip(-8, 8)
    total = zeros + ones
    return ((odds * 1000).astype(np.int16) << 2) + ((total >= FEW).astype(np.int16) + (total >= MANY))


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all their lowest bytes first: small counts take little room."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    import zstandard

    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _blocks(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bits by block: those of every text's first block, then of every second one, and so on.

    Gives each bit's text and place, and how many of the bits, which come first, are of
    texts with a further block.
    """
    longest = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[longest], sizes[longest]
    begin, block = 0, BLOCK
    while begin < sizes[0]:
        length = (sizes - begin).clip(0, block)
        place = np.arange(length.sum()) + np.repeat(starts + begin - (np.cumsum(length) - length), length)
        yield np.repeat(longest, length), place, block * int((sizes > begin + block).sum())
        begin, block = begin + block, min(2 * block, LONGEST_BLOCK)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``SLICE`` bytes, with the index of the first."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= SLICE:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or b"").lower().split())
                if len(counts) > COUNTED_AT_ONCE:
                    yield passed_on()
        yield passed_on()

    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _solved(equations: np.ndarray) -> np.ndarray:
    """The weights that summed Newton steps lead to; where few bits were seen, they stay near ``WEIGHTS``."""
    curvature = equations[:, 3:].reshape(9, 3, 3) + INERTIA * np.eye(3)
    return np.linalg.solve(curvature, (equations[:, :3] + INERTIA * WEIGHTS)[:, :, None])[:, :, 0]


def _fit(texts: DataFrame, codes: Broadcast, tables: Broadcast) -> np.ndarray:
    """Fit the first weights to all ``texts`` in one pass; a text of either ``half`` is predicted by the other's table.

    Each run of texts adds a Newton step from the weights that those before it in the task gave.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((9, 12))
        models = [codes.value.trained(table, WEIGHTS) for table in reversed(tables.value)]
        for batch in batches:
            for half, model in enumerate(models):
                for _, part in _slices(batch.column("text").filter(pc.equal(batch.column("half"), half))):
                    weights = _solved(total)
                    step = model.slopes([model.coded(text) for text in part], weights.astype(np.float32))
                    total[:, :3] += step[:, :3] + (step[:, 3:].reshape(9, 3, 3) @ weights[:, :, None])[:, :, 0]
                    total[:, 3:] += step[:, 3:]
        yield pa.record_batch([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["equations"])

    rows = texts.mapInArrow(run, "equations array<double>").toLocalIterator()
    return _solved(sum((np.array(row["equations"]).reshape(9, 12) for row in rows), np.zeros((9, 12)))).astype(np.float32)


def _train(texts: DataFrame, codes: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """The table that all texts give, and weights fitted to all of them by counts that lack the text at hand."""
    halved = texts.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))  # copies stay together
    slot_bits = codes.value.slot_bits
    counts = [staged(_context_counts(halved.where(F.col("half") == i).select("text"), codes), f"context-counts-{i}") for i in (0, 1)]
    tables = texts.sparkSession.sparkContext.broadcast([_table(part, slot_bits) for part in counts])
    weights = _fit(halved, codes, tables)
    tables.unpersist()
    return _table(counts[0].unionByName(counts[1]), slot_bits), weights


def _context_counts(texts: DataFrame, codes: Broadcast) -> DataFrame:
    """The context counts of texts: for each ``part`` of the table, up to ``_BUNDLES`` rows to be summed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codes.value
        seen = np.zeros(4 << model.slot_bits, np.uint32)
        for batch in batches:
            for _, part in _slices(batch.column(0)):
                model.count([model.coded(text) for text in part], seen)
        for i, part in enumerate(np.split(seen, _PARTS)):
            if part.any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([_packed(part)], pa.binary())], ["part", "seen"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "seen": pa.array([_packed(_summed(table))], pa.binary())})

    counted = texts.mapInArrow(run, "part int, seen binary").withColumn("bundle", F.spark_partition_id() % _BUNDLES)
    return counted.groupBy("part", "bundle").applyInArrow(add, "part int, seen binary")


def _summed(table: pa.Table) -> np.ndarray:
    return sum(_unpacked(x.as_py()) for x in table["seen"])


def _table(counts: DataFrame, slot_bits: int) -> np.ndarray:
    """The log-odds that follow from the summed counts."""

    def odds(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "odds": pa.array([_log_odds(_summed(table)).tobytes()], pa.binary())})

    parts = np.zeros((_PARTS, (2 << slot_bits) // _PARTS), np.int16)
    for row in counts.groupBy("part").applyInArrow(odds, "part int, odds binary").toLocalIterator():
        parts[row["part"]] = np.frombuffer(row["odds"], np.int16)
    return parts.reshape(-1)


def model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies), ``score`` (context mixing), both log10
    probabilities, and ``bits_per_byte``. A null text is an empty one: an end alone.
    Repeated rows are scored each. Without training texts, all words are spelled.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text")
    )
    training = rows.where("not held_out").select("text")
    counts = staged(_word_counts(training), "word-counts")
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = words + ends, distinct + (ends > 0)
    growth = doublings(words)
    frequent = counts.where(F.col("n") >= FEWEST).orderBy(F.desc("n"), "word").limit(CODED_WORDS << growth).toArrow()
    coded = list(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist(), strict=True))
    send = docs.sparkSession.sparkContext.broadcast
    codes = send(ContextMixer(coded, words - sum(n for _, n in coded), ends, SLOT_BITS + growth))
    learned = send((*_train(training, codes), np.array([n for _, n in coded] + [0, ends], np.float64)))
    floor = np.log10(tokens + 0.1 * (kinds + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weights, seen = learned.value
        model = codes.value.trained(table, weights)
        base = np.log10(seen + 0.1) - floor
        for batch in batches:
            for start, texts in _slices(batch.column("text")):
                n_tokens, known, score, rare = [], [], [], []
                coded = [model.coded(text) for text in texts]
                for numbers, words in coded:
                    symbols = np.array(numbers)
                    usual = symbols[symbols != model.escape]
                    n_tokens.append(len(symbols))
                    known.append(int((seen[usual] > 0).sum()))
                    score.append(float(base[usual].sum()))
                    rare.append(list(Counter(words).items()))
                mixed = model.score(coded)
                size = np.array([max(1, len(text)) for text in texts])
                kind = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
                pairs = [[{"word": w, "times": n} for w, n in words] for words in rare]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(start, len(texts)),
                    "held_out": batch.column("held_out").slice(start, len(texts)),
                    "n_tokens": pa.array(n_tokens, pa.int64()),
                    "known": pa.array(known, pa.int64()),
                    "usual": pa.array(score, pa.float64()),
                    "score": pa.array(mixed, pa.float64()),
                    "bits_per_byte": pa.array(-mixed * np.log2(10) / size, pa.float64()),
                    "rare": pa.array(pairs, kind),
                })

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = staged(
        rows.mapInArrow(
            run,
            f"doc_id {id_type}, held_out boolean, n_tokens bigint, known bigint, usual double, score double,"
            " bits_per_byte double, rare array<struct<word: binary, times: bigint>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    # Words without a code are too many to send to every task, so their counts are joined.
    value = F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(floor)
    rest = (
        scored.select("row", F.inline("rare"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.col("times") * value).alias("other"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("other_known"))
    )
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("usual") + F.coalesce("other", F.lit(0.0))).alias("base_score"),
        "score",
        "bits_per_byte",
    )
