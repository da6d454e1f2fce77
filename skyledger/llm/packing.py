"""Packing documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full sequences and a rest. Only the
histogram of piece lengths, at most one row per length, reaches the driver. There,
lengths are placed longest first, each into the packs with the most room left, by
changing counts of packing patterns. The patterns are then joined back to the pieces
by their rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged
from skyledger.llm.token_ids import token_encoder

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Pieces that are ranked together.
BUCKET_ROWS = 200_000
#: The same for pieces that carry their ids, at about 4 KB each.
BUCKET_ROWS_WITH_IDS = 20_000
_TEXTS_AT_ONCE = 1000


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of each document's ids: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``.

    ``ids_crc32`` is over the ids as little-endian unsigned 32-bit integers, which
    ``with_ids`` adds as a binary column. A null or empty text is its end id alone.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    end, width = end_id.to_bytes(4, "little"), 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                owner, start, size, check, total, pieces = [], [], [], [], [], []
                for i, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    for begin in range(0, len(ids), width):
                        piece = ids[begin : begin + width]
                        owner.append(i)
                        start.append(begin // 4)
                        size.append(len(piece) // 4)
                        check.append(zlib.crc32(piece))
                        total.append(len(ids) // 4)
                        if with_ids:
                            pieces.append(piece)
                columns = {"doc_id": batch.column(0).take(pa.array(owner, pa.int64()))}
                for name, values in (("start", start), ("length", size), ("ids_crc32", check), ("doc_tokens", total)):
                    columns[name] = pa.array(values, pa.int64())
                if with_ids:
                    columns["ids"] = pa.array(pieces, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, schema + ", ids binary" * with_ids)


def packing_slots(histogram: dict[int, int], length: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, offset).

    A slot holds consecutive ranks, which go to consecutive sequences. The number of
    slots depends on the number of different lengths, not on the number of pieces.
    """
    slots = []
    packs: list[tuple[int, int, int]] = []  # (minus room, first sequence, sequences), most room first
    sequences = 0
    for size in sorted(histogram, reverse=True):
        rank, left, filled = 0, histogram[size], []
        while left:
            if packs and -packs[0][0] >= size:
                room, first, count = heapq.heappop(packs)
                room = -room
                if count > left:
                    heapq.heappush(packs, (-room, first + left, count - left))
                    count = left
            else:
                room, first, count = length, sequences, left
                sequences += left
            slots.append((size, rank, count, first, length - room))
            if room > size:
                heapq.heappush(packs, (size - room, first, count))
            rank, left = rank + count, left - count
    return slots


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; sequences have no gaps and start at offset 0.

    Pieces that are equal in every column but ``ids`` are interchangeable.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(packing_slots(counts, length), "length bigint, first bigint, pieces bigint, sequence bigint, offset bigint")
    together = BUCKET_ROWS_WITH_IDS if "ids" in pieces.columns else BUCKET_ROWS
    buckets = max(1, ceil(sum(counts.values()) / together))
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = keyed.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = keyed.join(bases, ["length", "bucket"]).withColumn("rank", F.col("base") + F.row_number().over(within) - 1)
    fits = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("pieces"))
    placed = ranked.join(F.broadcast(slots.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & fits)
    return placed.select(
        *pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False, length: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """Encode, cut and pack all documents: one row per piece."""
    return pack(staged(token_pieces(docs, tokenizer, length=length, with_ids=with_ids, **options), "pieces"), length)


def packed_sequences(placed: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = END_ID) -> DataFrame:
    """The training sequences of placed pieces with ids: ``sequence_id``, ``n_tokens``, ``ids``, ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers, padded to ``length`` except
    where the number of tokens is a power of two. ``pieces`` lists the documents'
    parts in order.
    """
    part = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.sum("length").alias("n_tokens"))
    joined = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), (F.lit(length) - F.col("n_tokens")).cast("int")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, joined).otherwise(F.concat(joined, pad)).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"), p["offset"].alias("offset"))).alias("pieces"),
    )
