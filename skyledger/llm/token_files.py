"""Files of token ids: each document compressed on its own with a shared dictionary.

A dataset is a folder with two Parquet tables. ``dictionary`` holds the zstandard
dictionary and its SHA-256. ``shards`` holds one row per run of documents in ascending
id order: the documents' ids, token counts and byte offsets, the dictionary's hash, and
the compressed arrays one after the other. One document is read by picking its shard,
by the range of ids that Parquet's statistics cover, and decompressing its bytes alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.token_ids import token_encoder

END_ID = 1
#: Whole documents that the dictionary is trained on, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 500
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: A shard holds ids from one range of this width, and is closed when its data reach SHARD_BYTES.
IDS_PER_SHARD = 1024
SHARD_BYTES = 16 << 20
_TEXTS_AT_ONCE = 1000

_SHARD = (
    "block bigint, part int, first_id {id}, last_id {id}, dictionary string, n_tokens bigint,"
    " doc_ids array<{id}>, tokens array<bigint>, offsets array<bigint>, data binary"
)


def _stored(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def _dictionary(samples: list[bytes]):
    """A trained dictionary; of too few samples to train on, their bytes themselves."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _id_width(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode all texts, append ``end_id`` to each, and write the dataset to a new folder ``path``.

    A null or empty text is its end id alone. Repeated ids are kept, each with its ids.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    width, end = _id_width(tokenizer), end_id.to_bytes(4, "little")

    chosen = [r[0] for r in rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).collect()]
    sample = [r[0] for r in rows.where(F.col("doc_id").isin(chosen)).select("text").limit(TRAINING_DOCUMENTS).collect()]
    trained = _dictionary([_stored(ids + end, width) for ids in token_encoder(tokenizer).encode(sample)]).as_bytes()
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, width, bytearray(trained))], "dictionary string, id_bytes int, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder = token_encoder(tokenizer)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(trained), write_dict_id=False)
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                ids = [x + end for x in encoder.encode(batch.column(1).to_pylist())]
                frames = pa.array([compressor.compress(_stored(x, width)) for x in ids], pa.binary())
                yield pa.record_batch([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), frames], ["doc_id", "tokens", "frame"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        block, part, held, size = None, 0, [], 0

        def closed() -> pa.RecordBatch:
            ids, tokens, frames = zip(*held, strict=True)
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames]))).tolist()
            row = [block, part, ids[0], ids[-1], name, sum(tokens), list(ids), list(tokens), offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            many = pa.list_(pa.int64())
            schema = pa.schema([
                ("block", pa.int64()), ("part", pa.int32()), ("first_id", kind), ("last_id", kind), ("dictionary", pa.string()),
                ("n_tokens", pa.int64()), ("doc_ids", pa.list_(kind)), ("tokens", many), ("offsets", many), ("data", pa.binary()),
            ])
            for at, *document in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and (at != block or size >= SHARD_BYTES):
                    yield closed()
                    part, held, size = (part + 1 if at == block else 0), [], 0
                block = at
                held.append(document)
                size += len(document[2])
        if held:
            yield closed()

    blocks = F.coalesce(F.floor(F.col("doc_id") / IDS_PER_SHARD), F.lit(-(1 << 62))).cast("bigint")
    frames = rows.mapInArrow(compress, f"doc_id {id_type}, tokens bigint, frame binary")
    ordered = frames.select(blocks.alias("block"), "*").repartition("block").sortWithinPartitions("block", "doc_id", "tokens", "frame")
    ordered.mapInArrow(shards, _SHARD.format(id=id_type)).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_ids``, only those
    documents are decompressed, from the shards that can hold them.
    """
    (stored,) = spark.read.parquet(f"{path}/dictionary").collect()
    name, width, trained = stored["dictionary"], stored["id_bytes"], bytes(stored["data"])
    table = spark.read.parquet(f"{path}/shards")
    id_type = table.schema["first_id"].dataType.simpleString()
    picked, wanted = table, None
    if doc_ids is not None:
        wanted = set(doc_ids)
        in_range = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in wanted]
        picked = table.where(F.array_contains(F.array(*in_range), True) if len(in_range) != 1 else in_range[0]) if wanted else table.limit(0)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
        for batch in batches:
            for block, part, used, ids, tokens, offsets, data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if used != name:
                    raise ValueError(f"shard {block}.{part} was written with dictionary {used}, not {name}")
                starts = np.concatenate(([0], np.cumsum(tokens)))[:-1]
                at = [i for i, owner in enumerate(ids) if wanted is None or owner in wanted]
                arrays = [decompressor.decompress(data[offsets[i] : offsets[i + 1]]) for i in at]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * len(at), pa.int64()),
                    "part": pa.array([part] * len(at), pa.int32()),
                    "doc_id": pa.array([ids[i] for i in at], batch.schema.field("doc_ids").type.value_type),
                    "within": pa.array(starts[at], pa.int64()),
                    "n_tokens": pa.array([tokens[i] for i in at], pa.int64()),
                    "ids": pa.array([np.frombuffer(a, f"<u{width}").astype("<u4").tobytes() for a in arrays], pa.binary()),
                })

    documents = picked.select("block", "part", "dictionary", "doc_ids", "tokens", "offsets", "data").mapInArrow(
        expand, f"block bigint, part int, doc_id {id_type}, within bigint, n_tokens bigint, ids binary"
    )
    # One row per shard: far fewer rows than documents.
    earlier = Window.orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    bases = table.select("block", "part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base"))
    return documents.join(bases, ["block", "part"]).select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids")
