"""Near-duplicate groups by SimHash: fingerprints linked at a few differing bits.

Two fingerprints that differ in at most ``radius`` bits agree on all but ``radius``
of any set of bit blocks. Fingerprints that agree on such a choice of blocks form a
shard. A BK-tree over each shard finds its links, following only the edges whose
distance lies within the radius. Every pair of linked fingerprints meets in some
shard, so no link is lost. Shards are brought together by a shuffle: a broadcast of
all trees would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import component_roots, merge
from skyledger.llm.staging import staged

WORDS_PER_SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42
#: Fingerprints that one shard holds on average, when bits are spread evenly.
SHARD_SIZE = 64
#: Rows of shards that one task takes.
ROWS_PER_TASK = 60_000
#: Pairs of a query and a tree node compared at once.
FRONTIER = 1 << 21

_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, words_per_shingle: int = WORDS_PER_SHINGLE) -> int:
    """The SimHash of a UTF-8 text: each bit is the majority of that bit over all shingles.

    Letters A-Z are lower-cased. A text of fewer words than a shingle is one shingle;
    a text without words has fingerprint zero.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1 :].tolist(), strict=True)),
        np.uint64,
        len(starts),
    )
    # Eight bits at a time are counted in the bytes of one word, for at most 255 hashes.
    cuts = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, cuts)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and its fingerprint as a signed 64-bit integer."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "bits"])

    return rows.mapInArrow(run, f"id {id_type}, bits bigint")


def shard_links(shard: np.ndarray, value: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row of its linked group within its shard.

    One BK-tree per shard holds that shard's values; all trees are built and searched
    together, one level at a time.
    """
    n = len(value)
    _, first, place = np.unique(shard, return_index=True, return_inverse=True)
    root = first[place]
    width = np.int64(65)
    node, slot = root.copy(), np.full(n, -1, np.int64)
    falling = np.flatnonzero(root != np.arange(n))
    while falling.size:
        distance = np.bitwise_count(value[falling] ^ value[node[falling]]).astype(np.int64)
        edges, at, which = np.unique(node[falling] * width + distance, return_index=True, return_inverse=True)
        child = falling[at]
        slot[child] = edges
        node[falling] = child[which]
        falling = falling[falling != child[which]]

    by_slot = np.argsort(slot, kind="stable")
    slots = slot[by_slot]
    group = np.arange(n)
    work = [(np.arange(i, min(i + FRONTIER, n)), root[i : i + FRONTIER]) for i in range(0, n, FRONTIER)]
    while work:
        query, at = work.pop()
        distance = np.bitwise_count(value[query] ^ value[at]).astype(np.int64)
        near = (distance <= radius) & (query != at)
        if near.any():
            group = merge(group, query[near], at[near])
        low = np.searchsorted(slots, at * width + np.maximum(distance - radius, 0), "left")
        high = np.searchsorted(slots, at * width + np.minimum(distance + radius, 64), "right")
        counts = high - low
        for part in np.array_split(np.arange(len(query)), max(1, ceil(counts.sum() / FRONTIER))):
            size = counts[part]
            if total := int(size.sum()):
                offset = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
                work.append((np.repeat(query[part], size), by_slot[np.repeat(low[part], size) + offset]))
    return group


def _block_masks(radius: int, n_values: int) -> list[int]:
    """Masks of the block choices: as few blocks as keep the average shard small."""
    for blocks in range(radius + 1, 2 * radius + 1):
        if n_values / 2 ** (64 * (blocks - radius) / blocks) <= SHARD_SIZE:
            break
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(block, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_values(values: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that join all of the distinct ``bits`` at most ``radius`` bits apart.

    Only enough links to connect each shard's groups are returned, not all pairs.
    """
    n = values.count()
    masks = _block_masks(radius, n)
    tasks = max(1, ceil(n * len(masks) / ROWS_PER_TASK))
    shards = values.select(
        "bits", F.inline(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)]))
    ).select("bits", F.xxhash64("choice", "part").alias("shard"))

    def link(table: pa.Table) -> pa.Table:
        bits = table.column("bits").to_numpy()
        group = shard_links(table.column("shard").to_numpy(), bits.view(np.uint64), radius)
        moved = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": bits[moved], "b": bits[group[moved]]})

    return shards.groupBy(F.pmod("shard", F.lit(tasks)).alias("task")).applyInArrow(
        lambda table: link(table.drop_columns("task") if "task" in table.column_names else table), "a bigint, b bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that
    differ in at most ``radius`` bits. Null, empty and blank texts share fingerprint
    zero. Repeated rows stay repeated. A group whose ids are all null has a null id.
    """
    prints = staged(fingerprints(docs, id_col, text_col), "simhash")
    firsts = staged(prints.groupBy("bits").agg(F.min("id").alias("first")), "simhash-values")
    roots = component_roots(linked_values(firsts.select("bits"), radius))
    members = firsts.join(roots, firsts.bits == roots.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    members = staged(members, "simhash-members")
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.select("bits", "root").join(smallest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = MAX_DISTANCE
) -> DataFrame:
    """The documents with one left of each near-duplicate group: that of the smallest id.

    Ids may be missing or repeated: a null id comes after all others, and texts with the
    same id are told apart by their digest. Of several rows with the same id and text,
    one stays.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))))
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), digest.alias("digest"))
    name = "_" * max(map(len, docs.columns)) + "key"  # longer than any column there is
    keyed = docs.withColumn(name, key)
    groups = near_duplicate_groups(keyed, name, text_col, radius)
    kept = staged(
        groups.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias(f"{name}_kept")).count(), "simhash-kept"
    )
    match = F.col(name) == F.col(f"{name}_kept")
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return keyed.join(kept, match, "left_semi").drop(name)
    single = keyed.join(kept.where("count = 1"), match, "left_semi")
    return single.unionByName(keyed.join(repeated, match, "left_semi").dropDuplicates([name])).drop(name)
