"""Exact search for the vectors with the greatest inner products.

Every query is scored against every vector, term at a time: each non-zero component of a
query adds its multiple of that dimension's postings to an array of scores, one for each
vector of a block. The best of each block are selected by partition and merged.
Queries and vectors are dealt into blocks by their ids; each pair of blocks is one group
of bounded size, so neither side has to fit in one task.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged

#: Vectors and queries that meet in one group.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
#: Postings that name more than this share of a block's vectors are kept as a full array.
FULL_SHARE = 0.2
_LARGEST = 2**63 - 1


class Postings:
    """One block's vectors by dimension: which of them have a weight there, and the weights."""

    def __init__(self, vectors: list[np.ndarray], reach: int):
        """``reach`` is the greatest sum of absolute weights among the queries."""
        self.size = len(vectors)
        lengths = np.array([len(v) for v in vectors], np.int64)
        values = np.concatenate(vectors) if vectors else np.empty(0, np.int64)
        owner = np.repeat(np.arange(self.size), lengths)
        term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        bound = reach * max(map(abs, (int(values.min()), int(values.max()))), default=0) if len(values) else 0
        # Sums are exact: Python's own integers serve where 64 bits might not do.
        self.kind = np.int32 if bound < 2**31 else np.int64 if bound <= _LARGEST else object
        self.by_term: dict[int, tuple[np.ndarray | None, np.ndarray]] = {}
        order = np.argsort(term, kind="stable")
        order = order[values[order] != 0]
        cuts = np.flatnonzero(np.diff(term[order])) + 1
        for part in np.split(order, cuts) if len(order) else []:
            weights, rows = values[part].astype(self.kind), owner[part]
            if len(rows) > FULL_SHARE * self.size:
                full = np.zeros(self.size, self.kind)
                full[rows] = weights
                rows, weights = None, full
            self.by_term[int(term[part[0]])] = (rows, weights)

    def scores(self, query: np.ndarray) -> np.ndarray:
        total, product = np.zeros(self.size, self.kind), np.empty(self.size, self.kind)
        for term in np.flatnonzero(query).tolist():
            if term in self.by_term:
                rows, weights = self.by_term[term]
                weight = self.kind(query[term]) if self.kind is not object else int(query[term])
                if rows is None:
                    total += np.multiply(weights, weight, out=product)
                else:
                    total[rows] += weights * weight
        return total


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores' positions (all, if fewer), lower positions first among equals; in no order."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    column = column.combine_chunks()
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []


def top_matches(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` holds arrays of integers; those for which the SQL condition ``is_query``
    on ``id`` holds are the queries. Ties go to the smaller id. Rows without an id, and
    vectors that are null or hold a null, take no part. Shorter vectors count as zero
    where they end. Of several rows with one id, the one with the least vector counts.
    Scores beyond 64 bits are given as the nearest 64-bit number.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    stored = staged(usable.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    queries = stored.where(is_query)
    vector_blocks = max(1, ceil(stored.count() / BLOCK_VECTORS))
    query_blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: int, own_name: str, others: int, other_name: str) -> DataFrame:
        return rows.select(
            "*", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other_name),
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        ids, names = right["id"].to_numpy(), left["id"].to_pylist()
        asked = _arrays(left["vector"])
        reach = max((sum(map(abs, q.tolist())) for q in asked), default=0)
        postings = Postings(_arrays(right["vector"]), reach)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for query in asked:
            scores = postings.scores(query)
            rows = best_rows(scores, k + 1)  # the query's own vector may be among them
            best = scores[rows]
            if postings.kind is object:
                best = np.clip(best, -_LARGEST - 1, _LARGEST)
            found.append((ids[rows], best.astype(np.int64)))
        sizes = [len(i) for i, _ in found]
        none = [np.empty(0, np.int64)]
        return pa.table({
            "query_id": left["id"].take(pa.array(np.repeat(np.arange(len(names)), sizes))),
            "id": pa.array(np.concatenate([i for i, _ in found] or none), right["id"].type),
            "score": pa.array(np.concatenate([s for _, s in found] or none), pa.int64()),
        })

    cell = ["vector_block", "query_block"]
    kind = stored.schema["id"].dataType.simpleString()
    partial = (
        dealt(queries, query_blocks, "query_block", vector_blocks, "vector_block").groupBy(*cell)
        .cogroup(dealt(stored, vector_blocks, "vector_block", query_blocks, "query_block").groupBy(*cell))
        .applyInArrow(search, f"query_id {kind}, id {kind}, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = partial.where(F.col("id") != F.col("query_id")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
