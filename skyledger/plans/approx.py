"""Approximate answers and sampling for large-scale monitoring.

Sketches keep the per-group state small and mergeable: a DataSketches
HyperLogLog for distinct places (exact coupon lists while a group is small, a
fixed 2^14-register sketch beyond), a quantile summary for temperature
percentiles. Condition
counts have a small key space, so they are counted exactly with map-side
partial aggregation, which is as cheap as a sketch and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

# log2 of the HyperLogLog register count: about 0.8% relative standard error,
# so a 5% error bound is some six standard errors away.
DISTINCT_LG_K = 14

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_places_per_day(accepted: DataFrame) -> DataFrame:
    place = F.to_json(F.struct("name", "sys_country"))
    return accepted.groupBy("date_downloads").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(place, DISTINCT_LG_K)).cast("bigint").alias("places"),
        F.count(F.lit(1)).alias("messages"),
    )


def temperature_quantiles_by_country(accepted: DataFrame) -> DataFrame:
    q = F.percentile_approx("main_temp", list(QUANTILES), QUANTILE_ACCURACY)
    return accepted.groupBy(F.col("sys_country").alias("country")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q")
    ).select(
        "country", "messages",
        *[F.col("_q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(QUANTILES)],
    )


def top_conditions(accepted: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most listed conditions per country (every element of every array counts)."""
    elements = accepted.select("sys_country", F.explode("conditions").alias("c"))
    counts = elements.groupBy(
        F.col("sys_country").alias("country"),
        F.col("c.id").alias("condition_id"),
        F.col("c.main").alias("main"),
        F.col("c.description").alias("description"),
    ).agg(F.count(F.lit(1)).alias("est_count"))
    w = Window.partitionBy("country").orderBy(F.desc("est_count"), "condition_id", "main", "description")
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "country", "rank", "condition_id", "main", "description", "est_count"
    )


def sample_messages(accepted: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each message independently with probability ``fraction``.

    The draw is a hash of (seed, raw id), so the same inputs give the same rows
    however the data is partitioned.
    """
    draw = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(1 << 63))
    return accepted.where(draw < F.lit(fraction)).select("id", "partition", "offset", "body")
