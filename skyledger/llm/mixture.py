"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how often each of its documents is wanted.
The whole part of that number gives certain copies. For the rest, documents are ranked
by random odds divided by inclusion odds, and the lowest ranks are taken until the
source has its words. Ranks come from a hash of the document's id, so reruns agree.

The rank where a source stops is found from sums over slices of ranks, so no task
sorts a whole source. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SLICES = 4096
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _chance(id_col: str) -> Column:
    """A number between 0 and 1, fixed by the document's id."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(id_col)), 12) + 0.5) / float(1 << 52)


def _rank(chance: Column, share: Column) -> Column:
    """Random odds divided by inclusion odds; null where nothing is left to sample."""
    return F.when((share > 0) & (share < 1), (chance / (1 - chance)) / (share / (1 - share)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code-point order, null last. The targets share
    the total size by weight. No target exceeds ``most_copies`` times its source's
    size; the excess goes to the others by weight.
    """
    everything = Window.partitionBy()  # one row per source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(most_copies)).alias("cap"),
    )
    # Sources reach their caps in the order of cap / weight. ``level`` is what a weight of 1
    # gets if exactly the sources before this one are capped.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / weight_left)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return levels.withColumn("level", open_level["level"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")
    )


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
) -> tuple[DataFrame, DataFrame]:
    """The sized documents (``doc_id``, ``source``, ``size``) and one row per source.

    A source's row holds its size, target, certain ``copies``, the ``share`` to sample
    and the highest ``last_rank`` that the sample takes.
    """
    sized = staged(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size")),
        "mixture-sizes",
    )
    totals = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = staged(
        totals.select("*", F.floor(ratio).alias("copies"), (ratio - F.floor(ratio)).alias("share")).withColumn(
            "wanted", F.col("target") - F.col("copies") * F.col("source_size")
        ),
        "mixture-sources",
    )
    chance = _chance("doc_id")
    ranked = sized.select("source", "size", chance.alias("chance"), F.floor(chance * SLICES).alias("slice"))
    # Words of all earlier slices, from one row per source and slice.
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ranked.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(plan.select(F.col("source").alias("_source"), "wanted", "share"), F.col("source").eqNullSafe(F.col("_source")))
        .where("before <= wanted")
    )
    last = slices.groupBy("source").agg(F.max_by(F.struct("slice", "before", "wanted", "share"), "slice").alias("last")).select(F.col("source").alias("_source"), "last.*")
    # Within the slice where a source stops, a document is in if the greater part of it fits.
    inside = Window.partitionBy("source").orderBy("chance")
    ends = (
        ranked.withColumnRenamed("slice", "_slice")
        .join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("slice")))
        .withColumn("through", F.col("before") + F.sum("size").over(inside))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("wanted"), _rank(F.col("chance"), F.col("share")))).alias("inner_rank"),
            F.first(_rank(F.col("slice") / F.lit(float(SLICES)), F.col("share"))).alias("slice_rank"),
        )
        .select(F.col("source").alias("_source"), F.coalesce("inner_rank", "slice_rank").alias("last_rank"))
    )
    cuts = plan.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "wanted")
    return sized, staged(cuts, "mixture-cuts")


def _copies(id_col: str) -> Column:
    taken = _rank(_chance(id_col), F.col("_plan.share")) <= F.col("_plan.last_rank")
    return F.col("_plan.copies") + F.when(taken, 1).otherwise(0)


def mixed_sizes(docs: DataFrame, **columns) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    A null source is a source of its own. Null and blank texts have size 0 and are
    never taken. Rows that repeat an id are taken or left together.
    """
    sized, cuts = mixing_plan(docs, **columns)
    plan = cuts.select(F.struct("*").alias("_plan"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_plan.source"))).select(
        "doc_id", "size", "_plan.source_size", "_plan.target", (F.col("size") * _copies("doc_id")).alias("taken")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``; a document taken n times is n rows."""
    _, cuts = mixing_plan(docs, id_col=id_col, source_col=source_col, **options)
    plan = cuts.select(F.struct("*").alias("_plan"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs[id_col].alias("_id"), docs[source_col].cast("string").alias("_source"))
    return (
        rows.join(plan, F.col("_source").eqNullSafe(F.col("_plan.source")))
        .select("_row", F.explode(F.array_repeat(F.lit(0), _copies("_id").cast("int"))))
        .select("_row.*")
    )
