"""Dense, repeatable numbering 1, 2, 3, ... in a total order, without one big partition.

A global ``row_number()`` moves every row into a single task. Here rows are
cut into *buckets* -- ranges of the leading order column of at most
``bucket_width`` values, so a hot key or partition spreads over many buckets.
Each bucket is numbered on its own; a running total of bucket sizes (one row
per bucket, so tiny) gives each bucket's starting number. The result equals a
global numbering, and no task holds more than one bucket's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 18


def bucket_bases(sizes: DataFrame, bucket_cols: Sequence[str], size_col: str, start: Column | int = 0) -> DataFrame:
    """Starting number of each bucket: ``start`` plus the sizes of all earlier buckets.

    ``sizes`` has one row per bucket. The running sum needs a single ordered
    pass, which is fine for a table of bucket counts (rows / bucket width).
    """
    earlier = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return sizes.select(
        *bucket_cols, (start_col + F.coalesce(F.sum(size_col).over(earlier), F.lit(0))).cast("bigint").alias("_base")
    )


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    start: Column | int = 0,
    leading: Sequence[str] = (),
    coarse: str | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in the order ``(*leading, *order_cols)``.

    The order must be total (no ties). Buckets are the ``leading`` columns plus
    ``coarse div bucket_width``; ``coarse`` defaults to the first of
    ``order_cols`` and must be a non-negative integer.
    """
    coarse = coarse or order_cols[0]
    bucket_cols = [*leading, "_bucket"]
    with_bucket = df.withColumn("_bucket", F.floor(F.col(coarse) / F.lit(bucket_width)))
    sizes = with_bucket.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    bases = bucket_bases(sizes, bucket_cols, "_n", start)
    within = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    return (
        with_bucket.join(bases, bucket_cols)
        .withColumn(name, F.col("_base") + F.row_number().over(within))
        .drop("_bucket", "_base")
    )
