"""Row positions in a total order without funnelling a group into one task.

``row_number`` over a window partitioned only by a class label would send every
row of that class to a single task. Here the order key is cut into buckets: rows
are numbered inside each (group, bucket), and the counts of earlier buckets, a
table of one row per bucket, are added as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import written


def with_positions(
    df: DataFrame,
    group_cols: list[str],
    order_key: Column,
    tie_cols: list[str],
    bucket_width: int | float,
    pos_col: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group in
    ``(order_key, *tie_cols)`` order, and optionally the group size.

    ``order_key`` must be numeric; ``bucket_width`` is the span of order-key values
    numbered by one task. Use this where a span can hold only so many rows, such as
    hourly readings; :func:`number_rows` suits any other order.
    """
    keyed = df.withColumn("_ok", order_key).withColumn("_ob", F.floor(F.col("_ok") / F.lit(bucket_width)))
    inside = Window.partitionBy(*group_cols, "_ob").orderBy("_ok", *tie_cols)
    numbered = keyed.withColumn("_in", F.row_number().over(inside) - 1)
    counts = keyed.groupBy(*group_cols, "_ob").agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(*group_cols).orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols, "_ob",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_bn").over(whole).alias("_gn"),
    )
    joined = numbered.join(offsets, [*group_cols, "_ob"], "inner")
    out = joined.withColumn(pos_col, (F.col("_in") + F.col("_off")).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("_gn"))
    return out.drop("_ok", "_ob", "_in", "_off", "_gn")


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], pos_col: str = "position",
                size_col: str | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group in the order of
    ``order_cols`` (nulls first), and optionally the group size.

    The rows are dealt out by ranges of (group, order) of about equal numbers of rows,
    sorted inside each range and written once, so no group has to fit in one task and
    the keys may be of any type that can be sorted. Rows equal in all of these columns
    are numbered in any order.
    """
    spark = df.sparkSession
    by = [*group_cols, *order_cols]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
    # These ids hold the number of the range above bit 33 and the row's number in it below.
    laid = written(spark, ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered").withColumn(
        "_range", F.shiftright("_row", 33))
    counts = laid.groupBy(*group_cols, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group_cols)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_of_{c}") for c in group_cols], F.col("_range").alias("_of_range"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(whole).alias("_size"))
    match = F.col("_range") == F.col("_of_range")
    for c in group_cols:
        match = match & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    joined = laid.join(starts, match).withColumn(pos_col, F.col("_row") + F.col("_shift"))
    sizes = {size_col: F.col("_size")} if size_col else {}
    return joined.withColumns(sizes).select(*df.columns, pos_col, *sizes)
