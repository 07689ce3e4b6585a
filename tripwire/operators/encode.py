"""Encoders: each fits a small model frame and applies it by a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, code)``: dense 0-based codes per column in ascending
    code-point order of the exact text. Nulls get no code.

    Only distinct values travel: each column's values are de-duplicated map-side
    before the ranking, so the ranked table is as small as the vocabulary.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_cv")).select("_cv.*").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    return stacked.withColumn("code", (F.dense_rank().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str], suffix: str = "") -> DataFrame:
    """Replace each column by its code (NULL for null or unseen values).

    The code table has one row per distinct value; its size is checked against
    ``spark.sql.autoBroadcastJoinThreshold`` by the planner, and a large
    vocabulary falls back to a shuffle join.
    """
    out = df
    for c in columns:
        m = codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = (out.join(m, out[c].cast("string") == m[f"_v_{c}"], "left")
               .drop(f"_v_{c}").withColumnRenamed(f"_code_{c}", f"{c}{suffix}" if suffix else f"_code_{c}"))
        if not suffix:
            out = out.drop(c).withColumnRenamed(f"_code_{c}", c)
    return out


def collapse_rare(df: DataFrame, column: str, threshold: int, out_col: str, token: str = "dk") -> DataFrame:
    """``out_col`` = the value as text when it occurs in more than ``threshold``
    rows of ``df``, else ``token``. Counts are a map-side combined aggregate."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    joined = df.join(counts, df[column].eqNullSafe(counts[column]), "left").drop(counts[column])
    return joined.withColumn(
        out_col, F.when(F.col("_n") > threshold, F.col(column).cast("string")).otherwise(F.lit(token))
    ).drop("_n")


def quantile_cuts_expr(col: str, bins: int) -> Column:
    """Exact percentiles 100*i/bins (i = 1..bins-1), interpolated linearly."""
    return F.percentile(F.col(col), F.array(*[F.lit(i / bins) for i in range(1, bins)]))


def bin_by_cuts(value: Column, cuts: Column) -> Column:
    """Number of cuts strictly below the value (a value equal to a cut goes down)."""
    return F.size(F.filter(cuts, lambda c: c < value)).cast("int")
