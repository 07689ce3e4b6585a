"""Class rebalancing on a labelled matrix ``(id, features array<double>, label)``.

Oversamplers add interpolated minority rows; cleaners drop rows by their
nearest neighbours. Every neighbour search is the exact blocked join of
:mod:`tripwire.operators.neighbours`; randomness is a seeded hash of row keys,
so results do not depend on partitioning. Label 1 is the minority class.
Columns named in ``by`` split the matrix into groups that are rebalanced apart,
all in one pass: for example, the training rows of each held-out fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.random import seeded_hash, seeded_uniform
from tripwire.operators.neighbours import knn
from tripwire.operators.position import number_rows

# Synthetic rows have no txid; for neighbour searches after oversampling they
# get a ``row_id`` above every real one, from a 62-bit hash of (parent, j), so that
# real rows win ties of equal distance.
ROW_ID_SPAN = 1 << 62


def neighbours(queries: DataFrame, refs: DataFrame, k: int, exclude_self: bool = True,
               by: Sequence[str] = ()) -> DataFrame:
    """``(*by, qid, rid, dist, rank, qlabel, rlabel)`` of the k nearest rows."""
    q = queries.select(*by, F.col("id").alias("qid"), F.col("features").alias("qf"), F.col("label").alias("qlabel"))
    r = refs.select(*by, F.col("id").alias("rid"), F.col("features").alias("rf"), F.col("label").alias("rlabel"))
    nn = knn(q, r, k, exclude_self=exclude_self, by=by)
    # Repeated values make files far smaller than their rows in memory, so Spark would broadcast whole tables here.
    return nn.join(q.drop("qf").hint("merge"), [*by, "qid"]).join(r.drop("rf").hint("merge"), [*by, "rid"])


def class_counts(m: DataFrame) -> tuple[int, int]:
    row = m.agg(F.count_if(F.col("label") == 1).alias("mi"), F.count_if(F.col("label") != 1).alias("ma")).first()
    return int(row["mi"]), int(row["ma"])


def with_shortfall(rows: DataFrame, m: DataFrame, ratio: float, by: Sequence[str]) -> DataFrame:
    """``rows`` of the groups of ``m`` that lack minority rows, with the number
    of minority rows ``_mi`` and the number to add ``_g``; groups with fewer than
    two minority rows have nothing to interpolate and are left out."""
    if by:
        counts = m.groupBy(*by).agg(F.count_if(F.col("label") == 1).alias("_mi"), F.count_if(F.col("label") != 1).alias("_ma"))
        rows = rows.join(counts, list(by))
    else:
        mi, ma = class_counts(m)
        rows = rows.withColumns({"_mi": F.lit(mi), "_ma": F.lit(ma)})
    short = rows.withColumn("_g", F.floor(F.lit(ratio) * F.col("_ma") - F.col("_mi")))
    return short.filter((F.col("_mi") >= 2) & (F.col("_g") > 0)).drop("_ma")


def _as_output(m: DataFrame, by: Sequence[str]) -> DataFrame:
    return m.select(*by, F.col("id").alias("txid"), F.lit(None).cast("long").alias("parent"),
                    F.lit(False).alias("synthetic"), "features", F.col("label").cast("int"),
                    F.col("id").alias("row_id"))


def _interpolate(quota: DataFrame, minority: DataFrame, k: int, seed: int, by: Sequence[str]) -> DataFrame:
    """Synthetic rows for ``quota`` (*by, id, n): n rows per parent, each on the segment
    to one of the parent's k nearest other minority rows, at a seeded u."""
    nn = neighbours(minority, minority, k, by=by).select(*by, F.col("qid").alias("id"), "rid", "rank")
    avail = nn.groupBy(*by, "id").agg(F.max("rank").alias("_kk"))
    jobs = quota.filter(F.col("n") > 0).join(avail, [*by, "id"]).select(
        *by, "id", "_kk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("j"))
    pick = (F.pmod(seeded_hash(f"{seed}-pick", "id", "j"), F.col("_kk")) + 1).cast("int")
    jobs = jobs.withColumn("rank", pick).withColumn("u", seeded_uniform(f"{seed}-u", "id", "j"))
    x = minority.select(*by, "id", F.col("features").alias("x"))
    y = minority.select(*by, F.col("id").alias("rid"), F.col("features").alias("y"))
    j = jobs.join(x.hint("merge"), [*by, "id"]).join(nn.hint("merge"), [*by, "id", "rank"]).join(y.hint("merge"), [*by, "rid"])
    feats = F.zip_with("x", "y", lambda a, b: a + F.col("u") * (b - a))
    row_id = F.pmod(F.xxhash64(F.col("id"), F.col("j")), F.lit(ROW_ID_SPAN)) + F.lit(ROW_ID_SPAN)
    return j.select(*by, F.lit(None).cast("long").alias("txid"), F.col("id").alias("parent"),
                    F.lit(True).alias("synthetic"), feats.alias("features"), F.lit(1).alias("label"),
                    row_id.alias("row_id"))


def smote(m: DataFrame, ratio: float = 0.3, k: int = 5, seed: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """All rows of ``m`` plus floor(ratio * majority - minority) synthetic minority
    rows (``txid`` null, ``parent`` set; ``row_id`` identifies every row). Parents are
    spread evenly in a seeded random order: each gets floor(G / m) rows and the
    first G mod m one more."""
    minority = m.filter(F.col("label") == 1)
    pos = number_rows(minority.select(*by, "id", seeded_hash(seed, "id").alias("_order")), list(by), ["_order", "id"], "_p")
    extra = (F.col("_p") < F.col("_g") % F.col("_mi")).cast("long")
    quota = with_shortfall(pos, m, ratio, by).select(*by, "id", (F.floor(F.col("_g") / F.col("_mi")) + extra).alias("n"))
    return _as_output(m, by).unionByName(_interpolate(quota, minority, k, seed, by))


def adasyn(m: DataFrame, ratio: float = 0.3, k: int = 5, seed: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """As :func:`smote`, with each minority row's share of G proportional to the
    share of majority rows among its k nearest rows of ``m`` (half to even)."""
    minority = m.filter(F.col("label") == 1)
    h = neighbours(minority, m, k, by=by).groupBy(*by, F.col("qid").alias("id")).agg(
        F.count_if(F.col("rlabel") != 1).alias("h"))
    total = h.groupBy(*by).agg(F.sum("h").alias("_all"))
    h = h.join(total, list(by)) if by else h.withColumn("_all", F.lit(total.first()["_all"]).cast("long"))
    quota = with_shortfall(h.filter("_all > 0"), m, ratio, by).select(
        *by, "id", F.bround(F.col("_g") * F.col("h") / F.col("_all"), 0).cast("long").alias("n"))
    return _as_output(m, by).unionByName(_interpolate(quota, minority, k, seed, by))


def _without(m: DataFrame, drop: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of ``m`` that ``drop`` (*by, qid) does not name."""
    return m.join(drop.withColumnRenamed("qid", "id").select(*by, "id").hint("merge"), [*by, "id"], "left_anti")


def edited_keep(m: DataFrame, k: int = 3, clean: str = "majority", by: Sequence[str] = ()) -> DataFrame:
    """Rows kept by edited nearest neighbours: a row is dropped unless all k of its
    nearest other rows share its label; ``clean='majority'`` edits only label 0."""
    targets = m if clean == "both" else m.filter(F.col("label") != 1)
    return _without(m, neighbours(targets, m, k, by=by).filter("rlabel != qlabel").select(*by, "qid").distinct(), by)


def tomek_drop(m: DataFrame, clean: str = "majority", by: Sequence[str] = ()) -> DataFrame:
    """Rows left after removing Tomek links: opposite-label pairs that are each
    other's nearest row; ``majority`` drops the label-0 member, ``both`` both."""
    nn = neighbours(m, m, 1, by=by).select(*by, "qid", "rid", "qlabel", "rlabel")
    back = nn.select(*by, F.col("qid").alias("rid"), F.col("rid").alias("qid"))
    links = nn.join(back, [*by, "qid", "rid"]).filter(F.col("qlabel") != F.col("rlabel"))
    return _without(m, links if clean == "both" else links.filter(F.col("qlabel") != 1), by)


def neighbourhood_cleaning(m: DataFrame, k: int = 3) -> DataFrame:
    """Drop label-0 rows outvoted by their k neighbours (set A) and the label-0
    neighbours of label-1 rows that their neighbours outvote (set B, only when
    label-0 rows number at least half the label-1 rows)."""
    mi, ma = class_counts(m)
    nn = neighbours(m, m, k)
    votes = nn.groupBy("qid", "qlabel").agg(F.count_if(F.col("rlabel") == 1).alias("_ones"))
    a = votes.filter((F.col("qlabel") != 1) & (F.col("_ones") * 2 > k)).select("qid")
    drop = a
    if ma >= 0.5 * mi:
        wrong = votes.filter((F.col("qlabel") == 1) & (F.col("_ones") * 2 < k)).select("qid")
        b = nn.join(wrong, "qid").filter(F.col("rlabel") != 1).select(F.col("rid").alias("qid"))
        drop = a.unionByName(b)
    return m.join(drop.distinct(), m["id"] == F.col("qid"), "left_anti")


def one_sided_selection(m: DataFrame, seed: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Minority rows, one seeded majority seed, and the majority rows whose
    nearest row in that set is a minority row; then Tomek links are removed."""
    majority = m.filter(F.col("label") != 1)
    first = majority.groupBy(*by).agg(F.min(F.struct(seeded_hash(seed, "id"), "id"))["id"].alias("id"))
    c0 = m.filter(F.col("label") == 1).unionByName(majority.join(first, [*by, "id"], "left_semi"))
    others = majority.join(first, [*by, "id"], "left_anti")
    joins = neighbours(others, c0, 1, exclude_self=False, by=by).filter("rlabel = 1").select(*by, F.col("qid").alias("id"))
    return tomek_drop(c0.unionByName(others.join(joins, [*by, "id"], "left_semi")), "majority", by)


def knn_vote(nn: DataFrame) -> DataFrame:
    """``(qid, probability)`` of label 1 by inverse-distance vote; neighbours at
    distance 0, if any, vote alone and equally."""
    g = nn.groupBy("qid").agg(
        F.count_if(F.col("dist") == 0).alias("_z"), F.count_if((F.col("dist") == 0) & (F.col("rlabel") == 1)).alias("_z1"),
        F.sum(F.when(F.col("dist") > 0, 1.0 / F.col("dist"))).alias("_w"),
        F.sum(F.when((F.col("dist") > 0) & (F.col("rlabel") == 1), 1.0 / F.col("dist"))).alias("_w1"))
    p = F.when(F.col("_z") > 0, F.col("_z1") / F.col("_z")).otherwise(F.coalesce(F.col("_w1"), F.lit(0.0)) / F.col("_w"))
    return g.select("qid", p.alias("probability"))
