"""Rebalancing jobs on clean payments: oversampling, neighbour cleaning, their
combinations, and the out-of-fold nearest-neighbour vote.

The matrix is the clean payments' issuer country, currency, shopper country,
card-code response, merchant (category codes; a null category is -1) and ip
number. It is written once to the work folder, since every neighbour search
reads it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import encode, resample
from tripwire.operators.neighbours import knn
from tripwire.plans.payments import CATEGORY_COLUMNS, assign_folds
from tripwire.session import written
from tripwire.sources.payments import clean_payments

REBALANCE_FEATURES = ["issuercountry", "currencycode", "shoppercountry", "cvcresponse", "accountcode", "ip_id"]
CLASSIFIER_FEATURES = ["issuercountry", "txvariantcode", "amount_eur", "cvcresponse", "accountcode", "ip_id"]


def coded_payments(clean: DataFrame) -> DataFrame:
    """Clean payments with every categorical column replaced by its code (-1 for null)."""
    codes = encode.category_codes(clean, CATEGORY_COLUMNS)
    coded = encode.apply_codes(clean, codes, CATEGORY_COLUMNS)
    return coded.select(*[F.coalesce(F.col(c), F.lit(-1)).alias(c) if c in CATEGORY_COLUMNS else F.col(c)
                          for c in coded.columns])


def feature_matrix(clean: DataFrame, features: list[str]) -> DataFrame:
    """``(id, features array<double>, label)``."""
    coded = coded_payments(clean)
    return coded.select(F.col("txid").alias("id"), F.array(*[F.col(c).cast("double") for c in features])
                        .alias("features"), F.col("label").cast("int"))


def payment_matrix(spark: SparkSession, root: str, features: list[str] | None = None) -> DataFrame:
    return written(spark, feature_matrix(clean_payments(spark, root), features or REBALANCE_FEATURES), "matrix")


def _ids(kept: DataFrame) -> DataFrame:
    return kept.select(F.col("id").alias("txid"), F.col("label").cast("int"))


OVERSAMPLED = ["txid", "parent", "synthetic", "features", "label"]


def smote_oversample(spark: SparkSession, root: str, ratio: float = 0.3) -> DataFrame:
    return resample.smote(payment_matrix(spark, root), ratio).select(*OVERSAMPLED)


def adasyn_oversample(spark: SparkSession, root: str, ratio: float = 0.3) -> DataFrame:
    return resample.adasyn(payment_matrix(spark, root), ratio).select(*OVERSAMPLED)


def edited_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return _ids(resample.edited_keep(payment_matrix(spark, root), 3, "majority"))


def tomek_links(spark: SparkSession, root: str) -> DataFrame:
    return _ids(resample.tomek_drop(payment_matrix(spark, root), "majority"))


def neighbourhood_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return _ids(resample.neighbourhood_cleaning(payment_matrix(spark, root)))


def one_sided_selection(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    return _ids(resample.one_sided_selection(payment_matrix(spark, root), seed))


def _oversampled(spark: SparkSession, root: str, ratio: float) -> DataFrame:
    over = written(spark, resample.smote(payment_matrix(spark, root), ratio), "oversampled")
    return over.withColumnRenamed("row_id", "id")


def _back(kept: DataFrame) -> DataFrame:
    return kept.select(*OVERSAMPLED)


def smote_tomek(spark: SparkSession, root: str, ratio: float = 0.3, clean: str = "both") -> DataFrame:
    return _back(resample.tomek_drop(_oversampled(spark, root, ratio), clean))


def smote_enn(spark: SparkSession, root: str, ratio: float = 0.3, clean: str = "both") -> DataFrame:
    return _back(resample.edited_keep(_oversampled(spark, root, ratio), 3, clean))


def knn_scores(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Out-of-fold probability by a k-nearest-neighbour inverse-distance vote among
    the payments of the other folds."""
    clean = clean_payments(spark, root)
    folds = assign_folds(clean).select(F.col("txid").alias("id"), "fold")
    m = written(spark, feature_matrix(clean, CLASSIFIER_FEATURES).join(folds, "id"), "knn-matrix")
    q = m.select(F.col("id").alias("qid"), F.col("features").alias("qf"), "fold")
    r = m.select(F.col("id").alias("rid"), F.col("features").alias("rf"), "fold")
    nn = knn(q, r, k, apart="fold")
    nn = nn.join(m.select(F.col("id").alias("rid"), F.col("label").alias("rlabel")), "rid")
    p = resample.knn_vote(nn)
    return m.select(F.col("id").alias("txid"), "fold").join(p.withColumnRenamed("qid", "txid"), "txid", "left").select(
        "txid", "fold", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))
