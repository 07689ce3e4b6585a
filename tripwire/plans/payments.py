"""Payment jobs: cleaning, spending-history features, encodings and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.random import seeded_hash
from tripwire.operators import encode, stats
from tripwire.operators.position import number_rows
from tripwire.operators.trailing import AMOUNT_TYPE, Frame, trailing_totals
from tripwire.sources.payments import clean_payments, write_clean_payments

CATEGORY_COLUMNS = ["issuercountry", "txvariantcode", "currencycode", "shoppercountry",
                    "interaction", "verification", "accountcode"]


def _money(col: str) -> F.Column:
    return F.col(col).cast(AMOUNT_TYPE)


def _whole(x: F.Column) -> F.Column:
    """Round half to even to a whole number, as a double."""
    return F.bround(x, 0).cast("double")


def payments_clean(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean payments table (and its quarantine) and read it back."""
    clean_path, _ = write_clean_payments(spark, root)
    return spark.read.parquet(clean_path)


def card_history(clean: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Thirteen spending-history features of each payment's card.

    Trailing frames (30 and 90 days, over the card and over the card with the
    merchant, currency or shopper country) come from :func:`trailing_totals`;
    same-day totals from one aggregate per card and calendar day.
    """
    frames = [
        Frame("card", ("card_id",), (30, 90)),
        Frame("merchant", ("card_id", "accountcode"), (30, 90)),
        Frame("currency", ("card_id", "currencycode"), (30,)),
        Frame("country", ("card_id", "shoppercountry"), (30,)),
    ]
    rows = clean.withColumns({"_day": F.to_date("creationdate"), "_a": _money("amount_eur")})
    tot = trailing_totals(rows, "txid", "creationdate", "amount_eur", frames, bucket_micros, ("card_id", "_day", "_a"))
    day = rows.groupBy("card_id", "_day").agg(F.sum("_a").alias("_ds"), F.count(F.lit(1)).alias("_dc"))
    a = F.col("_a")
    # There are nearly as many card days as payments, too many to broadcast.
    j = tot.join(day.hint("merge"), ["card_id", "_day"])
    return j.select(
        "txid",
        (F.col("card_30_count") - 1).alias("card_count_30d"),
        _whole(F.col("card_30_sum") / F.col("card_30_count")).alias("card_mean_30d"),
        _whole(F.col("card_90_sum") / 12).alias("card_weekly_90d"),
        _whole(F.col("card_30_sum") / 30).alias("card_daily_30d"),
        _whole((F.col("merchant_30_sum") - a) / 30).alias("card_merchant_daily_30d"),
        (F.col("merchant_30_count") - 1).alias("card_merchant_count_30d"),
        _whole((F.col("merchant_90_sum") - a) / 12).alias("card_merchant_weekly_90d"),
        (F.col("_ds") - a).cast("double").alias("card_same_day_amount"),
        (F.col("_dc") - 1).alias("card_same_day_count"),
        _whole((F.col("currency_30_sum") - a) / 30).alias("card_currency_daily_30d"),
        (F.col("currency_30_count") - 1).alias("card_currency_count_30d"),
        _whole((F.col("country_30_sum") - a) / 30).alias("card_country_daily_30d"),
        (F.col("country_30_count") - 1).alias("card_country_count_30d"),
    )


def merchant_history(clean: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Each payment's merchant's other takings and payments over 30 and 90 days."""
    tot = trailing_totals(clean.withColumn("_a", _money("amount_eur")), "txid", "creationdate", "amount_eur",
                          [Frame("m", ("accountcode",), (30, 90))], bucket_micros, ("_a",))
    a = F.col("_a")
    return tot.select(
        "txid",
        _whole((F.col("m_30_sum") - a) / 30).alias("merchant_daily_30d"),
        (F.col("m_30_count") - 1).alias("merchant_count_30d"),
        _whole((F.col("m_90_sum") - a) / 12).alias("merchant_weekly_90d"),
        (F.col("m_90_count") - 1).alias("merchant_count_90d"),
    )


def card_history_features(spark: SparkSession, root: str) -> DataFrame:
    return card_history(clean_payments(spark, root))


def merchant_history_features(spark: SparkSession, root: str) -> DataFrame:
    return merchant_history(clean_payments(spark, root))


def payment_day_key(spark: SparkSession, root: str) -> DataFrame:
    """Day key of each payment and the number of its card's payments that day."""
    clean = clean_payments(spark, root).select("txid", "card_id", "day_key")
    per_day = clean.groupBy("card_id", "day_key").agg(F.count(F.lit(1)).alias("payments"))
    return clean.join(per_day, ["card_id", "day_key"]).select("txid", "day_key", "payments")


def payment_category_codes(spark: SparkSession, root: str) -> DataFrame:
    return encode.category_codes(clean_payments(spark, root), CATEGORY_COLUMNS)


def collapse_issuers_and_cards(clean: DataFrame, issuer_min: int = 3, card_min: int = 10) -> DataFrame:
    """Issuer numbers seen in at most ``issuer_min`` payments and cards seen in at
    most ``card_min`` become 'dk'."""
    out = encode.collapse_rare(clean, "issuer_bin", issuer_min, "issuer_code")
    return encode.collapse_rare(out, "card_id", card_min, "card_code")


def rare_value_collapse(spark: SparkSession, root: str) -> DataFrame:
    return collapse_issuers_and_cards(clean_payments(spark, root)).select("txid", "issuer_code", "card_code")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return stats.class_balance(clean_payments(spark, root))


def payment_class_shares(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_payments(spark, root)
    return stats.class_shares(clean, {
        "cvcresponse": F.col("cvcresponse"),
        "issuercountry": F.col("issuercountry"),
        "shoppercountry": F.col("shoppercountry"),
    })


def payment_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of euro amounts per class, per merchant and over all merchants."""
    clean = clean_payments(spark, root).select("label", "accountcode", "amount_eur")
    # the overall level is a roll-up of the per-merchant value counts
    per_value = clean.groupBy("label", "accountcode", "amount_eur").agg(F.count(F.lit(1)).alias("_c"))
    levels = per_value.select(F.lit(0).alias("_lvl"), "label", "accountcode", "amount_eur", "_c").unionByName(
        per_value.groupBy("label", "amount_eur").agg(F.sum("_c").alias("_c")).select(
            F.lit(1).alias("_lvl"), "label", F.lit(None).cast("string").alias("accountcode"), "amount_eur", "_c"))
    out = stats.box_stats_counted(levels, ["_lvl", "label", "accountcode"], "amount_eur", "_c")
    return out.drop("_lvl")


def assign_folds(clean: DataFrame, k: int = 10, shuffled: bool = False, seed: int = 0,
                 key: str = "txid", time_col: str = "creationdate", label_col: str = "label") -> DataFrame:
    """Stratified folds: within each label, fold i takes the i-th consecutive block
    of rows in ``(time, key)`` order (or a seeded permutation); the first n mod k
    folds get one extra row."""
    order = seeded_hash(seed, key) if shuffled else F.col(time_col)
    pos = number_rows(clean.select(key, label_col, order.alias("_order")), [label_col], ["_order", key], "_p", "_n")
    q = F.floor(F.col("_n") / k)
    m = F.col("_n") % k
    big = m * (q + 1)
    fold = F.when(F.col("_p") < big, F.floor(F.col("_p") / (q + 1))).otherwise(
        m + F.floor((F.col("_p") - big) / q))
    return pos.select(key, F.col(label_col).cast("int").alias(label_col), fold.cast("int").alias("fold"))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return assign_folds(clean_payments(spark, root))
