"""Clean payments: validate, filter, de-duplicate, label, convert and quarantine.

The export has one line per payment, sometimes twice (identical lines, same txid).
Refused payments and payments with an unknown mail or issuer id are not part of
the study. Rows that cannot be converted (an unknown currency or an id that is
not a number) are set aside in a quarantine table with the reason, not dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions import payments as pf
from tripwire.sources.tables import read_table
from tripwire.session import work_path

CLEAN_COLUMNS = [
    "txid", "creationdate", "day_key", "issuercountry", "txvariantcode", "issuer_bin",
    "amount_eur", "currencycode", "shoppercountry", "interaction", "verification",
    "cvcresponse", "accountcode", "mail_id", "ip_id", "card_id", "label",
]


def _converted(raw: DataFrame, rates: dict[str, float] | None) -> DataFrame:
    kept = (
        raw.filter(~F.col("status").eqNullSafe("Refused"))
        .filter(~F.coalesce(pf.unknown_marker(F.col("issuer_id")), F.lit(False)))
        .filter(~F.coalesce(pf.unknown_marker(F.col("mail_id")), F.lit(False)))
        .dropDuplicates(["txid"])
    )
    rate = pf.euro_rate(F.col("currencycode"), rates)
    return kept.select(
        "*",
        (F.col("amount") * rate).alias("amount_eur"),
        pf.issuer_bin(F.col("issuer_id")).alias("issuer_bin"),
        pf.number_after_prefix(F.col("mail_id"), "email").alias("mail_num"),
        pf.number_after_prefix(F.col("ip_id"), "ip").alias("ip_num"),
        pf.number_after_prefix(F.col("card_id"), "card").alias("card_num"),
    ).withColumn(
        "reject_reason",
        F.concat_ws(
            ",",
            F.when(rate.isNull(), F.lit("currency")),
            F.when(F.col("issuer_bin").isNull() & F.col("issuer_id").isNotNull(), F.lit("issuer_id")),
            F.when(F.col("mail_num").isNull() & F.col("mail_id").isNotNull(), F.lit("mail_id")),
            F.when(F.col("ip_num").isNull() & F.col("ip_id").isNotNull(), F.lit("ip_id")),
            F.when(F.col("card_num").isNull() & F.col("card_id").isNotNull(), F.lit("card_id")),
        ),
    )


def split_payments(raw: DataFrame, rates: dict[str, float] | None = None) -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, quarantine)`` from raw export rows.

    ``clean`` has the columns of :data:`CLEAN_COLUMNS`, one row per txid.
    ``quarantine`` keeps the raw columns of rejected rows plus ``reject_reason``.
    """
    conv = _converted(raw, rates)
    clean = conv.filter(F.col("reject_reason") == "").select(
        "txid",
        "creationdate",
        pf.day_key(F.col("creationdate")).alias("day_key"),
        "issuercountry",
        "txvariantcode",
        "issuer_bin",
        "amount_eur",
        "currencycode",
        "shoppercountry",
        "interaction",
        "verification",
        pf.clamp_cvc(F.col("cvcresponse")).alias("cvcresponse"),
        "accountcode",
        F.col("mail_num").alias("mail_id"),
        F.col("ip_num").alias("ip_id"),
        F.col("card_num").alias("card_id"),
        F.col("status").eqNullSafe("Chargeback").cast("int").alias("label"),
    )
    quarantine = conv.filter(F.col("reject_reason") != "").select(*raw.columns, "reject_reason")
    return clean, quarantine


def clean_payments(spark: SparkSession, root: str, rates: dict[str, float] | None = None) -> DataFrame:
    """Clean payments from the ``card_payments`` table in folder ``root`` (not written)."""
    return split_payments(read_table(spark, root, "card_payments"), rates)[0]


def write_clean_payments(spark: SparkSession, root: str, out: str | None = None,
                         rates: dict[str, float] | None = None) -> tuple[str, str]:
    """Write the clean table and its quarantine as Parquet; return both paths."""
    out = out or work_path(spark, "payments_clean")
    clean, quarantine = split_payments(read_table(spark, root, "card_payments"), rates)
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return clean_path, quarantine_path
