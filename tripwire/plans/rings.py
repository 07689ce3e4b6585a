"""Fraud rings: cards joined by shared e-mail or IP addresses, as one case each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.graph import connected_components
from tripwire.session import written
from tripwire.sources.payments import clean_payments


def shared_addresses(payments: DataFrame) -> DataFrame:
    """``(a, b)``: each card with the smallest card that shares an e-mail or IP address with
    it. These links join the same cards as all pairs would, but only one is kept for each
    card and address."""
    kinds = F.create_map(F.lit("mail"), F.col("mail_id"), F.lit("ip"), F.col("ip_id"))
    used = payments.select("card_id", F.explode(kinds).alias("kind", "address")).dropna().distinct()
    first = used.groupBy("kind", "address").agg(F.min("card_id").alias("b"), F.count(F.lit(1)).alias("cards"))
    return used.join(first.filter("cards > 1"), ["kind", "address"]).select(F.col("card_id").alias("a"), "b")


def ring_totals(spark: SparkSession, payments: DataFrame) -> DataFrame:
    """One row per card of ``payments(card_id, mail_id, ip_id, label, amount_eur)`` with its
    ring, named by the ring's smallest card, and the ring's totals. Payments without a
    card are left out; those without an address link nothing."""
    charged = F.col("label") == 1
    cards = payments.filter("card_id is not null").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(charged).alias("chargebacks"),
        F.sum(F.when(charged, F.col("amount_eur")).otherwise(0.0)).alias("loss"))
    joined = connected_components(spark, shared_addresses(payments)).withColumnsRenamed({"node": "card_id", "root": "ring_id"})
    cards = written(spark, cards.join(joined, "card_id", "left").withColumn("ring_id", F.coalesce("ring_id", "card_id")), "ring-cards")
    rings = cards.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_cards"), F.sum("payments").alias("ring_payments"),
        F.sum("chargebacks").alias("ring_chargebacks"), F.sum("loss").alias("ring_loss"))
    return cards.select("card_id", "ring_id").join(rings, "ring_id").select("card_id", *rings.columns)


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Every card with clean payments, its ring, and what the ring has cost."""
    needed = clean_payments(spark, root).select("card_id", "mail_id", "ip_id", "label", "amount_eur")
    return ring_totals(spark, written(spark, needed, "ring-payments"))
