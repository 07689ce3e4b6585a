"""Prepare a text corpus for training: five stages from raw documents to packed sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, read_documents
from tripwire.llm.language import UNKNOWN, identify_language, learn_languages
from tripwire.llm.mixing import mix_sources, word_count
from tripwire.llm.packing import pack_documents
from tripwire.llm.personal import find_personal_data, learn_spans
from tripwire.llm.simhash import near_duplicates

# A text of which no learned language knows a fifth of what it knows of its own texts is in none of them.
LEAST_COVERAGE = 0.2

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and set ``lang`` to it.

    Null texts and texts without letters go, as do those in no learned language.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    judged = identify_language(spark, rows, learn_languages(spark, docs), keep=["doc"])
    kept = judged.filter((F.col("lang_pred") != UNKNOWN) & (F.col("coverage") >= LEAST_COVERAGE))
    return kept.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, once.

    Rows are told apart by a number of their own, so ids may be null or shared.
    """
    doc = F.struct(*docs.columns)
    rows = materialise(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64(doc).alias("content"), doc.alias("doc")), "rows")
    groups = near_duplicates(spark, rows.select("row", "doc.text"), words=3, bits=3, id_col="row")
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "content", "row")
    first = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars`` follows. All documents stay."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("doc"), "text")
    found = find_personal_data(spark, rows, learn_spans(spark, docs), keep=["doc"])
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*(new.get(c, F.col("doc")[c] if c in others else None).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    doc = F.struct(*docs.columns)
    rows = docs.select(F.xxhash64(doc).alias("content"), F.xxhash64(F.lit(1), doc).alias("other"), doc.alias("doc"))
    # Equal rows are numbered, so that each is taken as often as it was drawn.
    number = F.row_number().over(Window.partitionBy("content").orderBy("other"))
    keyed = materialise(spark, rows.select("content", number.alias("number"), "doc"), "rows").withColumn("key", F.struct("content", "number"))
    taken = mix_sources(spark, keyed.select(F.col("key").alias("doc_id"), "doc.source", "doc.text")).filter("copies > 0")
    drawn = keyed.join(taken.select(F.col("doc_id.content"), F.col("doc_id.number"), "copies"), ["content", "number"])
    return drawn.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every word of the mix in a training sequence."""
    return pack_documents(spark, docs.select("doc_id", word_count(F.col("text")).alias("size")))


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before it wrote."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, sf_dir), name)
    return docs
