"""Corpus jobs of ``(spark, folder)``: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.archive import read_captures, write_archive
from tripwire.llm.common import crc_bucket, read_documents
from tripwire.llm.language import identify_language, learn_languages
from tripwire.llm.manifest import folded, merkle_paths, path_digest, row_digest
from tripwire.llm.mixing import mix_sources, word_count
from tripwire.llm.packing import pack_documents
from tripwire.llm.personal import find_personal_data, learn_spans
from tripwire.llm.phrases import contamination
from tripwire.llm.repeats import remove_repeats
from tripwire.llm.simhash import near_duplicates
from tripwire.llm.toxicity import learn_lexicon, score_toxicity
from tripwire.llm.vectors import near_vectors
from tripwire.llm.whitening import fit_whitening, grid_vectors, whiten


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and read every record back through its index."""
    pages = read_documents(spark, folder, "pages")
    return read_captures(spark, write_archive(spark, pages), pages)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels, by CRC-32 of the id, is held out from learning."""
    docs = read_documents(spark, folder).withColumn("held_out", crc_bucket("doc_id", 4) == 2)
    model = learn_languages(spark, docs.filter("not held_out"))
    return identify_language(spark, docs, model, keep=["doc_id", "held_out"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mix_sources(spark, read_documents(spark, folder))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return near_vectors(spark, read_documents(spark, folder, "embeddings"), cosine=0.9)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read_documents(spark, folder)
    return find_personal_data(spark, docs, learn_spans(spark, docs)).drop("redacted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels, by CRC-32 of the id, is held out from learning."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    lexicon = learn_lexicon(spark, docs, labels.filter(crc_bucket("doc_id", 5) != 0))
    return score_toxicity(spark, docs, lexicon).withColumn("held_out", crc_bucket("doc_id", 5) == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every word of all documents in training sequences of four lengths."""
    return pack_documents(spark, read_documents(spark, folder).select("doc_id", word_count(F.col("text")).alias("size")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand anywhere else."""
    return remove_repeats(spark, read_documents(spark, folder), least=400).drop("kept")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, up to three differing bits."""
    return near_duplicates(spark, read_documents(spark, folder), words=3, bits=3)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked again after a seventh of the documents was tampered with.

    Leaves cover all columns and form one tree a language. Where 7 divides the CRC-32 of
    the id, ``n_chars`` is one higher when the proof is checked; null counts stay.
    """
    docs = read_documents(spark, folder)
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.when(crc_bucket("doc_id", 7) == 0, row_digest(*(fields | {"n_chars": F.col("n_chars") + 1}).values()))
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), row_digest(*fields.values()).alias("leaf"),
                         changed.alias("changed"))
    proven = merkle_paths(spark, leaves)
    checked = proven.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """The first components of every embedding after whitening, fitted on all different embeddings."""
    vectors = grid_vectors(read_documents(spark, folder, "embeddings"), "embedding")
    return whiten(spark, vectors, fit_whitening(spark, vectors, components), keep=["vec_id"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten consecutive words of a benchmark item."""
    found = contamination(spark, read_documents(spark, folder), read_documents(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
