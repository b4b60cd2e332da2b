"""Corpus jobs of ``(spark, tables_dir)``: each reads its whole table and runs one operator on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepulse.llm import (
    bitplane, bpe, centroids, divergence, html_wrapper, license_scan, line_dedup, ngram_join, order_minhash, packing, quality, warc,
    weighted_minhash,
)
from casepulse.llm.tokens import tokenizer_file
from casepulse.session import new_job_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that a tenth of their source's pages share."""
    return line_dedup.drop_boilerplate_lines(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page as a WARC record and list the records read back from the archives."""
    folder = new_job_dir(spark, "warc")
    return warc.read_archives(warc.write_archives(_table(spark, tables_dir, "pages"), folder), folder)


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order MinHash fingerprints of every document, compared with an edit of it and with the next one."""
    return order_minhash.fingerprint_edits(_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, posterior quality and verdict of every document."""
    return quality.score_quality(_table(spark, tables_dir, "documents"))


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every document's token ids as compressed byte planes and list the documents read back."""
    folder = new_job_dir(spark, "token-planes")
    manifest = bitplane.write_ids(_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return bitplane.read_id_digests(manifest, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of equal and nearly equal texts of every document."""
    return weighted_minhash.duplicate_classes(_table(spark, tables_dir, "documents")).select("doc_id", "class_id")


def shared_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are nine tenths alike."""
    return ngram_join.jaccard_components(_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each source apart."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid and the clusters' inertia."""
    return centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_wrapper.extract_main_text(_table(spark, tables_dir, "pages"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))
