"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import (
    alignment,
    centroids,
    decontamination,
    hash_tree,
    languages,
    licenses,
    neighbours,
    quality,
    secrets,
    simhash,
    token_counts,
    token_files,
    transducer,
)
from wellspring.llm.samples import id_remainder
from wellspring.llm.texts import read_documents
from wellspring.session import fresh_path


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read_documents(spark, folder))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, size and checksum."""
    files = fresh_path(spark, "token_files")
    token_files.write_token_files(read_documents(spark, folder), files)
    read = token_files.read_token_files(spark, files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_documents(spark, folder)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    found = languages.identify_languages(documents, languages.fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards by a weighted hash tree."""
    return hash_tree.shard_documents(read_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_documents(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and group of every document."""
    return simhash.near_duplicates(read_documents(spark, folder)).drop("component")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    return transducer.encode_and_decode(read_documents(spark, folder))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of pieces of every document."""
    return token_counts.count_tokens(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    documents, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = quality.score_quality(documents, quality.fit_quality(documents, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_leaks(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 16 clusters, with the spread of each."""
    return centroids.cluster_vectors(read_documents(spark, folder, "embeddings"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as places, and how many of them belong to few sources."""
    found = secrets.scan_secrets(read_documents(spark, folder))
    digest = F.sha2(secrets.told(F.col("plain")), 256)
    return found.select("doc_id", *secrets.count_kinds("plain"), digest.alias("base_sha256"), secrets.told(F.col("spans")).alias("spans"), "n_specific", "n_copied")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of a byte-level and a SentencePiece tokenizer correspond in every document."""
    return alignment.align_tokenizers(read_documents(spark, folder))
