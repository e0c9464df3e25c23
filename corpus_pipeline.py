"""From raw documents to training-ready pieces: filter, drop near-duplicates and benchmark leaks, encode.

Each stage takes all documents that the stage before kept and returns the ones
it keeps, with their columns unchanged; the last one returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.llm import decontamination, languages, quality, simhash, transducer
from wellspring.llm.texts import keep_whole, read_documents
from wellspring.session import fresh_path, remove_stage


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages of ``lang``; those without a letter go."""
    tagger = languages.fit_languages(docs)
    if tagger is None:
        return docs
    found = languages.identify_languages(keep_whole(docs), tagger, carry=("row",))
    return found.where(F.col("lang_pred") != languages.UNDETERMINED).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score at least as high as good ones do; without any labels all stay."""
    model = quality.fit_quality(docs, read_documents(spark, folder, "labels"))
    if model is None:
        return docs
    return quality.score_quality(keep_whole(docs), model, carry=("row",)).where("predicted = 1").select("row.*")


def with_keys(docs: DataFrame) -> DataFrame:
    """Whole rows with ``doc_id`` and ``text``, and keys without nulls that tell apart rows of equal id but other text."""
    id_key = F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))
    return keep_whole(docs).withColumns({"doc_id": F.col("row.doc_id"), "id_key": id_key, "text_key": F.xxhash64("text")})


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; of repeated rows one stays."""
    keyed, keys = with_keys(docs), ["id_key", "text_key"]
    groups = simhash.near_duplicates(keyed, carry=("doc_id", *keys))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *keys)).alias("first")
    kept = groups.groupBy("component").agg(first).select("first.id_key", "first.text_key")
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    return keyed.join(kept, keys).withColumn("copy", copy).where("copy = 1").select("row.*")


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    keyed, keys = with_keys(docs), ["id_key", "text_key"]
    leaks = decontamination.find_leaks(keyed, read_documents(spark, folder, "benchmark"), tuple(keys))
    return keyed.join(leaks, keys, "left_anti").select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document that is left, and the text they decode to."""
    return transducer.encode_and_decode(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_leaks),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written out before the next one reads it."""
    docs, before = read_documents(spark, folder), None
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_stage(spark, before)
        before = path
    return docs
