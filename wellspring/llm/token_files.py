"""Token ids of a corpus as compact files: encoded, ordered by document, and read back.

A folder of token files holds two tables.  ``codes`` lists the code length of
each id, which fixes the canonical Huffman code.  ``records`` has one row per
document in ascending ``doc_id`` order: its bit stream, the bit offset of every
block of ids, and its place in the file's run of ids.  Each block can be read
alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.byte_tokens import load_byte_tokenizer, tokenizer_path
from wellspring.llm.huffman import HuffmanCode, code_lengths
from wellspring.llm.texts import scan_texts
from wellspring.session import fresh_path, remove_stage

#: The id that ends every document.
END = 0


def encode_texts(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``ids`` of every whole text with the end id, as little-endian 32-bit integers packed into 16 where they fit."""
    path = path or tokenizer_path()

    def make():
        tokenizer = load_byte_tokenizer(path)
        end = np.array([END], tokenizer.dtype).tobytes()

        def work(texts: list) -> list:
            ids = [tokenizer.encode(text).tobytes() + end for text in texts]
            return [[tokenizer.dtype.itemsize] * len(ids), ids, [zlib.crc32(own) for own in ids]]

        return work

    return scan_texts(documents, {"width": "int", "ids": "binary", "ids_hash": "bigint"}, make)


def unpacked(width: int, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each document has."""
    return np.frombuffer(b"".join(ids), f"<u{width}"), np.array([len(own) // width for own in ids], np.int64)


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each id occurs in the corpus: counted in each task, then added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                width, ids = batch.slice(first, 500).columns
                own = np.bincount(unpacked(width[0].as_py(), ids.to_pylist())[0], minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return encoded.select("width", "ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, folder: str, path: str | None = None) -> None:
    """Encode all texts and write them to ``folder``, which must not exist.

    Null texts count as empty; texts are encoded whole, however long, and columns
    other than ``doc_id`` and ``text`` are ignored.  Documents with the same ``doc_id`` stand next to
    each other, in the order of a hash of their ids; null ids come first.
    """
    spark = documents.sparkSession
    staged = fresh_path(spark, "stages", "token_ids")
    encode_texts(documents, path).write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)
    counts = {row["id"]: row["n"] for row in count_ids(encoded).collect()}  # one row per vocabulary entry at most
    table = np.zeros(max(counts, default=END) + 1, np.int64)
    table[list(counts)] = list(counts.values())
    lengths = code_lengths(table)
    codes = [(symbol, int(lengths[symbol])) for symbol in sorted(counts)]
    spark.createDataFrame(codes, "id bigint, bits int").coalesce(1).write.parquet(f"{folder}/codes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, volume, before = HuffmanCode(lengths), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                doc_id, width, ids = batch.slice(first, 500).columns
                flat, sizes = unpacked(width[0].as_py(), ids.to_pylist())
                streams, blocks = code.encode(flat, sizes)
                offsets = before + np.cumsum(sizes) - sizes
                before += len(flat)
                made = [pa.array(sizes), pa.array(streams, pa.binary()), pa.array(blocks, pa.list_(pa.int64())), pa.array(np.full(len(sizes), volume, np.int32)), pa.array(offsets)]
                names = ["doc_id", "n_tokens", "stream", "blocks", "volume", "offset"]
                yield pa.RecordBatch.from_arrays([doc_id, *made], names=names)

    kind = encoded.schema["doc_id"].dataType.simpleString()
    ordered = encoded.repartitionByRange("doc_id", "ids_hash").sortWithinPartitions("doc_id", "ids_hash")
    fields = "n_tokens bigint, stream binary, blocks array<bigint>, volume int, offset bigint"
    ordered.select("doc_id", "width", "ids").mapInArrow(pack, f"doc_id {kind}, {fields}").write.parquet(f"{folder}/records")
    remove_stage(spark, staged)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of ``folder``: its ``start`` among all ids, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    codes = spark.read.parquet(f"{folder}/codes").collect()
    lengths = np.zeros(max((row["id"] for row in codes), default=END) + 1, np.int64)
    lengths[[row["id"] for row in codes]] = [row["bits"] for row in codes]
    records = spark.read.parquet(f"{folder}/records")
    ends = records.groupBy("volume").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("size"))
    sizes = {row["volume"]: row["size"] for row in ends.collect()}  # one row per file
    volumes = sorted(sizes)
    starts = dict(zip(volumes, accumulate([0, *map(sizes.get, volumes)]), strict=False))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                doc_id, count, stream, blocks, volume, offset = batch.slice(first, 500).columns
                sizes = count.to_numpy()
                found = code.decode(stream.to_pylist(), [np.array(own) for own in blocks.to_pylist()], sizes)
                packed, ends = memoryview(found.astype("<u4").tobytes()), np.cumsum(sizes) * 4
                ids = [bytes(packed[a:b]) for a, b in zip(ends - 4 * sizes, ends, strict=True)]
                start = offset.to_numpy() + np.array([starts[own] for own in volume.to_pylist()])
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(start), count, pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    kind = records.schema["doc_id"].dataType.simpleString()
    columns = records.select("doc_id", "n_tokens", "stream", "blocks", "volume", "offset")
    return columns.mapInArrow(unpack, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
