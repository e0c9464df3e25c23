"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers cut a text's bytes into tokens.  Every token points to the
token of the other tokenizer that overlaps it and reaches farthest right;
doubling these pointers until nothing changes leads each token to the last one
of its group, the smallest stretch that both tokenizers cut out.  Tokens of
one group are linked, and each link is judged by how many documents of the
corpus have it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.byte_tokens import ByteTokenizer, byte_letters, tokenizer_path
from wellspring.llm.pieces import load_pieces, model_path
from wellspring.session import stage

#: Texts aligned together, and how many distinct links of documents go into one chunk.
TEXTS_TOGETHER, CHUNK_LINKS = 200, 1_000_000
#: Groups with more links than this are first reduced to their distinct ids.
LARGE_GROUP = 64

ALIGNED = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups_sha256": "string"}
COUNTED = {"n_links": "bigint", "n_best": "bigint", "count_sum": "bigint"}


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B, numbered from left to right.

    ``a_ends`` and ``b_ends`` are the ascending end offsets of tokens that
    cover the same bytes.
    """
    count = len(a_ends)
    beside_a, beside_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    last = a_ends[beside_b] == b_ends  # both end here: the group's last token
    points_to = np.concatenate([count + beside_a, np.where(last, count + np.arange(len(b_ends)), beside_b)])
    while True:
        farther = points_to[points_to]
        if (farther == points_to).all():
            break
        points_to = farther
    number = np.cumsum(last) - 1
    groups = number[points_to - count]
    return groups[:count], groups[count:]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many numbers as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def distinct_in_groups(groups: np.ndarray, ids: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct id of a group once, with how often it occurs; ordered by group."""
    keys, place = np.unique(groups << 32 | ids, return_inverse=True)
    return keys >> 32, keys & 0xFFFFFFFF, np.bincount(place, times, len(keys)).astype(np.int64)


def links(a_groups: np.ndarray, a_ids: np.ndarray, b_groups: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of an A and a B token in one group: the group, both ids, and how often the pair occurs."""
    count = a_groups[-1] + 1 if len(a_groups) else 0
    large = np.bincount(a_groups, minlength=count) * np.bincount(b_groups, minlength=count) > LARGE_GROUP
    found = []
    for chosen in (~large, large):
        a, b = chosen[a_groups], chosen[b_groups]
        own = [(a_groups[a], a_ids[a], np.ones(a.sum(), np.int64)), (b_groups[b], b_ids[b], np.ones(b.sum(), np.int64))]
        if chosen is large:
            own = [distinct_in_groups(*side) for side in own]
        (a_group, a_id, a_times), (b_group, b_id, b_times) = own
        sizes = np.bincount(b_group, minlength=count)
        partners = sizes[a_group]
        b_at = spread((np.cumsum(sizes) - sizes)[a_group], partners)
        found.append((np.repeat(a_group, partners), np.repeat(a_id, partners), b_id[b_at], np.repeat(a_times, partners) * b_times[b_at]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class Aligned(NamedTuple):
    """Per text: counts, the digest of its groups, and how many distinct links it has; then all links with how often each occurs."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]
    n_distinct: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Encodes texts with a byte-level BPE file (A) and a SentencePiece model (B), and aligns their tokens."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteTokenizer(a_path, find_special=False), sentencepiece.SentencePieceProcessor(model_file=b_path)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            self.a_bytes[number] = bytes(map(byte_of.get, entry)) if all(letter in byte_of for letter in entry) else entry.encode()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        load_pieces(b_path)  # refuses models that rewrite characters
        self.a_sizes, self.b_sizes = (np.array(list(map(len, own)), np.int64) for own in (self.a_bytes, self.b_bytes))
        # each id as text with what may follow it: twice the id within a group, one more at the end of its part
        self.a_told, self.b_told = (
            np.array([f"{number}{mark}".encode() for number in range(len(own)) for mark in ("," + end)], object)
            for own, end in ((self.a_bytes, "|"), (self.b_bytes, ";"))
        )

    def encode(self, texts: Sequence[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers per text; none where their bytes are not those of the text after a space."""
        found_a, found_b, nothing = [], [], np.zeros(0, np.int64)
        given = [text or "" for text in texts]
        for text, b in zip(given, self.b.encode(given, num_threads=1), strict=True):
            a, whole = self.a.encode(" " + text) if text else nothing, (" " + text).encode("utf-8", "replace")
            # both only cut the bytes, so their tokens spell the text if they are as long; a space mark in it is read as a space
            b = np.array(b, np.int64)
            same = self.a_sizes[a].sum() == self.b_sizes[b].sum() == len(whole)
            found_a.append(a.astype(np.int64) if text and same else nothing)
            found_b.append(b if text and same else nothing)
        return found_a, found_b

    def told(self, own: np.ndarray, ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The ids as text, each with the mark that follows it."""
        return own[2 * ids + np.append(groups[1:] != groups[:-1], True)]

    def align(self, texts: Sequence[str | None]) -> Aligned:
        a_lists, b_lists = self.encode(texts)
        n_a, n_b = np.array(list(map(len, a_lists)), np.int64), np.array(list(map(len, b_lists)), np.int64)
        a_ids, b_ids = np.concatenate(a_lists), np.concatenate(b_lists)
        if not len(a_ids):
            zeros = np.zeros(len(texts), np.int64)
            return Aligned(zeros, zeros, zeros, [""] * len(texts), zeros, np.zeros(0, np.int64), np.zeros(0, np.int64))
        # texts stand one after the other; both tokenizers end at each text's end, so no group goes beyond it
        a_groups, b_groups = group_ends(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]))
        text_of_group = np.zeros(a_groups[-1] + 1, np.int64)
        text_of_group[a_groups] = np.repeat(np.arange(len(texts)), n_a)

        group, a_linked, b_linked, times = links(a_groups, a_ids, b_groups, b_ids)
        numbers = len(self.a_sizes), len(self.b_sizes)
        keys, own = np.unique((text_of_group[group] * numbers[0] + a_linked) * numbers[1] + b_linked, return_inverse=True)
        (texts_linked, a_linked), b_linked = np.divmod(keys // numbers[1], numbers[0]), keys % numbers[1]
        n_distinct = np.bincount(texts_linked, minlength=len(texts))
        summed = np.bincount(own, times, len(keys)).astype(np.int64)

        sizes_a, sizes_b = np.bincount(a_groups), np.bincount(b_groups)
        in_order = np.empty(len(a_ids) + len(b_ids), object)
        in_order[np.arange(len(a_ids)) + (np.cumsum(sizes_b) - sizes_b)[a_groups]] = self.told(self.a_told, a_ids, a_groups)
        in_order[np.arange(len(b_ids)) + np.cumsum(sizes_a)[b_groups]] = self.told(self.b_told, b_ids, b_groups)
        ends, told = np.cumsum(n_a + n_b), in_order.tolist()
        digests = [
            hashlib.sha256(b"".join(told[end - size : end])[:-1]).hexdigest() if size else ""
            for end, size in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)
        ]
        return Aligned(n_a, n_b, np.bincount(text_of_group, minlength=len(texts)), digests, n_distinct, a_linked << 32 | b_linked, summed)


@lru_cache(maxsize=2)
def load_aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def align_chunks(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per chunk of documents: their values, their links, and how many of them have each distinct link.

    ``links`` are places in ``pairs``, as packed 32-bit integers, document after
    document; ``times`` says how often each occurs.
    """
    source = documents.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    fields = {"doc_id": id_type, **ALIGNED, "n_distinct": "bigint"}
    schema = ", ".join([f"chunk bigint, {', '.join(f'{name} array<{kind}>' for name, kind in fields.items())}", "pairs array<bigint>, documents array<bigint>, links binary, times binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk, held = load_aligner(a_path, b_path), TaskContext.get().partitionId() << 32, []

        def packed() -> pa.RecordBatch:
            ids, parts = pa.concat_arrays([ids for ids, _ in held]), [part for _, part in held]
            counts = [np.concatenate([part[at] for part in parts]) for at in (0, 1, 2, 4)]
            digests = [digest for part in parts for digest in part.digests]
            pairs, place = np.unique(np.concatenate([part.pairs for part in parts]), return_inverse=True)
            times = np.concatenate([part.times for part in parts])
            values = [ids, *map(pa.array, counts[:3]), pa.array(digests, pa.string()), pa.array(counts[3])]
            values += [pa.array(pairs), pa.array(np.bincount(place, minlength=len(pairs)))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own) for own in values]
            rest = [pa.array([own.astype("<i4").tobytes()], pa.binary()) for own in (place, times)]
            return pa.RecordBatch.from_arrays([pa.array([chunk]), *lists, *rest], names=["chunk", *fields, "pairs", "documents", "links", "times"])

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_TOGETHER):
                own = batch.slice(first, TEXTS_TOGETHER)
                held.append((own.column(0), aligner.align(own.column(1).to_pylist())))
                if sum(len(part.pairs) for _, part in held) >= CHUNK_LINKS:
                    yield packed()
                    held, chunk = [], chunk + 1
        if held:
            yield packed()

    return source.mapInArrow(run, schema)


def pair_counts(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each chunk's distinct links with their place in it; and for each link of the corpus, how many documents have it and whether no other link of its A id has more."""
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "own"))
    held = held.select("chunk", "place", "own.pairs", "own.documents").withColumnRenamed("pairs", "pair")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    return held.select("chunk", "place", "pair"), known


def align_tokenizers(documents: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the ids of two tokenizers correspond in every whole text: one row per document.

    A (a byte-level BPE file) reads the text after a space, B (a SentencePiece
    model) puts that space there itself; special tokens are plain text to both.
    ``n_groups`` counts the stretches that both cut out, ``n_links`` the pairs
    of an A and a B token within one.  A link's count is the number of
    documents with the same pair of ids; ``count_sum`` adds it up over the
    links, ``n_best`` counts the links that no other link of the same A id
    surpasses.  ``groups_sha256`` is the digest of all ids, group by group.

    Null and empty texts, and texts that the tokens don't spell (B writes
    spaces for its own space mark), have no tokens: their counts are 0 and
    their digest is empty.  Repeated rows count as documents of their own.  Texts are
    read whole, however long, and other columns are ignored.

    Documents are aligned once, in chunks.  Only the distinct links of each
    chunk are shuffled, so a link that every document has costs one row per
    chunk, and no task holds more than a chunk.
    """
    chunks, _ = stage(documents.sparkSession, align_chunks(documents, a_path or tokenizer_path(), b_path or model_path()), "aligned_chunks")
    held, known = pair_counts(chunks)
    judged = held.join(known, "pair").select(F.col("chunk").alias("of"), "place", "count", "best")
    id_type = chunks.schema["doc_id"].dataType.elementType.simpleString()

    def finish(chunk: pa.Table, judged: pa.Table) -> pa.Table:
        (row,) = chunk.to_batches()
        values = {name: row.column(name)[0].values for name in ("doc_id", *ALIGNED, "n_distinct")}
        counts, best = np.zeros(len(judged), np.int64), np.zeros(len(judged), np.int64)
        place = judged["place"].to_numpy()
        counts[place], best[place] = judged["count"].to_numpy(), judged["best"].to_numpy()
        links, times = (np.frombuffer(row.column(name)[0].as_py(), "<i4").astype(np.int64) for name in ("links", "times"))
        ends = np.cumsum(values.pop("n_distinct").to_numpy())
        for name, own in zip(COUNTED, (times, times * best[links], times * counts[links]), strict=True):
            total = np.concatenate([[0], np.cumsum(own)])
            values[name] = pa.array(np.diff(total[np.concatenate([[0], ends])]))
        return pa.table(values)

    fields = ", ".join(f"{name} {kind}" for name, kind in {"doc_id": id_type, **ALIGNED, **COUNTED}.items())
    return chunks.drop("pairs", "documents").groupBy("chunk").cogroup(judged.groupBy("of")).applyInArrow(finish, fields)
