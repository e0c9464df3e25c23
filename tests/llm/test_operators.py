"""Corpus operators against brute-force versions, exact round trips and held-out accuracy on small invented rows."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellspring.llm import decontamination, hash_tree, languages, licenses, neighbours, quality, simhash, token_counts, token_files, transducer
from wellspring.llm.byte_tokens import ByteTokenizer, tokenizer_path
from wellspring.llm.components import connected_components
from wellspring.llm.huffman import HuffmanCode, code_lengths
from wellspring.llm.license_texts import NOTICES
from wellspring.llm.pieces import load_pieces, model_path
from wellspring.llm.word_tagger import forward_backward

SCHEMA = "doc_id bigint, text string, lang string, score string"
#: Null, empty, blank, wordless and very long texts, a repeated row and a null id; ``score`` clashes with a result column.
ODD = [
    (1, None, None, "x"), (2, "", "en", None), (3, "  \n ", "en", "x"), (4, "?! 12", "en", "x"), (5, "word " * 30000, "en", "x"),
    (6, "Same text twice", "en", "x"), (6, "Same text twice", "en", "x"), (None, "No id é字😀", "fr", "x"),
]


def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def random_texts(count, seed=1, parts=("a", "the", " ", "  ", "\n", "é", "字", "😀", ".", "1", "'s", "_", "\t", "²", "ing", "\xa0")):
    chance = random.Random(seed)
    return ["".join(chance.choices(parts, k=chance.randint(0, 14))) for _ in range(count)]


def words(chance, count, size=4):
    return ["".join(chance.choices("abcdefgh", k=size)) for _ in range(count)]


def test_license_places_equal_a_plain_search(spark):
    texts = ["Under the MIT License, or mit-license; the Apache License", "cc by by cc by", "mit", "gnu general public public license"]
    texts.append("gnu General  Public/License. " * 3)
    for text in texts:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [k for phrase in licenses.PHRASES for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        found = licenses._scanner().scan(text)
        assert found[:4] == (len(own), len(places), min(places, default=None), max(places, default=None))
        joined = f" {' '.join(own)} "
        assert found[4] == ",".join(sorted(label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in joined))
    rows = licenses.scan_licenses(odd(spark)).collect()
    assert len(rows) == len(ODD) and all(row.n_base == 0 and row.labels == "" for row in rows)
    assert licenses.scan_licenses(empty(spark)).count() == 0


def test_each_notice_gets_its_own_label_only():
    for label, notice in NOTICES.items():
        base = {own for phrase, own in licenses.PHRASES.items() if f" {phrase} " in " ".join(re.findall(r"[0-9a-z]+", notice.lower()))}
        changed = notice.split()
        changed[len(changed) // 2] = "changed"
        for text in (notice, "Some words before. " + " ".join(changed), " ".join(NOTICES["mit"].split()[:3]) + " and " + notice):
            assert set(licenses._scanner().scan(text)[5].split(",")) == base | {label}, label
    both = licenses._scanner().scan(NOTICES["agpl"] + " or else " + NOTICES["isc"])
    assert both[5] == "agpl,isc" and [span.split(":")[0] for span in both[7]] == ["agpl", "isc"]
    assert licenses._scanner().scan(" ".join(NOTICES["agpl"].split()[:12]))[5] == ""


def test_byte_tokens_equal_the_library():
    own, library = ByteTokenizer(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    new_letters = [f"a{chr(c)}b 1{chr(c)}" for c in range(0x80, 0x30000) if chr(c).isalnum() and (c < 0x3400 or c > 0xD7A3 or c % 97 == 0)]
    for text in [*random_texts(3000), *new_letters, *map(chr, range(0x80, 0x3400)), "a <|endoftext|> b", "It's  fine, isn't it?\n\n Yes. ", "\x1c a"]:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_huffman_codes():
    chance = np.random.default_rng(2)
    for size in (1, 2, 3, 700, 5000):
        counts = (chance.pareto(0.4, size) + 1).clip(max=1e15).astype(np.int64)
        lengths = code_lengths(counts)
        assert lengths.max() <= 18 and (size == 1 or (0.5**lengths).sum() == 1)
        ids = chance.integers(size, size=3000)
        sizes = np.array([0, 1, 511, 512, 1976])
        code = HuffmanCode(lengths)
        assert (code.decode(*code.encode(ids, sizes), sizes) == ids).all()
    assert code_lengths(np.array([5, 9, 12, 13, 16, 45])).tolist() == [4, 4, 3, 3, 3, 1]


def test_token_files_round_trip(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_path())
    token_files.write_token_files(odd(spark), f"{tmp_path}/files")
    rows = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 1, 2, 3, 4, 5, 6, 6]
    texts, start = {doc_id: text for doc_id, text, *_ in ODD}, 0
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty(spark), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_forward_backward_equals_all_paths():
    chance = np.random.default_rng(1)
    fit, move = chance.random((5, 3)) + 0.1, chance.random((3, 3)) + 0.1
    total = np.zeros((5, 3))
    for path in product(range(3), repeat=5):
        weight = move[:, path[0]].sum() * np.prod([fit[k, label] for k, label in enumerate(path)])
        weight *= np.prod([move[a, b] for a, b in zip(path, path[1:], strict=False)])
        total[range(5), path] += weight
    assert np.allclose(forward_backward(fit, move, np.array([5]))[0], total / total.sum(axis=1, keepdims=True))
    long = chance.random((1300, 3)) + 0.1  # several blocks
    shares, messages = forward_backward(long, move, np.array([1000, 300]))[0], np.ones((1000, 3))
    before = np.ones(3)
    for k in range(1000):
        before = before @ move * long[k]
        messages[k] = before = before / before.sum()
    assert np.allclose(shares[999], messages[999])


def test_languages_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    tagger = languages.fit_languages(documents.where("doc_id % 2 = 0"), per_language=30)
    found = languages.identify_languages(documents.where("doc_id % 2 = 1"), tagger).join(documents, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    unknown = {row.doc_id for row in languages.identify_languages(odd(spark), tagger).where("lang_pred = 'und'").collect()}
    assert unknown == {1, 2, 3, 4}
    assert languages.fit_languages(empty(spark)) is None


def test_quality_on_held_out_documents(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_quality(documents, labels.where("doc_id % 2 = 0"))
    found = quality.score_quality(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert found.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97
    assert quality.score_quality(odd(spark), model).where("score between 0 and 1").count() == len(ODD)


def test_quality_tells_code_and_maths_from_word_salad(spark):
    # made-up documents: code, maths and prose are good; the same prose words in random order and keyboard mashing are bad
    chance = random.Random(4)
    subjects, verbs, things = (text.split() for text in ("the engineer|a teacher|my neighbour|the old sailor".replace(" ", "_").replace("|", " "), "opened measured repaired described found", "the_bridge a_letter the_garden an_engine the_map"))

    def prose():
        clauses = [f"{chance.choice(subjects)} {chance.choice(verbs)} {chance.choice(things)}".replace("_", " ") for _ in range(12)]
        return ". ".join(clauses) + "."

    def code():
        name = chance.choice(["total", "items", "value", "row"])
        return "\n".join(f"for {name} in range({chance.randint(1, 99)}):\n    {name} = {name} + f({chance.randint(1, 9)})" for _ in range(6))

    def maths():
        return "\n".join(f"x^2 + {chance.randint(1, 99)} x = {chance.randint(1, 99)}, hence x < {chance.randint(1, 9)}" for _ in range(6))

    def salad():
        own = prose().split()
        chance.shuffle(own)
        return " ".join(own)

    def mashing():
        return " ".join("".join(chance.choices("asdfghjkl", k=chance.randint(3, 9))) for _ in range(40))

    makers = [(prose, 1), (code, 1), (maths, 1), (salad, 0), (mashing, 0)]
    rows = [(k, makers[k % 5][0](), makers[k % 5][1]) for k in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(frame, frame.where("doc_id < 700"), per_label=300)
    found = quality.score_quality(frame, model).join(frame.select("doc_id", "quality"), "doc_id").where("doc_id >= 700").toPandas()
    right = (found["predicted"] == found["quality"]).groupby(found["doc_id"] % 5).mean()
    assert right.min() > 0.9, right


def test_quality_threshold_follows_all_labels(spark):
    # made-up documents: one in ten is bad, and a third of the bad ones read like good ones; no two of these have the same length
    chance = random.Random(2)
    rows = [(k, "BUY BUY NOW !! " * 9 if k % 10 == 0 and k % 30 else " ".join(words(chance, 20 + k)), int(k % 10 > 0)) for k in range(1200)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality"), per_label=100)
    assert quality.score_quality(frame, model).where("predicted = 0").count() == 120


def test_shards(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).union(odd(spark).select("doc_id", "text"))
    found = hash_tree.shard_documents(rows, parts=8).toPandas()
    assert len(found) == 20000 + len(ODD) and found["shard"].value_counts().min() > 1000
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {16} and 900 < len(moved) < 1500
    assert sorted(found["size"][found["doc_id"] == 2].tolist()) == [1, 3]


def plain_shard(doc_id, tree):
    """The place of one id in a tree, level by level."""
    for level in ("region", "rack", "shard"):
        def draw(child):
            number = xxhash.xxh64_intdigest(child.to_bytes(4, "little", signed=True), seed=xxhash.xxh64_intdigest(level.encode(), seed=xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed=42)))
            return -np.log(((number >> 11) + 1) / float(1 << 53)) / hash_tree.weight(tree[child])
        chosen = min(tree, key=draw) if len(tree) > 1 else next(iter(tree))
        tree = tree[chosen]
    return chosen


def test_shards_equal_single_draws_and_grow_only_into_new_ones(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before = None
    for shards in (16, 17, 18):
        found = {row.doc_id: (row.shard, row.grown_shard) for row in hash_tree.shard_documents(rows, shards, parts=4).collect()}
        assert all(grown in (shard, shards) for shard, grown in found.values())
        assert before is None or {k: shard for k, (shard, _) in found.items()} == before
        before = {k: grown for k, (_, grown) in found.items()}
        tree = hash_tree.grown_tree(shards, 16)
        assert all(found[k][0] == plain_shard(k, tree) for k in range(300))
    assert hash_tree.shard_documents(empty(spark)).count() == 0
    with pytest.raises(ValueError):
        hash_tree.shard_documents(rows, 8)


def test_neighbours(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[7]  # copies
    rows = [(k, own.tolist()) for k, own in enumerate(vectors)]
    bad = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, shard_size=1000).toPandas()
    scores, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    assert set(found["query_id"]) == set(range(0, 3000, 20))
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], scores[query, own["vec_id"]])
        best = sorted((k for k in range(3000) if k != query), key=lambda k: (-round(scores[query, k], 9), k))[:20]
        hits += len(set(best) & set(own["vec_id"]))
    assert hits / 20 / 150 > 0.95
    few = neighbours.nearest_neighbours(frame.where("vec_id < 5"), F.col("vec_id") % 20 == 0)
    assert few.count() == 4
    assert neighbours.nearest_neighbours(frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_ties_go_to_the_smallest_ids(spark):
    # 99 different vectors that are equally near to the query, and others that are farther away
    chance = np.random.default_rng(7)
    rows = [(0, [1.0, 0.0, 0.0])] + [(k, [0.5, *chance.normal(size=2).tolist()]) for k in range(1, 100)]
    rows += [(k, [0.1, *chance.normal(size=2).tolist()]) for k in range(100, 500)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(1, 21))


@pytest.mark.parametrize("length", [1e4, 1e12])
def test_one_long_vector_hides_no_neighbours(spark, length):
    vectors = np.random.default_rng(6).normal(size=(1000, 8))
    vectors[3] *= length
    frame = spark.createDataFrame([(k, own.tolist()) for k, own in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas().groupby("query_id")["vec_id"].apply(set)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(np.argsort(-scores[query])[:20]) & own) for query, own in found.items()]
    assert len(hits) == 50 and set(map(len, found)) == {20} and np.mean(hits) / 20 > 0.95


def test_near_duplicate_groups_equal_a_plain_search(spark):
    chance = random.Random(3)
    base = words(chance, 300)
    texts = []
    for k in range(60):
        own = list(base) if k % 2 else words(chance, 40)
        own[k % 300 if k % 2 else 0] = "changed"
        texts.append((100 + k, " ".join(own), None, None))
    rows = texts + ODD
    prints = [simhash.fingerprint(text) & (1 << 64) - 1 for _, text, *_ in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    smallest = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in root}
    expected = sorted((str(rows[k][0]), f"{prints[k]:016x}", str(smallest[root[k]])) for k in range(len(rows)))
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(row.doc_id), row.fingerprint, str(row.component_id)) for row in found) == expected


def test_crowded_keys_give_the_same_pairs(spark):
    chance = random.Random(8)
    numbers = {sum(1 << bit for bit in chance.sample(range(63), k)) for k in (0, 1, 2, 3, 4) for _ in range(60)}
    frame = spark.createDataFrame([(x,) for x in numbers], "bits bigint")
    expected = {(a, b) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= 3}
    for crowd in (10**6, 5):
        assert {tuple(row) for row in simhash.close_pairs(frame, crowd=crowd).collect()} == expected


def test_long_chains_become_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901)], "a bigint, b bigint"))
    groups, _ = connected_components(links)
    assert {tuple(row) for row in groups.collect()} == {(k, 0) for k in range(1, 201)} | {(901, 900)}


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    own = transducer.PieceTransducer(load_pieces(model_path()))
    for text in [*random_texts(3000, 5), "Ordinary words, here.\nAnd there.", " " * 9 + "x"]:
        assert own.encode(text).tolist() == library.encode(text), repr(text)
        assert own.decode(own.encode(text)) == text
    assert transducer.encode_and_decode(odd(spark)).where("round_trip").count() == len(ODD)
    assert transducer.encode_and_decode(empty(spark)).count() == 0


def write_unigram_model(path, scores, with_bytes=False):
    """A unigram model file with these pieces and scores, written down by hand for the test."""
    from sentencepiece import sentencepiece_model_pb2 as model_file

    model = model_file.ModelProto()
    for piece, score, kind in [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *[(piece, score, 1) for piece, score in scores.items()]]:
        model.pieces.add(piece=piece, score=score, type=kind)
    for value in range(256 if with_bytes else 0):
        model.pieces.add(piece=f"<0x{value:02X}>", score=0.0, type=6)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model_file.TrainerSpec.UNIGRAM, with_bytes
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_unigram_pieces_equal_the_library(tmp_path):
    chance = random.Random(8)
    scores = {piece: -chance.random() * 9 for piece in ["▁", *"abcdex ﬁＡ".replace(" ", "")]}
    while len(scores) < 200:
        piece = "▁" * chance.randint(0, 1) + "".join(chance.choices("abcde", k=chance.randint(1, 5)))
        scores.setdefault(piece, -chance.random() * 9)
    path = write_unigram_model(tmp_path / "unigram.model", scores, with_bytes=True)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), transducer.PieceTransducer(load_pieces(path))
    for _ in range(2000):
        text = "".join(chance.choices("abcde  é字", k=chance.randint(1, 40)))
        assert own.encode(text).tolist() == library.encode(text), text
        assert own.decode(own.encode(text)) == text


def test_token_counts_equal_the_library_on_whole_documents(spark, tmp_path):
    # scores are small whole numbers, so that different numbers of pieces often reach the same sum
    chance = random.Random(6)
    scores = {piece: -1.0 for piece in ["▁", *"abcdefgxA"]} | {"ﬁ": -2.0, "Ａ": -2.0}
    while len(scores) < 120:
        piece = "▁" * chance.randint(0, 1) + "".join(chance.choices("abcde", k=chance.randint(1, 4)))
        scores.setdefault(piece, -float(chance.randint(1, len(piece))))
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [" ".join("".join(chance.choices("abcde", k=chance.randint(1, 9))) for _ in range(chance.randint(1, 60))) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate([*texts, "", None])), "doc_id bigint, text string")
    found = {row.doc_id: row for row in token_counts.count_tokens(frame, path).collect()}
    ties = 0
    for number, text in enumerate(texts):
        ids = library.encode(text)
        assert found[number].n_tokens == len(ids) and found[number].score == sum(map(library.get_score, ids)), text
        ties += any(len(other) != len(ids) for other in library.nbest_encode_as_ids(text, 5) if sum(map(library.get_score, other)) == found[number].score)
    assert ties > 50  # texts whose count depends on the tie rule
    assert found[300].n_tokens == found[301].n_tokens == 0
    assert token_counts.count_tokens(empty(spark)).count() == 0


def shares_passage(text, item):
    """Whether some alignment of two word lists has enough equal words within 13 in a row, or in the whole shorter item."""
    window = min(13, len(item))
    needed = -(-window * 8 // 10)
    for shift in range(-len(item), len(text)):
        equal = [0 <= k + shift < len(text) and text[k + shift] == word for k, word in enumerate(item)] + [False] * 13
        if item and max(sum(equal[k : k + 13]) for k in range(-12, len(item)) if k >= 0 or sum(equal[: k + 13]) >= 0) >= needed:
            return True
    return False


def test_leaks_equal_a_plain_search(spark):
    chance = random.Random(9)
    items = [(k, words(chance, size, 2)) for k, size in enumerate([40, 17, 13, *range(12, 0, -1)])]
    items.append((90, items[0][1][5:25] + words(chance, 3)))  # shares a passage with the first
    benchmark = [(k, " ".join(own)) for k, own in items] + [(91, items[1][1] and " ".join(items[1][1])), (92, None), (93, "?!")]
    texts = []
    for _, own in items:
        for _ in range(12):
            changed = list(own)
            for place in chance.sample(range(len(own)), min(len(own), chance.randint(0, 3))):
                changed[place] = "other"
            texts.append(words(chance, 3, 3) + changed[chance.randint(0, 2) :] + words(chance, 2, 3))
    rows = [(k, " ".join(text).title(), None, None) for k, text in enumerate(texts, 100)]
    known = {k: re.findall(r"\w+", text or "") for k, text in benchmark}
    expected = {(k, item) for k, text in enumerate(texts, 100) for item, own in known.items() if shares_passage(text, own)}
    frame = spark.createDataFrame([*benchmark, benchmark[0]], "item_id bigint, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.find_leaks(spark.createDataFrame(rows + ODD, SCHEMA), frame).collect()}
    assert found == expected and len(expected) > 150
    assert decontamination.find_leaks(odd(spark), frame.where("false")).count() == 0


def test_every_allowed_change_leaves_a_seed_whole():
    for size, masks in decontamination.MASKS.items():
        for changed in combinations(range(size), size - -(-size * 8 // 10)):
            assert any(
                not any(mask[place - start] == "1" for place in changed if 0 <= place - start < len(mask))
                for mask in masks for start in range(size - len(mask) + 1)
            )


def test_passages_in_unspaced_scripts_are_found(spark):
    benchmark = spark.createDataFrame([(1, "水の中に何があるかを調べる")], "item_id bigint, text string")
    texts = spark.createDataFrame([(1, "今日は水の中に何がいるかを調べるつもりです"), (2, "今日は水を飲む")], "doc_id bigint, text string")
    assert [row.doc_id for row in decontamination.find_leaks(texts, benchmark).collect()] == [1]


def test_pipeline_drops_only_what_its_stages_name(spark, tmp_path, data_root):
    """Documents of the given tables beside made-up ones: without letters, shouted junk, copies and a benchmark passage."""
    pipeline = pytest.importorskip("corpus_pipeline")
    given = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    good = given.join(labels.where("quality = 1"), "doc_id").where("lang = 'en' AND length(text) > 600").select("text", "lang").distinct().orderBy("text").limit(30)
    texts = [row.text for row in good.collect()]
    passage = "Which three rivers meet below the old stone bridge, and which of them carries the most water in spring?"
    rows = [(5000 + k, text, "en") for k, text in enumerate(texts)]
    rows += [(6000, "12 34 ... 56", "en"), (6001, "BUY NOW !!! CLICK $$$ " * 30, None), (6002, texts[0], "en"), (6003, texts[1].replace(" ", "  "), "en")]
    rows += [(6004, f"{texts[2]} {passage.upper()} {texts[3]}", "en")]
    own = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    given.union(own).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, gone = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    ids = {k for k, *_ in rows}
    for name, stage in pipeline.STAGES[:-1]:
        left = {row.doc_id for row in stage(spark, docs, str(tmp_path)).where("doc_id >= 5000").select("doc_id").collect()}
        gone[name] = ids - left
    assert gone["language"] == {6000} and {6000, 6001} <= gone["quality"] and not gone["quality"] & set(range(5000, 5030))
    assert gone["near_duplicates"] >= {6002, 6003} and not gone["near_duplicates"] & {6000, 6001, 6004}
    assert gone["decontamination"] == {6004}


def test_pipeline_keeps_clean_documents(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"score": F.lit(1), "row": F.lit(2), "text_key": F.lit(3)})
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
