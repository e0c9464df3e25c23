"""Benchmark decontamination by spaced-seed hashing.

A seed is a window of words of which a fixed mask ignores some, so that a
changed word there does not hide a copied passage.  The masks are chosen so that
every change that counts as a copy leaves some seed whole.  Seeds of the documents and
of the benchmark are joined on their hashes; each hit is then checked on the
words around it, of which a few may differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words looked at around a hit, and the share of them that must be equal.
WINDOW, LEAST_EQUAL = 13, 0.8
#: Which words of a window count, by the number of words of an item (13 stands for all longer ones).  All masks keep
#: their first and last word.  However the allowed number of words is changed, one of an item's masks fits between them.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("111", "1101"),
    6: ("1111", "11011"),
    7: ("1111", "11011"),
    8: ("11111", "111011", "11010011"),
    9: ("11111", "111011", "11010011"),
    10: ("11111", "111011", "11010011"),
    11: ("11111", "111011", "11010011"),
    12: ("11111", "111011", "11010011"),
    13: ("11101011", "11001111"),
}
#: The filter of benchmark words and seeds that every task holds has 16 bits for each, and from 2**16 to 2**26 in all (8 MB).
BITS_PER_SEED, LEAST_BITS, MOST_BITS = 16, 16, 26
#: Scripts that put no spaces between words (Thai and Lao, Burmese, Khmer, Japanese, Chinese); each character is a word.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once and not copied, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits, and of single characters of unspaced scripts; none for null."""
    spaced = let(
        F.lower(F.coalesce(text, F.lit(""))),
        lambda text: F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text),
    )
    return F.transform(F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda word: word != ""), lambda word: F.xxhash64(word))


def seed(hashes: Column, start: Column, mask: str) -> Column:
    """Hash of the words that ``mask`` keeps from position ``start`` (from 0) on, and of the mask."""
    return F.xxhash64(F.lit(int(mask)), *[F.get(hashes, start + k) for k, kept in enumerate(mask) if kept == "1"])


def starts(hashes: Column, mask: str) -> Column:
    """Positions where a whole seed fits."""
    last = F.size(hashes) - len(mask)
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def around(hashes: Column, start: Column, outside: int, width: int) -> Column:
    """The words in reach of a seed of ``width`` words, with ``outside`` where the text has none."""
    reach = WINDOW - width
    edge = F.array_repeat(F.lit(outside).cast("bigint"), reach)
    inside = F.slice(hashes, F.greatest(start - reach, F.lit(0)) + 1, F.least(start, F.lit(reach)) + WINDOW)
    before = F.slice(edge, F.lit(1), F.greatest(F.lit(reach) - start, F.lit(0)))
    return F.concat(before, inside, edge)


def seeds_at(hashes: Column, positions: Column, mask: str, outside: int) -> Column:
    """For each position, the seed there, the positions of its ends and the words around it."""

    def of(start: Column) -> Column:
        end, words = start + (len(mask) - 1), around(hashes, start, outside, len(mask))
        return F.struct(seed(hashes, start, mask).alias("seed"), start.alias("first"), end.alias("last"), words.alias("words"))

    return F.transform(positions, of)


class SeedFilter:
    """A Bloom filter of hashes: two bits each, in an array of 64-bit words that is one value of a query."""

    def __init__(self, hashes: DataFrame):
        count = hashes.count()
        self.bits = min(MOST_BITS, max(LEAST_BITS, (BITS_PER_SEED * count).bit_length()))
        word, bit = F.shiftright("place", 6).cast("int"), F.col("place").bitwiseAND(F.lit(63)).cast("int")
        places = hashes.select(F.explode(F.array(*self.places(F.col("seed")))).alias("place"))
        bits = places.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"))
        blank = hashes.sparkSession.range(1 << self.bits - 6).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
        words = bits.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        self.rows = words.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda entry: entry["bits"]).alias("filter"))

    def places(self, value: Column) -> list[Column]:
        """The two bits that stand for a hash."""
        return [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << self.bits) - 1)) for shift in (0, 37)]

    def may_hold(self, words: Column, value: Column) -> Column:
        """Whether both bits of a hash are set in ``words``, the filter's value."""
        first, second = (
            F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1
            for place in self.places(value)
        )
        return first & second


def find_leaks(documents: DataFrame, benchmark: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Benchmark passages in every whole text: one row per document (``keys``) and item.

    A passage counts where at least 80 % of 13 words in a row (of the whole
    item, if it is shorter) are equal, word by word; items of up to four words
    must be there whole.  Every item that has the passage is reported.
    ``n_seeds`` counts the seeds that agree, and ``first_word`` and
    ``last_word`` are the ends of them all.  Items without a word are never
    found; null texts count as empty, and long ones are searched in full.  Columns
    other than ``keys`` and ``text`` are ignored.
    """
    size = F.size("hashes")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("hashes")).where(size > 0)
    items = items.withColumns({"length": F.least(size, F.lit(WINDOW)), "needed": F.ceil(F.least(size, F.lit(WINDOW)) * F.lit(LEAST_EQUAL))})
    lengths = {row["length"] for row in items.select("length").distinct().collect()}  # 13 at most
    masks = sorted({mask for length in lengths for mask in MASKS[length]})
    hashes = F.col("hashes")
    if not masks:
        return documents.select(*keys, *[F.lit(None).cast("bigint").alias(name) for name in ("item_id", "n_seeds", "first_word", "last_word")]).limit(0)

    found = []
    for mask in masks:
        fits = F.col("length").isin([length for length in lengths if mask in MASKS[length]])
        found.append(F.when(fits, seeds_at(hashes, starts(hashes, mask), mask, outside=-1)).otherwise(F.array()))
    seeds = items.select("item_id", "needed", F.inline(F.concat(*found))).withColumnRenamed("words", "item_words")
    # items that share a passage are looked up together and told apart afterwards
    seeds = seeds.groupBy("seed", "item_words", "needed").agg(F.collect_set("item_id").alias("items"))

    known = SeedFilter(seeds.select("seed").union(items.select(F.explode("hashes"))).distinct())

    def promising(mask: str, hashes: Column, words: Column, flags: Column) -> Column:
        # every mask keeps its first and last word, so a seed can only start where both are in the benchmark
        both = F.filter(starts(hashes, mask), lambda start: F.get(flags, start) & F.get(flags, start + len(mask) - 1))
        return F.filter(both, lambda start: known.may_hold(words, seed(hashes, start, mask)))

    def found_in(hashes: Column, words: Column) -> Column:
        flags = F.transform(hashes, lambda word: known.may_hold(words, word))
        return let(flags, lambda flags: F.concat(*[seeds_at(hashes, promising(mask, hashes, words, flags), mask, outside=-2) for mask in masks]))

    # text and filter are named only once, so that Spark neither writes the filter into every row nor hashes a text twice
    rows = documents.select(*keys, "text", known.rows.scalar().alias("filter"))
    found = let(word_hashes(F.col("text")), lambda hashes: let(F.col("filter"), lambda words: found_in(hashes, words)))
    # a plain inline() makes Spark test first whether there is anything to unfold, which would find all seeds again
    hits = rows.select(*keys, found.alias("found")).select(*keys, F.inline_outer("found")).where(F.col("seed").isNotNull())
    equal = F.zip_with("words", "item_words", lambda a, b: (a == b).cast("int"))
    offsets = range(WINDOW - min(map(len, masks)) + 1)
    windows = [F.aggregate(F.slice("equal", k + 1, WINDOW), F.lit(0), lambda total, x: total + x) for k in offsets]
    most = F.greatest(*windows) if len(windows) > 1 else windows[0]
    checked = hits.join(seeds, "seed").withColumn("equal", equal).where(most >= F.col("needed"))
    return checked.select(*keys, "first", "last", F.explode("items").alias("item_id")).groupBy(*keys, "item_id").agg(
        F.count(F.lit(1)).alias("n_seeds"), F.min("first").cast("bigint").alias("first_word"), F.max("last").cast("bigint").alias("last_word")
    )
