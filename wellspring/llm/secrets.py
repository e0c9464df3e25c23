"""Secret scans that tell live credentials from examples by who else has them.

Patterns find candidates in every text.  A hash of each candidate is counted
over the whole corpus by the owners and the documents that hold it: a value
that many owners share is an example from some manual, one that a single owner
has looks live.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.session import stage


class Kind(NamedTuple):
    """What a credential looks like; ``group`` is the secret value in it, which has at least ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


#: Kinds that are always reported.
PLAIN_KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Kinds that ordinary texts also contain; they are reported where their value belongs to few owners.
DOUBTFUL_KINDS = (
    Kind("bearer", r"(?i:bearer|basic)\x20+(?=[A-Za-z+/_.=-]{0,40}[0-9])([A-Za-z0-9+/_.=-]{16,})", 1, 16),
    Kind("issued", r"\b(?:gh[oprsu]_|github_pat_|glpat-|npm_|xox[abprs]-|[rs]k_live_|AIza|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
    Kind("random", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}[0-9])(?=[a-z0-9+/_=-]{0,40}[A-Z])[A-Za-z0-9+/_=-]{24,}", 0, 24),
)
#: A value that at least so many owners have is an example.
MANY_OWNERS = 3
#: Matches whose positions are added up together.
TOGETHER = 200

SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"


def running_sums(values: Column) -> Column:
    """The sum of the values up to each place, in blocks, so that long arrays are not copied for every place."""
    nothing = F.array().cast("array<bigint>")

    def add(total: Column, value: Column) -> Column:
        now = total["total"] + value
        return F.struct(now.alias("total"), F.array_append(total["sums"], now).alias("sums"))

    def add_block(total: Column, block: Column) -> Column:
        start = F.struct(total["total"].alias("total"), nothing.alias("sums"))
        own = F.aggregate(F.slice(values, block * TOGETHER + 1, TOGETHER), start, add)
        return F.struct(own["total"].alias("total"), F.concat(total["sums"], own["sums"]).alias("sums"))

    blocks = F.sequence(F.lit(0), F.floor(F.size(values) / TOGETHER).cast("int"))
    zero = F.struct(F.lit(0).cast("bigint").alias("total"), nothing.alias("sums"))
    return F.aggregate(blocks, zero, add_block)["sums"]


def places(text: Column, kind: Kind, number: int) -> Column:
    """Where ``kind`` matches in ``text``, from left to right without overlaps; matches with too short a value are dropped.

    The pieces between the matches give the positions, counted in characters.
    """
    pattern = F.lit(kind.pattern)
    matches, values = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(kind.group))
    between = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
    ends = running_sums(F.zip_with(between, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint")))
    spans = F.transform(
        F.arrays_zip(ends.alias("end"), matches.alias("match"), values.alias("value")),
        lambda x: F.struct(
            (x["end"] - F.length(x["match"])).alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"), x["value"].alias("value")
        ),
    )
    long_enough = F.filter(spans, lambda span: F.length(span["value"]) >= kind.least)
    return F.when(text.rlike(kind.pattern), long_enough).otherwise(F.array()).cast(f"array<{SPAN}>")


def hashed(spans: Column) -> Column:
    """Spans in order, with a hash in place of the secret value, so that no secret is stored again."""
    return F.transform(
        F.array_sort(spans),
        lambda span: F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), F.substring(F.sha2(span["value"], 256), 1, 32).alias("value")),
    )


def told(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in PLAIN_KINDS + DOUBTFUL_KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def ownership(candidates: DataFrame) -> DataFrame:
    """How many owners and how many of their documents hold each ``value``.

    Every step adds up within tasks first, so a value that a third of all
    documents hold costs no task more than its share.
    """
    documents = candidates.groupBy("value", "owner", "row").agg(F.lit(1).alias("one"))
    owners = documents.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("documents"))
    return owners.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))


def scan_secrets(documents: DataFrame, owner: str = "source", many_owners: int = MANY_OWNERS) -> DataFrame:
    """Credentials in every whole text: one row per document.

    ``plain`` and ``spans`` are arrays of (start, kind, end, hash of the value)
    in order: the kinds that are always reported, and these with the doubtful
    ones that fewer than ``many_owners`` owners have.  ``n_specific`` and
    ``n_copied`` count the reported spans whose value few or many owners have.

    Null texts count as empty, and rows without an owner belong to one unnamed
    owner.  Repeated rows are each reported; they add no owner.  Texts without
    a credential have empty arrays.  Texts are
    read whole, however long, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [places(text, kind, number) for number, kind in enumerate(PLAIN_KINDS + DOUBTFUL_KINDS)]
    scanned = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        hashed(F.concat(*kinds[: len(PLAIN_KINDS)])).alias("plain"),
        hashed(F.concat(*kinds)).alias("candidates"),
    )
    found, _ = stage(documents.sparkSession, scanned, "secret_candidates")  # texts are scanned once

    candidates = found.select("row", "owner", F.explode(F.array_distinct(F.transform("candidates", lambda span: span["value"]))).alias("value"))
    copied = ownership(candidates).where(F.col("owners") >= many_owners).select("value")
    examples = candidates.join(copied, "value", "left_semi").groupBy("row").agg(F.collect_set("value").alias("examples"))
    rows = found.join(examples, "row", "left").withColumn("examples", F.coalesce("examples", F.array().cast("array<string>")))

    def is_copied(span: Column) -> Column:
        return F.array_contains("examples", span["value"])

    spans = F.filter("candidates", lambda span: (span["kind"] < len(PLAIN_KINDS)) | ~is_copied(span))
    rows = rows.withColumn("spans", spans).withColumn("n_copied", F.size(F.filter("spans", is_copied)).cast("bigint"))
    return rows.select("doc_id", "plain", "spans", (F.size("spans") - F.col("n_copied")).alias("n_specific"), "n_copied")


def count_kinds(spans: str) -> list[Column]:
    """One count per plain kind, as ``n_<kind>``."""

    def of(number: int) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == number)).cast("bigint")

    return [of(number).alias(f"n_{kind.name}") for number, kind in enumerate(PLAIN_KINDS)]
