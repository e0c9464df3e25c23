"""Incremental jobs: merge new rows into stored tables instead of rebuilding.

Rows come in batches: calendar quarters of ``ReportedAt`` for results,
submission quarters for the registry.  A mark of each merged batch is stored
(its number of rows and a sum of their hashes), and a batch whose mark has
changed is merged again, so rows that arrive late, are corrected in place or
go away are never missed.  Merging a batch again replaces its own part and adds
nothing twice, which also makes a stopped run repairable by a rerun.  All
pending batches are merged in one pass, and inputs whose files are the same as
last time are not read at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.config import IMPUTATION_DIVISOR, NON_DETECT_SIGN
from wellspring.functions.columns import detected_flag, imputed_value, utc_date
from wellspring.operators.quality import latest_results
from wellspring.operators.samples import keyed_results
from wellspring.plans import pipeline
from wellspring.schemas import REGISTRY, SAMPLE_COLUMNS, SUMMARY_COLUMNS, SYSTEM_COLUMNS
from wellspring.sources.tables import ORDER, files_mark
from wellspring.session import remove_stage, stage
from wellspring.streaming.store import VersionedTable

FIRSTS = ("MRL", "Units", "State")
#: The columns of results that a summary depends on.
SUMMARY_INPUTS = ("PWSID", "Contaminant", *FIRSTS, "AnalyticalResultsSign", "AnalyticalResultValue")
UNDATED = "undated"


def quarter_number(ts: str | F.Column = "ReportedAt") -> F.Column:
    """yyyyq as an int, e.g. 20243 for the third quarter of 2024 (UTC)."""
    day = utc_date(ts)
    return F.year(day) * 10 + F.quarter(day)


def quarter_rows(number: int, ts: str = "ReportedAt") -> F.Column:
    """Rows reported in quarter yyyyq, as literal bounds that reach the parquet scan."""
    year, q = divmod(number, 10)
    start = dt.datetime(year, 3 * (q - 1) + 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + (q == 4), 1 if q == 4 else 3 * q + 1, 1, tzinfo=dt.timezone.utc)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


def rows_mark(columns: Sequence[str]) -> F.Column:
    """The number of rows and a sum of their hashes, as text; rows in another order have the same mark."""
    total = F.sum(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)"))
    return F.concat_ws(":", F.count(F.lit(1)), F.coalesce(total, F.lit(0)))


def table_mark(rows: DataFrame) -> str:
    """A mark of a whole table: of its files, or of its rows where it is not read from files."""
    return files_mark(rows) or rows.agg(rows_mark(rows.columns).alias("mark")).first()["mark"]


class Marks:
    """What a stored table was last merged from: the mark of each batch, and of each table read whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root}/merged_from")
        stored = self.table.read()
        self.stored = {} if stored is None else {(r["kind"], r["name"]): r["mark"] for r in stored.collect()}
        self.current: dict[tuple[str, str], str] = {}

    def changed_batches(self, rows: DataFrame, batch: F.Column, columns: Sequence[str]) -> list[str]:
        """Batches (a handful of quarters) that differ from the merged ones, including those that are gone."""
        merged = {name: mark for (kind, name), mark in self.stored.items() if kind == "batch"}
        files = files_mark(rows)
        if files and files == self.stored.get(("files", "batches")):
            batches = merged
        else:
            found = rows.groupBy(batch.alias("batch")).agg(rows_mark(columns).alias("mark")).collect()
            batches = {r["batch"]: r["mark"] for r in found}
        self.current |= {("batch", name): mark for name, mark in batches.items()} | {("files", "batches"): files or ""}
        return sorted(name for name in batches.keys() | merged.keys() if batches.get(name) != merged.get(name))

    def has_changed(self, name: str, rows: DataFrame) -> bool:
        """Whether a table that is read whole differs from the one last merged."""
        self.current["table", name] = mark = table_mark(rows)
        return mark != self.stored.get(("table", name))

    def record(self) -> None:
        """Store the current marks, once everything merged from them is stored."""
        if self.current != self.stored:
            rows = [(*key, mark) for key, mark in sorted(self.current.items())]
            self.table.publish(self.table.spark.createDataFrame(rows, "kind string, name string, mark string"))


def merge_changed(table: VersionedTable, rows: DataFrame, changed: F.Column, keys: Sequence[str], at: F.Column,
                  latest: Callable[[DataFrame], DataFrame]) -> None:
    """Publish the latest row per key, from the stored ones and the rows of changed batches.

    Stored rows of changed batches give way to what these batches hold now.
    If a key's latest row is gone, an older one of an unchanged batch may take
    its place, which only all ``rows`` can tell.
    """
    stored, changed = table.read(), F.coalesce(changed, F.lit(False))
    if stored is None:
        table.publish(latest(rows))
        return
    fresh, path = stage(table.spark, latest(rows.filter(changed)), "changed_rows")
    old, new = (df.select(*[F.col(k).alias(f"{side}{n}") for n, k in enumerate(keys)], at.alias(f"{side}_at"))
                for df, side in ((stored.filter(changed), "old"), (fresh, "new")))
    same = [F.col(f"old{n}").eqNullSafe(F.col(f"new{n}")) for n in range(len(keys))]
    not_older = F.col("old_at").isNull() | (F.col("new_at") >= F.col("old_at"))
    is_lost = not old.join(new, reduce(and_, [*same, not_older]), "left_anti").isEmpty()
    table.publish(latest(rows if is_lost else stored.filter(~changed).unionByName(fresh)))
    remove_stage(table.spark, path)


def quarter_batch() -> F.Column:
    """The reporting quarter as text; rows without an arrival time are a batch of their own."""
    return F.coalesce(quarter_number().cast("string"), F.lit(UNDATED))


def in_quarters(batches: list[str]) -> F.Column:
    """Rows of these batches, as bounds that reach the parquet scan."""
    return reduce(or_, [F.col("ReportedAt").isNull() if b == UNDATED else quarter_rows(int(b)) for b in batches])


def summary_state(samples: DataFrame, order: str = ORDER, marker: str = NON_DETECT_SIGN,
                  divisor: float = IMPUTATION_DIVISOR, batch: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable partial summary per (PWSID, Contaminant), apart for each value of the ``batch`` columns.

    Sums and counts add, maxima take the maximum, and each first-non-null
    value keeps its input position, so partials of any batches merge into the
    summary of all rows.
    """
    rows = keyed_results(samples).withColumn("_v", imputed_value(marker=marker, divisor=divisor)).withColumn(
        "_d", detected_flag(marker=marker)
    )
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("at"), F.col(c).alias("value")))).alias(f"_{c}") for c in FIRSTS]
    return with_firsts(rows.groupBy(*batch, "PWSID", "Contaminant").agg(
        F.sum("_v").alias("sum_v"), F.count("_v").alias("n_v"), F.max("_v").alias("max_v"),
        F.count(F.lit(1)).alias("n"), F.sum("_d").cast("bigint").alias("n_d"), *firsts,
    ))


def with_firsts(found: DataFrame) -> DataFrame:
    """Split each first value, kept as one pair so that its position is held once, into the value and its position."""
    pairs = [f"_{c}" for c in FIRSTS]
    parts = [F.col(f"_{c}.{part}").alias(name) for c in FIRSTS for part, name in (("value", c), ("at", f"{c}_at"))]
    return found.select(*[c for c in found.columns if c not in pairs], *parts)


def merge_states(parts: DataFrame) -> DataFrame:
    """Combine the partial summaries of all batches into one per (PWSID, Contaminant)."""
    firsts = [F.min(F.when(F.col(f"{c}_at").isNotNull(), F.struct(F.col(f"{c}_at").alias("at"), F.col(c).alias("value")))).alias(f"_{c}") for c in FIRSTS]
    return with_firsts(parts.groupBy("PWSID", "Contaminant").agg(
        F.sum("sum_v").alias("sum_v"), F.sum("n_v").alias("n_v"), F.max("max_v").alias("max_v"),
        F.sum("n").alias("n"), F.sum("n_d").cast("bigint").alias("n_d"), *firsts,
    ))


def finish_summary(state: DataFrame) -> DataFrame:
    """The per-system summary from a summary state."""
    return state.select(
        "PWSID", "Contaminant",
        F.when(F.col("n_v") > 0, F.col("sum_v") / F.col("n_v")).alias("MeanConcentration"),
        F.col("max_v").alias("MaxConcentration"),
        "MRL", "Units",
        (F.col("n_d") / F.col("n")).alias("DetectionRate"),
        F.col("n").alias("NumSamples"), F.col("n_d").alias("NumDetections"),
        "State",
    ).select(*SUMMARY_COLUMNS)


def system_table_incremental(spark: SparkSession, samples: DataFrame, zips: DataFrame, survey: DataFrame,
                             root: str) -> DataFrame:
    """Keep the system table current from stored partial summaries, one part per quarter of results.

    Only the results of changed quarters are summarised.  Their parts replace
    the stored ones, and the table is rebuilt from the parts, which are far
    smaller than the results, so it equals the system table of all results at
    once.  A change to ``zips`` or ``survey`` also rebuilds it.
    """
    states = VersionedTable(spark, f"{root}/summary_parts")
    table = VersionedTable(spark, f"{root}/system_table")
    marks = Marks(spark, root)
    pending = marks.changed_batches(samples, quarter_batch(), SUMMARY_INPUTS)
    others = [marks.has_changed("zips", zips), marks.has_changed("survey", survey)]
    if pending or any(others) or table.latest() is None:
        prior = states.read()
        if pending or prior is None:
            rows = samples.filter(in_quarters(pending)) if pending else samples
            parts = summary_state(rows.withColumn("batch", quarter_batch()), batch=("batch",))
            if prior is not None:
                parts = prior.filter(~F.col("batch").isin(pending)).unionByName(parts)
            prior = states.publish(parts)
        summary, path = stage(spark, finish_summary(merge_states(prior)), "incremental_summary")
        table.publish(pipeline.system_rows(pipeline.located_summary(summary, zips), survey))
        remove_stage(spark, path)
    marks.record()
    return table.read().select(*SYSTEM_COLUMNS)


def merge_latest_results(spark: SparkSession, samples: DataFrame, root: str) -> DataFrame:
    """Keep a stored table of current results, one per (SampleID, Contaminant).

    The rows of changed quarters and the stored table are reduced together to
    the latest row per key (ReportedAt, then input position), so a correction
    replaces the stored row only when it was reported later.
    """
    table, marks = VersionedTable(spark, f"{root}/current_results"), Marks(spark, root)
    pending = marks.changed_batches(samples, quarter_batch(), SAMPLE_COLUMNS)
    if pending:
        merge_changed(table, samples.select(*SAMPLE_COLUMNS, ORDER), in_quarters(pending), ["SampleID", "Contaminant"],
                      F.col("ReportedAt"), lambda df: latest_results(df, keep_order=True))
    marks.record()
    current = table.read()
    return current.select(*SAMPLE_COLUMNS) if current is not None else samples.limit(0).select(*SAMPLE_COLUMNS)


def merge_registry(spark: SparkSession, registry: DataFrame, root: str) -> DataFrame:
    """Keep a stored table with each system's row of the latest submission quarter, compared as text."""
    table, marks = VersionedTable(spark, f"{root}/registry_current"), Marks(spark, root)
    quarter, cols = F.coalesce("SUBMISSIONYEARQUARTER", F.lit("")), REGISTRY.fieldNames()

    def latest(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("PWSID").agg(F.max_by(F.struct(*cols), quarter).alias("_r"))
        return found.select(*[F.col(f"_r.{c}").alias(c) for c in cols])

    pending = marks.changed_batches(registry, quarter, cols)
    if pending:
        merge_changed(table, registry.select(*cols), quarter.isin(pending), ["PWSID"], quarter, latest)
    marks.record()
    current = table.read()
    return current if current is not None else registry.limit(0)
