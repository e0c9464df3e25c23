"""Readers for the delimited files the monitoring programme publishes.

Every column is read as text, matched by header name, mapped through the
usual missing-value tokens and only then cast, so ids such as ``01`` keep
their leading zeros and a reordered or wider file reads the same way.
Quoted fields use doubled quotes.  ``multiLine`` (quoted newlines) is
opt-in because it stops Spark from splitting large files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.config import NULL_TOKENS
from wellspring.functions.columns import to_number
from wellspring.schemas import REGISTRY, SAMPLES, SURVEY, ZIPS
from wellspring.sources.tables import ORDER, table_path

REGISTRY_COLUMNS = ("PWSID", "POPULATION_SERVED_COUNT", "GW_SW_CODE", "SERVICE_CONNECTIONS_COUNT")


def _read_text(spark: SparkSession, path: str, sep: str, encoding: str, multi_line: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _missing_to_null(c: F.Column, tokens: Sequence[str]) -> F.Column:
    return F.when(~c.isin(*tokens), c)


def _typed(raw: DataFrame, schema: T.StructType, tokens: Sequence[str], keep: Sequence[str] | None) -> list:
    present = set(raw.columns)
    out = []
    for f in schema.fields:
        if keep is not None and f.name not in keep:
            continue
        if f.name not in present:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = _missing_to_null(F.col(f"`{f.name}`"), tokens)
        if isinstance(f.dataType, T.DoubleType):
            c = to_number(c)
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return out


def _csv_order() -> F.Column:
    # CSV has no row index; file path, block start and the per-partition
    # monotonically increasing id follow file order for splittable text.
    return F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    ).alias(ORDER)


def read_samples(spark: SparkSession, path: str, *, sep: str = ",", encoding: str = "UTF-8",
                     multi_line: bool = False, null_tokens: Sequence[str] = NULL_TOKENS,
                     with_order: bool = True) -> DataFrame:
    """Lab results, one row per result, with ``_seq`` for first-in-file choices."""
    raw = _read_text(spark, path, sep, encoding, multi_line)
    cols = _typed(raw, SAMPLES, null_tokens, None)
    if with_order:
        cols.append(_csv_order())
    return raw.select(*cols)


def read_zips(spark: SparkSession, path: str, *, sep: str = "\t", encoding: str = "UTF-8",
                  multi_line: bool = False, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """ZIP codes served by each system, all text."""
    raw = _read_text(spark, path, sep, encoding, multi_line)
    return raw.select(*_typed(raw, ZIPS, null_tokens, None))


def read_survey(spark: SparkSession, path: str, *, sep: str = "\t", encoding: str = "UTF-8",
                    multi_line: bool = False, null_tokens: Sequence[str] = NULL_TOKENS,
                    with_order: bool = True) -> DataFrame:
    """Survey answers, one row per answer, with ``_seq`` for first-answer ties."""
    raw = _read_text(spark, path, sep, encoding, multi_line)
    cols = _typed(raw, SURVEY, null_tokens, None)
    if with_order:
        cols.append(_csv_order())
    return raw.select(*cols)


def read_registry(spark: SparkSession, path: str, *, sep: str = ",", encoding: str = "UTF-8",
                      multi_line: bool = False, null_tokens: Sequence[str] = NULL_TOKENS,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Registry extract as text; by default every registry column the schema knows."""
    raw = _read_text(spark, path, sep, encoding, multi_line)
    return raw.select(*_typed(raw, REGISTRY, null_tokens, columns))


def import_files(spark: SparkSession, files: Mapping[str, str], folder: str, encoding: str = "UTF-8",
                 multi_line: bool = False) -> None:
    """Convert the programme's files once into the parquet tables that every job reads.

    ``files`` maps ``samples``, ``zips``, ``survey`` and ``registry`` to paths.
    Set ``multi_line`` when quoted text may hold line breaks; each file is then
    read by one task.
    Results and answers keep their input position as a column, which "first"
    values depend on, so they need no sort.  An existing table is never replaced.
    """
    readers = {"samples": read_samples, "zips": read_zips, "survey": read_survey, "registry": read_registry}
    for name, path in files.items():
        readers[name](spark, path, encoding=encoding, multi_line=multi_line).write.parquet(table_path(folder, name))
