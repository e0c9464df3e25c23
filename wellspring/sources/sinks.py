"""Writers for the output tables and the reader for a written area table.

Outputs are folders of part files, written in key order with a header.  Plain
writers refuse to touch an existing folder; ``replace_table`` puts a new table
in the place of the earlier one, which it sets aside instead of deleting.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.schemas import AREA_TABLE
from wellspring.session import _hadoop_path, path_exists
from wellspring.sources.tables import conform

SYSTEM_KEY = ("PWSID", "Contaminant", "Zip3")
AREA_KEY = ("Zip3", "Contaminant")
#: The columns of the area table that a short look needs.
CORE_COLUMNS = ("Zip3", "Contaminant", "MeanConcentration", "MaxConcentration", "State", "NumSystems", "PopulationServed")


def order_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in key order (code-point order for text), for output only."""
    return df.orderBy(*[F.col(k).asc() for k in keys]) if keys else df


def write_csv_table(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists") -> None:
    """Write a header CSV folder sorted on the full key."""
    (
        order_by_key(df, keys)
        .write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet_table(df: DataFrame, path: str, keys: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a parquet folder, sorted on ``keys`` when given."""
    order_by_key(df, keys).write.mode(mode).parquet(path)


def write_area_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    (write_csv_table if fmt == "csv" else write_parquet_table)(df, path, AREA_KEY, mode)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written CSV table by header name, casting to ``schema``; text stays text.

    Nulls are stored as nothing and empty text as ``""``.  A null marker that the
    files never hold keeps the two apart, and quoted text may span lines.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*conform(raw, schema, safe=True))


def read_area_table(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The written area table with its fixed schema; ZIP prefixes keep leading zeros."""
    if fmt == "csv":
        return read_csv_table(spark, path, AREA_TABLE)
    raw = spark.read.parquet(path)
    return raw.select(*conform(raw, AREA_TABLE))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table that was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _move_parts(spark: SparkSession, source: str, target: str, marker_last: bool) -> None:
    """Move the part files and the success marker of one folder to another."""
    (old, fs), (new, _) = _hadoop_path(spark, source), _hadoop_path(spark, target)
    fs.mkdirs(new)
    names = [status.getPath().getName() for status in fs.listStatus(old)]
    for name in sorted((n for n in names if n == "_SUCCESS" or n.startswith("part-")), reverse=marker_last):
        if not fs.rename(_hadoop_path(spark, f"{source}/{name}")[0], _hadoop_path(spark, f"{target}/{name}")[0]):
            raise OSError(f"could not move {source}/{name} to {target}")


def replace_table(df: DataFrame, path: str, keys: Sequence[str] = (), schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Make ``df`` the whole table in folder ``path``, and return it read back.

    A plain read of ``path`` gives the newest table only.  The new files are
    finished in a hidden folder before they take the place of the earlier
    ones, which move to ``_earlier/<run>`` inside ``path``; readers skip both
    folders, and the earlier tables stay until their owner removes them.  The
    success marker leaves first and comes last, so a stopped run is noticed,
    and a rerun repairs it.  DataFrames that still read the earlier files must
    be read anew.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    fresh = f"{path}/_new/{run}"
    (write_csv_table if fmt == "csv" else write_parquet_table)(df, fresh, keys)
    _move_parts(spark, path, f"{path}/_earlier/{run}", marker_last=False)
    _move_parts(spark, fresh, path, marker_last=True)
    return read_csv_table(spark, path, schema) if fmt == "csv" else spark.read.parquet(path)


def first_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, no full sort)."""
    return order_by_key(df, keys).limit(n)


def preview(df: DataFrame, n: int = 50, keys: Sequence[str] = AREA_KEY, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` area rows in key order, with all ``columns`` or those named (such as ``CORE_COLUMNS``)."""
    return first_rows(df, keys, n).select(*(columns or df.columns))
