"""Columnar (parquet) inputs read by column name with fixed types.

``with_order=True`` adds ``_seq``, the row's position in the input: the
source file path, then the row index inside the file.  It is taken straight
from the scan's hidden ``_metadata`` column, so it costs no shuffle and keeps
the scan's column pruning and filter pushdown.  A table that was imported from
other files stores ``_seq``, its position in those.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.schemas import INPUTS
from wellspring.session import _hadoop_path, bound_tasks

ORDER = "_seq"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, safe: bool = False) -> list:
    """Select schema columns by name, cast to their types; missing columns become null.

    ``safe`` turns values that do not parse into nulls instead of errors.
    """
    present = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType) if safe else c.cast(f.dataType)
            out.append(c.alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return out


def parquet_order() -> F.Column:
    """Input position of a parquet row: file path, then row index in the file."""
    return F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("pos"),
    ).alias(ORDER)


def read_table(spark: SparkSession, folder: str, name: str, *, with_order: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the fixed schema of that table, and bound the size of tasks by it."""
    bound_tasks(spark, table_path(folder, name))
    raw = spark.read.parquet(table_path(folder, name))
    cols = conform(raw, schema or INPUTS[name])
    if with_order:
        cols.append(F.col(ORDER) if ORDER in raw.columns else parquet_order())
    return raw.select(*cols)


def read_inputs(spark: SparkSession, folder: str, *names: str, ordered: tuple[str, ...] = ()) -> dict:
    """Read several tables of a folder; those in ``ordered`` get ``_seq``."""
    return {n: read_table(spark, folder, n, with_order=n in ordered) for n in names}


def files_mark(*tables: DataFrame) -> str | None:
    """A digest of the names, sizes and write times of the files behind ``tables``; None if one is not read from files.

    It changes whenever a file is written anew, added or removed, and costs a
    listing of their folders, not a scan.
    """
    told = []
    for table in tables:
        files = [name.rpartition("/") for name in table.inputFiles()]
        if not files:
            return None
        names = {(folder, unquote(name)) for folder, _, name in files}
        for folder in sorted({folder for folder, _ in names}):
            path, fs = _hadoop_path(table.sparkSession, unquote(folder))
            for status in fs.listStatus(path):
                if (folder, status.getPath().getName()) in names:
                    told.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(told).encode()).hexdigest()
