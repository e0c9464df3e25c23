"""Scanning whole texts: Arrow batches in, one value per text and column out."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Arrow types of the column types that scans return.
ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}
#: Rows handled together, so that the memory in use follows a few texts and not a whole partition.
ROWS_TOGETHER = 500

Work = Callable[[list], Sequence]


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scan_texts(
    rows: DataFrame,
    fields: dict[str, str],
    make: Callable[[], Work],
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
    together: int = ROWS_TOGETHER,
) -> DataFrame:
    """The ``carry`` columns of ``rows`` and one new column per entry of ``fields``.

    ``make()`` is called once in each task and returns a function from a list of
    values of ``text`` (None for null) to one sequence per new column.  Nothing
    is shuffled, and a lost task only repeats its own part of the scan.
    """
    source = rows.select(*carry, F.col(text).alias("scanned text"))
    new = [StructField(name, _parse_datatype_string(kind)) for name, kind in fields.items()]
    schema = StructType([*source.schema.fields[:-1], *new])
    names, kinds = schema.names, [ARROW[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for first in range(0, batch.num_rows, together):
                part = batch.slice(first, together)
                found = work(part.column(part.num_columns - 1).to_pylist())
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)

    return source.mapInArrow(run, schema)


def keep_whole(rows: DataFrame) -> DataFrame:
    """``rows`` as one struct column ``row`` beside ``text``, so that added columns cannot clash with theirs."""
    return rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row"), "text")
