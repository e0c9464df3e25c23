"""Write small hand-made tables as single-file parquet, in row order."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from wellspring.schemas import INPUTS

_ARROW = {
    "StringType()": pa.string(),
    "DoubleType()": pa.float64(),
    "TimestampType()": pa.timestamp("us", tz="UTC"),
}


def write(folder: str, name: str, rows: list[dict]) -> None:
    """Write ``rows`` (dicts by column name; missing columns are null) as ``{folder}/{name}.parquet``."""
    schema = INPUTS[name]
    fields = [pa.field(f.name, _ARROW[repr(f.dataType)]) for f in schema.fields]
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    table = pa.table(cols, schema=pa.schema(fields))
    pq.write_table(table, f"{folder}/{name}.parquet")


def csv_rows(text: str, numeric: tuple[str, ...] = ()) -> list[dict]:
    """Rows from a comma-separated block with a header; empty fields are null."""
    lines = [ln for ln in text.strip().splitlines()]
    header = lines[0].split(",")
    out = []
    for ln in lines[1:]:
        values = ln.split(",")
        row = {}
        for k, v in zip(header, values):
            if v == "":
                row[k] = None
            elif k in numeric:
                row[k] = float(v)
            else:
                row[k] = v
        out.append(row)
    return out


def stamp(i: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i)
