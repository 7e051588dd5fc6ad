"""Shared plumbing: run a Python function over whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows handled at a time; keeps a worker's Python objects few, however large Spark's batches are.
SLICE = 256

#: Deletes UTF-8 continuation bytes, so that the length left is in code points.
CONTINUATION = bytes(range(0x80, 0xC0))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_type(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for NULL."""
    return text.lower().split() if text else []


def code_points(text: bytes) -> int:
    return len(text.translate(None, CONTINUATION))


def map_texts(
    docs: DataFrame,
    begin: Callable[[], Callable[[list[bytes | None]], list[tuple | dict]]],
    result: str,
    text_col: str = "text",
    carry: list[str] | None = None,
    name: str = "result",
) -> DataFrame:
    """``docs`` with a struct column ``name`` computed from each whole text.

    ``begin`` runs once per task and returns the function that turns a list of
    UTF-8 texts (``None`` for NULL) into as many results of type ``result``
    (the struct's fields as DDL).  ``carry`` names the columns to return, by
    default all of ``docs``; a carried column called ``name`` is replaced.  No
    row is dropped, repeated or moved between partitions.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() != name.lower()]
    frame = docs.select(*(F.col(quoted(c)) for c in kept), F.col(quoted(text_col)).cast("string").cast("binary").alias("text to map"))
    fields = parse_type(result)
    schema = T.StructType([*frame.schema.fields[:-1], T.StructField(name, fields)])
    arrow = to_arrow_type(fields)
    names = [f.name for f in fields.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = work(part.column(len(kept)).to_pylist())
                rows = [r if isinstance(r, dict) else dict(zip(names, r, strict=True)) for r in found]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(rows, arrow)], names=[*kept, name])

    return frame.mapInArrow(run, schema)
