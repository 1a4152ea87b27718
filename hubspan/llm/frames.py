"""Small helpers shared by the text operators: working tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubspan.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the shared working folder and read it back.

    Later steps then start from the files: a lost executor costs no more than
    the tasks it was running, and nothing upstream runs twice.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def id_and_text(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Rows of two-column batches (id, text as bytes), one at a time."""
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield key, text.as_py()


def arrow_rows(names: list[str], types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    """A batch of row tuples."""
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def add_text_columns(df: DataFrame, schema: str, compute: Callable[[list[bytes]], list[pa.Array]],
                     column: str = "text") -> DataFrame:
    """``df`` with the columns of ``schema`` after its own, worked out from a text ``column``.

    ``compute`` takes the texts of a batch as UTF-8 bytes (null: empty) and returns
    one Arrow array per new column. Columns of ``df`` with a new name are replaced.
    """
    new = df.sparkSession.createDataFrame([], schema).schema
    names = new.names
    rows = df.drop(*names)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch[column].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(texts)], [*batch.schema.names, *names])

    return rows.mapInArrow(each, StructType(rows.schema.fields + new.fields))
