"""Text columns in Arrow batches, and the word splits the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Maps ASCII bytes other than digits and letters to blanks, and A-Z to a-z.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Texts handed to an operator at once hold at most this many bytes, or are one text.
SLICE_BYTES = 2_000_000

#: Spark hands texts to Python in batches of about this size, or one longer text.
BATCH_BYTES = 8_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[list[bytes]], list]


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII digits, ASCII letters (lower-cased) and non-ASCII bytes."""
    return text.translate(PLAIN).split()


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; null becomes empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def slices(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts in runs of up to ``SLICE_BYTES``, or one longer text.

    Only one run at a time is turned into Python objects, so a batch of long
    texts doesn't add up in memory.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield utf8(column.slice(at, end - at))
        at = end


def bound_batches() -> None:
    """Have the session send texts to Python in batches of ``BATCH_BYTES``, unless it sets a size itself.

    A batch is held by the JVM and by Python at once, for each task and each
    Python step in it, so Spark's default of 64 MB adds up on small executors.
    """
    spark = SparkSession.getActiveSession()
    if spark and spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def text_column(build: Callable[[], TextFunction], schema: str) -> Callable[[Column], Column]:
    """A column function that computes a struct (or value) of type ``schema`` from a text.

    ``build`` runs once per task and returns the function that maps a list of
    texts to a list of tuples in the order of the struct's fields.  The column
    is marked non-deterministic so that Spark computes it once where several
    of its fields are used.
    """
    bound_batches()
    kind = to_arrow_type(StructType.fromDDL(f"v {schema}")["v"].dataType)

    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = build()
        for batch in batches:
            yield pa.chunked_array([pa.array(compute(run), type=kind) for run in slices(batch)], type=kind).combine_chunks()

    column.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(column, returnType=schema).asNondeterministic()


def with_fields(documents: DataFrame, struct: Column, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``documents`` beside the fields of ``struct``."""
    return documents.select(*keep, struct.alias("fields")).select(*keep, "fields.*")
